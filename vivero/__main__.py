"""Command line: run one job over a folder of extracts.

    python -m vivero <job> <source_dir> [--out FOLDER] [--show N]
    spark-submit --py-files vivero.zip vivero/__main__.py <job> <source_dir> --out FOLDER

``run_etl`` stages, builds, validates and publishes the mart under ``--out``;
``refresh_mart`` brings it up to date and keeps keys and customer history.
Any other job writes its result as Parquet to ``--out`` (or prints the first
rows).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vivero.jobs import analysis, loads, mart, mining
from vivero.session import DEFAULT_CONF


#: Jobs that write a mart to a folder of their own.
LOADS = ("run_etl", "refresh_mart")


def jobs() -> dict:
    found = {}
    for module in (mart, analysis, loads, mining):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ \
                    and name not in ("model", "written", "shared_mart", *LOADS):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vivero", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="new folder for the result (run_etl, refresh_mart: folder of the mart)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--no-strict", action="store_true",
                        help="run_etl: publish the mart even if a check fails, and report the checks")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join([*LOADS, *sorted(available)]))
        return 0
    if not args.source_dir:
        parser.error("source_dir is required")
    builder = SparkSession.builder.appName(f"vivero-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.job in LOADS:
        if not args.out:
            parser.error(f"{args.job} needs --out")
        if args.job == "run_etl":
            _, report = mart.run_etl(spark, args.source_dir, args.out, strict=not args.no_strict)
        else:
            _, report = mart.refresh_mart(spark, args.source_dir, args.out)
        report.show(truncate=False)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
