"""Validation reports: one row per check from one-row aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregate frames side by side (each has exactly one row)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def checks(row: DataFrame, items: Sequence[tuple[str, str, str]], dtype: str,
           with_diff: bool = True) -> DataFrame:
    """Turn ``(check_name, expected_col, actual_col)`` triples of a one-row
    frame into report rows with ``diff = actual - expected`` and ``ok``."""
    structs = [F.struct(F.lit(name).alias("check_name"),
                        F.col(e).cast(dtype).alias("expected"),
                        F.col(a).cast(dtype).alias("actual"))
               for name, e, a in items]
    out = row.select(F.inline(F.array(*structs)))
    if with_diff:
        diff = (F.col("actual") - F.col("expected")).cast(dtype)
        return out.select("check_name", "expected", "actual", diff.alias("diff"),
                          F.coalesce(diff == 0, F.lit(False)).alias("ok"))
    return out.select("check_name", "expected", "actual",
                      F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("ok"))


class CheckFailed(RuntimeError):
    """A strict load found at least one failing validation check."""


def raise_on_failure(report: DataFrame) -> None:
    failed = [r.check_name for r in report.where(~F.col("ok")).select("check_name").collect()]
    if failed:
        raise CheckFailed("validation checks failed: " + ", ".join(sorted(failed)))
