"""Staging: copy the raw extracts unchanged into staging tables.

Each extract is read with its declared schema (a stored schema that differs
fails the job), written row for row and value for value, and counted again
after reading the written table back.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vivero.sources.extracts import EXTRACT_SCHEMAS, Tables, read_extract
from vivero.sources.schemas import EXTRACTS
from vivero.sources.storage import TableSet

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint"


def stage_extracts(spark: SparkSession, source_dir: str, staging_dir: str,
                   tables: Sequence[str] = EXTRACTS) -> tuple[DataFrame, Tables]:
    """Copy every extract to a new folder under ``staging_dir``; return the
    per-table report and the staged tables.

    The copies replace those of earlier runs for all who read the table set
    at ``staging_dir``, once they are complete; no file is deleted."""
    published = TableSet(spark, staging_dir)
    run_dir = published.new_run_dir()

    def stage(name: str) -> tuple[tuple[str, int, int], DataFrame]:
        df = read_extract(spark, source_dir, name)
        path = f"{run_dir}/{name}"
        df.write.parquet(path)
        back = spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(path)
        return (name, df.count(), back.count()), back

    # The copies are independent Spark jobs; submitting them together lets
    # small tables share the executors instead of waiting in line.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        done = list(pool.map(stage, tables))
    rows = [r for r, _ in done]
    staged = {r[0]: back for r, back in done}
    published.publish({name: f"{run_dir}/{name}" for name in tables})
    # Seven rows of counts: built on the driver, nothing data-sized passes through it.
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return report, Tables(spark, staged)


# Reference SQL (DuckDB): staging copies every row, so both counts equal the source's.
STAGE_SOURCE_EXTRACTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}" for t in EXTRACTS)
