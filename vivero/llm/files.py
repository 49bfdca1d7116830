"""Binary files written and read by Spark itself, so any store that Spark reaches will do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, path: str, end: str = "\n", per_file: int = 1, compression: str = "none") -> None:
    """Write the one binary column of ``records`` as files of ``per_file`` records, each followed by ``end``.

    Files appear only when the whole job has ended, so a lost executor leaves
    no half-written or doubled file.
    """
    column = F.col(records.columns[0]).cast("string")
    (records.select(column.alias("value")).write.option("lineSep", end).option("maxRecordsPerFile", per_file)
     .option("compression", compression).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file under ``path`` with its bytes in ``content``."""
    return spark.read.format("binaryFile").load(path).select("content")
