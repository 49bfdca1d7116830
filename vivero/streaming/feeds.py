"""Reading the source feeds as streams and idempotent micro-batch sinks.

Feeds are folders of Parquet files that arrive over time; they are read with
the declared extract schema.  Sinks are written with ``foreachBatch`` into
``<table>/batch_id=<n>`` folders: Spark may replay a micro-batch after a
failure, and a replay overwrites exactly the folder of its own batch, so no
row is written twice.  Progress lives in the query's checkpoint folder, so a
restarted query continues after the last completed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivero.operators.latest import latest_by
from vivero.sources.schemas import EXTRACT_SCHEMAS


def read_feed(spark: SparkSession, feed_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(EXTRACT_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir))


def batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_dir(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None,
                 schema: str | None = None) -> DataFrame | None:
    """All batch folders of a sink (optionally only those before a batch id)."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        df = reader.parquet(table_dir)
    except AnalysisException:
        return None
    if "batch_id" not in df.columns:
        return None
    return df if before is None else df.where(F.col("batch_id") < before)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """View of an update log: per key, the row of the highest batch id."""
    cols = [c for c in rows.columns if c != "batch_id"]
    return latest_by(rows, list(keys), "batch_id").select(*cols)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
