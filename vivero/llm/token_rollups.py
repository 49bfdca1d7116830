"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so they never need the documents again: an added document
adds its tokens, a withdrawn one takes them back, and a new count adds the
difference.  A batch of changes is summed first and joins the totals in one
published step that also notes the batch's id, so applying it again does nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.llm.tokens import chunks, text_buffer
from vivero.llm.vocabulary import encoder
from vivero.sources.storage import TableSet

KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the ``version``) and tokens of each document; null texts have 0.

    ``old_tokens`` is what one would guess without the tokenizer: one token for
    each four characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            _, counts = encoder(tokenizer).encode(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(counts)], names=[*kept, "tokens"])

    kept = ("doc_id", "source", "lang", "old_tokens")
    guess = F.coalesce(F.ceil(F.length("text") / 4), F.lit(0)).cast("long")
    return (docs.select("doc_id", "source", "lang", guess.alias("old_tokens"), "text")
            .mapInArrow(run, "doc_id bigint, source string, lang string, old_tokens bigint, tokens bigint")
            .withColumn("tokenizer", F.lit(version)))


def added(counts: DataFrame) -> DataFrame:
    """Changes for new documents."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def withdrawn(counts: DataFrame) -> DataFrame:
    """Changes for documents that are taken out, with the counts they had."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def recounted(counts: DataFrame) -> DataFrame:
    """Changes for documents whose ``old_tokens`` became ``tokens``."""
    return counts.select(*KEYS, F.lit(0).alias("documents"), (F.col("tokens") - F.col("old_tokens")).alias("tokens"))


class TokenTotals:
    """The totals stored under ``root``. One writer at a time; a second one fails instead of losing changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, TableSet(spark, root)

    def _read(self, table: str, schema: str) -> DataFrame:
        paths, _ = self.tables.manifest()
        if table in paths:
            return self.spark.read.schema(schema).parquet(paths[table])
        return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """Current totals; groups whose documents are all gone are left out."""
        return self._read("totals", TOTALS_SCHEMA).where("documents != 0 or tokens != 0")

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes unless a batch of this id is in the totals; says whether it was added."""
        batches = self._read("batches", "batch_id string")
        if not batches.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        run = self.tables.new_run_dir()
        summed = lambda df: df.groupBy(*KEYS).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                                    for c in ("documents", "tokens")))
        totals = summed(self._read("totals", TOTALS_SCHEMA).unionByName(summed(changes)))
        totals.write.parquet(f"{run}/totals")
        batches.union(self.spark.createDataFrame([(batch_id,)], "batch_id string")).write.parquet(f"{run}/batches")
        self.tables.publish({name: f"{run}/{name}" for name in ("totals", "batches")})
        return True
