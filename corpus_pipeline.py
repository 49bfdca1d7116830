"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.  Stages name a document by a hash of its id and
text, so missing or repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.llm import line_quality, mixing, near_duplicates, phrase_index, wavelet
from vivero.llm.jobs import read, tokenizer_file
from vivero.session import new_work_dir, stored

#: Keys of dropped documents are broadcast up to this count (8 bytes each).
BROADCAST_ROWS = 1_000_000


def keyed(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its key, its text and its source."""
    return docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` documents whose key is not in ``dropped`` (doc_id), as they were."""
    dropped = stored(dropped.select("doc_id").distinct(), "dropped-documents")
    small = dropped.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti")


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents."""
    docs = keyed(docs)
    return without(docs, line_quality.judge(docs).where("not kept")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    docs = keyed(docs)
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = without(docs, classes.where("doc_id != class_id"))
    # Rows that repeat both id and text share a key; few, if any, tables have them.
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    if repeated.isEmpty():
        return kept.select("document.*")
    single = kept.join(repeated, "doc_id", "left_anti").select("document")
    again = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.first("document").alias("document"))
    return single.unionByName(again.select("document")).select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold phrases of the benchmark."""
    docs = keyed(docs)
    hits = phrase_index.benchmark_hits(docs, read(spark, source_dir, "benchmark"))
    return without(docs, hits.where("n_hit > 0")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words come near their targets."""
    docs = keyed(docs)
    copies = mixing.mix(mixing.document_sizes(docs)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (docs.select("doc_id", "document").join(copies, "doc_id")
            .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("document.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents into token shards and list where each one stands."""
    path = new_work_dir(spark, "training-tokens")
    wavelet.write_shards(docs, path, tokenizer_file("word_bpe_49k.json"))
    return wavelet.with_starts(stored(wavelet.read_shards(spark, path), "shard-documents"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
    ("training tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
