"""Corpus jobs: each takes ``(spark, source_dir)`` and applies one operator to a whole table.

The operators return texts, spans and files; the jobs add digests of them, so
that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.llm import (line_quality, mixing, near_duplicates, ngram_scores, passages, personal_data, phrase_index, secret_formats,
                        source_audit, token_rollups, warc, wavelet)
from vivero.session import new_work_dir, stored


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold ten-word phrases of the benchmark, and of which items.

    The index is written as a table, so that further benchmarks need not read
    the texts again.  ``n_near`` counts the places where a phrase's words all
    stand within 15 words of its rarest one, as in reordered or padded copies.
    """
    index = stored(phrase_index.build_index(read(spark, source_dir, "documents")), "phrase-index")
    found = phrase_index.search(index, read(spark, source_dir, "benchmark"), near_distance=15)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of each document and whether to keep it."""
    return line_quality.judge(read(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of 150 % of all words, weighted 3:1:2 by source, takes from each document."""
    sizes = mixing.document_sizes(read(spark, source_dir, "documents"))
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, write them as wavelet matrix files and read each document's place and ids back."""
    path = new_work_dir(spark, "token-shards")
    wavelet.write_shards(read(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return wavelet.with_starts(stored(wavelet.read_shards(spark, path), "shard-documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the captures back."""
    path = new_work_dir(spark, "page-archives")
    warc.write_archives(read(spark, source_dir, "pages"), path)
    return warc.read_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                                  "complete")


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return passages.remove_repeats(read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"),
        F.coalesce(F.size("factors"), F.lit(0)).alias("n_factors"))


def near_duplicates_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document, by patterns and by a model trained on lines where these found some."""
    docs = read(spark, source_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.labelled_lines(docs))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens by source and language.

    All documents are added with counts estimated from their length, which the
    tokenizer's counts then revise; those labelled toxic are withdrawn.  The
    last batch is sent twice, as after a lost reply, and counts once.
    """
    counts = stored(token_rollups.count_tokens(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                               "word_bpe_49k"), "token-counts")
    toxic = read(spark, source_dir, "labels").where("toxic = 1").select("doc_id")
    totals = token_rollups.TokenTotals(spark, new_work_dir(spark, "token-totals"))
    totals.apply("estimates", token_rollups.added(counts.withColumn("tokens", F.col("old_tokens"))))
    totals.apply("exact counts", token_rollups.recounted(counts))
    for _ in range(2):
        totals.apply("toxic documents", token_rollups.withdrawn(counts.join(toxic, "doc_id", "left_semi")))
    return totals.read()


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document, by patterns and by the formats of what these found."""
    docs = read(spark, source_dir, "documents")
    return secret_formats.find_secrets(docs, secret_formats.labelled_values(docs))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and which terms set each apart."""
    return source_audit.audit_sources(read(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents, by a model that a seventh of them had no part in."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return ngram_scores.score_texts(read(spark, source_dir, "documents").withColumn("held_out", fold == 2))
