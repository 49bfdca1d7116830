"""Quality rules with cross-document line frequency, in DataFrame functions only.

Boilerplate shows in lines that many documents of one host share.  Lines are
normalised and hashed, the distinct documents holding each line are counted per
host, lines in too large a share of them are taken away, and documents with too
little left are rejected.  Rules on single documents (length, repetition) come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivero.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: A line in more than this share of its host's distinct documents is boilerplate ...
MOST_SHARE = 0.05
#: ... if more documents than this hold it, so that a few chance repeats on a small host don't count.
MOST_DOCUMENTS = 5
#: A document is depleted if fewer words than this are left ...
LEAST_WORDS = 20
#: ... or less than this share of its words.
LEAST_SHARE = 0.2
#: Frequent lines are broadcast up to this count (some 40 bytes each). Beyond
#: it they are joined by shuffle, each host's lines spread over PARTS parts, so
#: that a line found in a third of all documents is joined by many tasks.
BROADCAST_ROWS = 100_000
PARTS = 64


def _with_phrases(df: DataFrame, length: int) -> DataFrame:
    """Add ``phrases``: a hash of each run of ``length`` words of ``words``."""
    n = F.size("words") - length + 1
    return df.withColumn("phrases", F.when(n > 0, F.transform(
        F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice("words", i, length)))).otherwise(
        F.array().cast("array<bigint>")))


def _with_repeated_words(df: DataFrame, length: int) -> DataFrame:
    """Add ``n_repeat_words``: words in phrases that occur twice or more.

    Most texts repeat no phrase, which a distinct count of the hashes shows.
    Only the others have their phrases sorted, so that equal ones meet.
    """
    placed = F.array_sort(F.transform("phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hash_at = lambda i: F.get("placed", i)["h"]
    kept = F.filter("placed", lambda x, i: F.coalesce(x["h"] == hash_at(i - 1), F.lit(False))
                    | F.coalesce(x["h"] == hash_at(i + 1), F.lit(False)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last"))
    total = F.aggregate("at", start, lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(length), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return (df.withColumn("placed", F.when(F.size(F.array_distinct("phrases")) < F.size("phrases"), placed)).drop("phrases")
              .withColumn("at", F.array_sort(F.transform(kept, lambda x: x["i"]))).drop("placed")
              .withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("at"))


def measured(docs: DataFrame, phrase_length: int = 8) -> DataFrame:
    """Counts of each document (doc_id, source, text), with its normalised lines.

    A null text has no words.  ``lines`` holds a hash and the words of each
    line that has a word, after lower-casing and closing up white space.
    """
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), SPACE, " "))
    split = (docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("words", F.regexp_extract_all("text", F.lit(f"({WORD})")))
             .withColumn("full_lines", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))))
    counted = _with_repeated_words(_with_phrases(split, phrase_length), phrase_length)
    return counted.select(
        "doc_id", "source", F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("full_lines", lambda x: F.struct(F.xxhash64(plain(x)).alias("line"),
                                                     F.regexp_count(x, F.lit(WORD)).alias("words"))).alias("lines"))


def frequent_lines(documents: DataFrame, lines: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """Lines that many distinct documents of a host hold, and the first document's id.

    These are over ``most_documents`` and over ``most_share`` of the host's.
    ``documents`` has source and content (a hash of the whole text), ``lines``
    also doc_id and line.  Exact copies of a text count as one document.
    """
    hosts = (documents.select("source", "content").distinct().groupBy(F.col("source").alias("host"))
             .agg(F.count(F.lit(1)).alias("host_documents")))
    repeated = (lines.groupBy("source", "line", "content").agg(F.min("doc_id").alias("first_id"))
                .groupBy("source", "line").agg(F.count(F.lit(1)).alias("documents"), F.min("first_id").alias("first_id"))
                .where(F.col("documents") > most_documents))
    return (repeated.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .where(F.col("documents") > most_share * F.col("host_documents")).select("host", "line", "first_id"))


def judge(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, least_words: int = LEAST_WORDS,
          least_share: float = LEAST_SHARE, most_repeated: int = 30, most_share: float = MOST_SHARE) -> DataFrame:
    """The counts of each document of ``docs`` (doc_id, source, text) and whether to keep it.

    ``base_failed`` marks documents under ``least_words`` words or with more
    than ``most_repeated`` percent of their words in repeated phrases.  The
    others are kept unless taking away the host's frequent lines leaves under
    ``least_words`` words or under ``least_share`` of all (``n_left``).  The
    first document (by doc_id) that holds a frequent line keeps it, so that of
    a text which is often copied with changes one document always stays.

    Every row gives one row, also where ids repeat.  Null sources form one
    host.  A document without an id goes by a hash of its text instead.
    """
    # The number is written with the row, so that it stays the same however often the table is read.
    documents = stored(measured(docs).withColumn("row", F.monotonically_increasing_id()), "line-quality")
    lines = documents.select("row", F.coalesce("doc_id", "content").alias("doc_id"), "source", "content",
                             F.explode("lines").alias("l")).select("row", "doc_id", "source", "content", "l.line", "l.words")
    frequent = stored(frequent_lines(documents, lines, most_documents, most_share).withColumnRenamed("line", "frequent"),
                      "frequent-lines")
    same = (F.col("line") == F.col("frequent")) & F.col("source").eqNullSafe(F.col("host"))
    if frequent.count() <= BROADCAST_ROWS:
        found = lines.join(F.broadcast(frequent), same)
    else:
        spread = frequent.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        found = lines.withColumn("own_part", F.pmod(F.hash("row"), F.lit(PARTS))).join(
            spread, same & (F.col("own_part") == F.col("part")))
    removed = (found.where("doc_id != first_id").groupBy(F.col("row").alias("removed_row"))
               .agg(F.sum("words").alias("removed")))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    base_failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (documents.drop("lines").join(removed, F.col("row") == F.col("removed_row"), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (left >= least_words) & (left >= least_share * F.col("n_words"))).alias("kept"),
                    left.alias("n_left")))
