"""Mix sources to target weights by Pareto order sampling.

A source's target says how many words the mix takes from it.  Where the target
exceeds the source, every document is certain of ``floor(target / size)``
copies; the rest of the target is a sample without replacement.  Each document
gets a random number from its id, the odds of that number are divided by the
document's inclusion odds, and the documents with the smallest quotients are
taken until their words fill the target (Rosén's Pareto sampling with the
sample's size measured in words).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivero.session import stored

#: Slices of the quotient's range per source. Only the slice where a source's
#: target is reached is put in order, so a window holds about 1/4096 of a source.
SLICES = 4096
#: A document of so many words has half the inclusion odds of a very long one.
TYPICAL_WORDS = 200
#: Per-source rows are broadcast up to this count (some 50 bytes each).
BROADCAST_ROWS = 100_000

SPACED_WORDS = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORDS)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of ``docs`` (doc_id, source, text), stored so that texts are read once."""
    return stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")


def uniform(seed: int, *cols: Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the values, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from rows of (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``most`` times its
    source; what a source can't take is shared again among the others, which
    ends where all sources below their limit stand at the same level per unit
    of weight.  One row per source comes in, so the ordered windows are small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
               .withColumn("limit", most * F.col("source_size").cast("double"))
               .withColumn("level", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (weighed
              .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("wanted", share * F.sum(F.col("source_size").cast("double")).over(everything))
              .withColumn("capped", F.col("full") + F.col("level") * F.col("open") <= F.col("wanted")))
    rest = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("capped"), F.col("limit"))).over(everything), F.lit(0.0))
    return ranked.select("source", "source_size", F.when(F.col("capped"), F.col("limit")).otherwise(
        F.col("weight") * (F.col("wanted") - taken) / rest).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 20, typical: int = TYPICAL_WORDS) -> DataFrame:
    """How often the mix takes each document.

    Each document is taken a whole number of times for certain, and once more by
    its own inclusion odds.  These are the source's, times (size + 1) / (size +
    ``typical``), so scraps are repeated less often than full texts.

    ``docs`` has doc_id, source and size (words).  The result has a row for
    each row of ``docs``: those columns, source_size, target (the source's) and
    ``copies``.  A source's taken words differ from its target by at most the
    size of one document; no document is taken more than ``ceil(most)`` times.

    Null sources form one source, null sizes count as 0, and documents without
    words are taken like others but add nothing.  Rows that share id and size
    share their random number; the one that the target cuts is then picked by
    an arbitrary but repeatable order of equal rows.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sources = stored(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "mix-sources")
    small = sources.count() <= BROADCAST_ROWS

    def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        other = per_source.withColumnRenamed("source", "of_source")
        return rows.join(F.broadcast(other) if small else other,
                         F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")

    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = uniform(seed, F.col("doc_id"), F.col("size"))
    odds = lambda p: p / (1 - p)
    ranked = (with_source(docs, sources)
              .withColumn("certain", F.floor(repeats))
              .withColumn("inclusion", repeats - F.col("certain"))
              .withColumn("own_odds", odds(F.col("inclusion")) * (F.col("size") + 1) / (F.col("size") + typical))
              .withColumn("quotient", F.when(F.col("inclusion") > 0, odds(chance) / F.col("own_odds")))
              .withColumn("slice", F.floor(SLICES * F.col("quotient") / (1 + F.col("quotient"))).cast("int")))

    need = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    in_slices = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (with_source(ranked.where("quotient is not null").groupBy("source", "slice").agg(F.sum("size").alias("words")),
                       sources)
           .withColumn("need", need)
           .withColumn("before", F.coalesce(F.sum("words").over(in_slices), F.lit(0)))
           .where("before < need and before + words >= need")
           .groupBy("source").agg(F.min("slice").alias("cut"), F.min_by("before", "slice").alias("before"),
                                  F.min("need").alias("need")))
    cut = stored(cut, "mix-cuts")
    placed = with_source(ranked, cut)
    clear = placed.where("quotient is null or cut is null or slice != cut").withColumn(
        "extra", F.coalesce((F.col("slice") < F.coalesce("cut", F.lit(SLICES + 1))).cast("int"), F.lit(0)))
    in_order = Window.partitionBy("source").orderBy("quotient", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    at_cut = (placed.where("slice = cut")
              .withColumn("so_far", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
              .withColumn("extra", (F.col("so_far") + F.col("size") / 2 <= F.col("need")).cast("int"))
              .drop("so_far"))
    return clear.unionByName(at_cut).select("doc_id", "source", "size", "source_size", "target",
                                            (F.col("certain") + F.col("extra")).cast("int").alias("copies"))
