"""Approximate aggregates with stated error bounds.

* ``approx_distinct``: HyperLogLog++ (Spark's ``approx_count_distinct``).
* ``relative_quantiles``: a log-bucketed quantile sketch in the spirit of
  DDSketch (Masson, Rim and Lee, VLDB 2019).  Values are mapped to buckets
  whose bounds grow by a factor ``gamma = (1 + a) / (1 - a)``; every value in
  a bucket is within relative error ``a`` of the bucket's representative.
  The sketch is a plain ``groupBy(group, bucket).count()``, so it merges
  map-side and its size depends only on the value range (a few thousand
  buckets for amounts from cents to billions), never on the row count.  The
  bucket that holds the exact q-quantile is the first whose running count
  reaches ``q * n``, so the returned value is within ``a`` of the exact one.
* ``heavy_hitters``: exact per-key counts kept only above a share threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RELATIVE_ERROR = 0.005
_OFFSET = 10_000_000


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    return F.approx_count_distinct(col, rsd).cast("double")


def _bucket(v: Column, log_gamma: float) -> Column:
    idx = F.ceil(F.log(F.abs(v)) / F.lit(log_gamma)).cast("long")
    return (F.when(v > 0, idx + _OFFSET).when(v < 0, -(idx + _OFFSET)).otherwise(F.lit(0))).cast("long")


def _representative(b: Column, gamma: float) -> Column:
    k = F.abs(b) - _OFFSET
    mag = F.lit(2.0) * F.pow(F.lit(gamma), k.cast("double")) / F.lit(gamma + 1)
    return F.when(b > 0, mag).when(b < 0, -mag).otherwise(F.lit(0.0))


def quantile_buckets(df: DataFrame, groups: Sequence[str], value: str,
                     rel_err: float = DEFAULT_RELATIVE_ERROR) -> DataFrame:
    """The sketch: (groups..., _b, _c) counts of non-NULL values per bucket.
    Sketches of finer groups merge by summing ``_c`` over coarser groups."""
    log_gamma = math.log((1 + rel_err) / (1 - rel_err))
    return (df.where(F.col(value).isNotNull())
            .select(*groups, _bucket(F.col(value).cast("double"), log_gamma).alias("_b"))
            .groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c")))


def quantiles_from_buckets(buckets: DataFrame, groups: Sequence[str], qs: Sequence[float],
                           names: Sequence[str], rel_err: float = DEFAULT_RELATIVE_ERROR) -> DataFrame:
    """Per group: ``n`` (exact count) and one column per quantile, each within
    ``rel_err`` of the exact quantile (the smallest value v with at least
    q * n values <= v)."""
    gamma = (1 + rel_err) / (1 - rel_err)
    groups = list(groups)
    merged = buckets.groupBy(*groups, "_b").agg(F.sum("_c").alias("_c"))
    # One row per bucket of a group: the running count is a bounded window.
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = merged.withColumn("_cum", F.sum("_c").over(w)) \
                   .withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))
    aggs = [F.first("_n").alias("n")]
    for q, name in zip(qs, names):
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col("_b"))).alias(f"_q_{name}"))
    per_group = ranked.groupBy(*groups).agg(*aggs)
    return per_group.select(*groups, "n", *[_representative(F.col(f"_q_{name}"), gamma).alias(name)
                                            for name in names])


def relative_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                       names: Sequence[str], rel_err: float = DEFAULT_RELATIVE_ERROR) -> DataFrame:
    return quantiles_from_buckets(quantile_buckets(df, groups, value, rel_err), groups, qs, names, rel_err)


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys on at least ``share`` of the non-NULL rows, with their counts and
    share.  At most ``1 / share`` keys can pass."""
    present = df.where(F.col(key).isNotNull())
    total = present.agg(F.count(F.lit(1)).alias("_total"))
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(total).where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select(key, F.col("_n").cast("double").alias("lineas"),
                    (F.col("_n") / F.col("_total")).cast("double").alias("cuota")))
