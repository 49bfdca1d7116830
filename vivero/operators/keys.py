"""Repeatable surrogate keys and global ranks without a single-partition window.

A global ``row_number()`` or ``rank()`` moves every row into one task.  Here
Spark cuts the rows into value ranges of about equal size, as many as the
number of rows asks for, and they are written with their range's number.  Rows
are then numbered inside their range (one task per range) and each range is
shifted by the number of rows in the ranges before it, a table with one row
per range.  Equal values always fall in the same range, so ties are handled
exactly, and the result does not depend on partitioning, file order or reruns.
Columns where one value may cover a large share of the rows are ranked per
distinct value instead (``rank_by_value``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivero.operators.skew import SMALL_ROWS, hot_keys, salted_join
from vivero.session import stored

ROWS_PER_RANGE = 2_000_000


def in_ranges(df: DataFrame, order_cols: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``: the number of the value range that a row falls in, in ``order_cols`` order.

    Spark samples the boundaries while it shuffles.  The rows are written, so
    that all later jobs see the same ranges.  Rows that fit one range stay
    where they are.
    """
    ranges = math.ceil(df.count() / rows_per_range)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0))
    return stored(df.repartitionByRange(ranges, *order_cols).withColumn("_range", F.spark_partition_id()), "ranges")


def count_smaller(df: DataFrame, order_cols: str | Sequence[str], out: str,
                  rows_per_range: int = ROWS_PER_RANGE, flag_repeats: str | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ordering value is strictly smaller.

    That is ``rank() - 1`` over the whole frame, computed range by range.
    Rows with a NULL ordering value get NULL and are not counted.  With
    ``flag_repeats`` set, a boolean column of that name marks rows whose value
    equals the previous row's (a repeated value).
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    cols = [F.col(c) for c in order_cols]
    has_null = F.greatest(*[c.isNull() for c in cols]) if len(cols) > 1 else cols[0].isNull()
    ranged = in_ranges(df, order_cols, rows_per_range).withColumn(
        "_range", F.when(has_null, F.lit(-1)).otherwise(F.col("_range")))
    sizes = ranged.where(F.col("_range") >= 0).groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: safe to order and broadcast.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    ranked = ranged.withColumn("_rank", F.rank().over(within))
    if flag_repeats:
        prev = [F.lag(c).over(within) for c in order_cols]
        same = F.lit(True)
        for c, p in zip(order_cols, prev):
            same = same & F.col(c).eqNullSafe(p)
        ranked = ranked.withColumn(flag_repeats, F.coalesce(same & (F.row_number().over(within) > 1), F.lit(False)))
    joined = ranked.join(F.broadcast(offsets), "_range", "left")
    value = F.when(F.col("_range") >= 0, F.col("_offset") + F.col("_rank") - 1).cast("bigint")
    return joined.withColumn(out, value).drop("_range", "_rank", "_offset")


def assign_surrogate_keys(df: DataFrame, natural_key: str | Sequence[str], sk: str,
                          start: int = 1, **kw) -> DataFrame:
    """Consecutive keys from ``start`` in ascending natural-key order.

    A NULL or repeated natural key fails the job when the result is computed
    (the error is raised inside the tasks, so no output is committed).
    """
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    numbered = count_smaller(df, keys, "_s", flag_repeats="_repeat", **kw)
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    value = (F.when(null_key, F.raise_error(F.lit(f"NULL natural key in {'/'.join(keys)}")))
             .when(F.col("_repeat"), F.raise_error(F.concat(F.lit("repeated natural key "), key_text)))
             .otherwise(F.lit(start) + F.col("_s")).cast("bigint"))
    return numbered.select(value.alias(sk), *df.columns)


def keep_keys(df: DataFrame, published: DataFrame, natural_key: str | Sequence[str], sk: str,
              used: int = 0, **kw) -> DataFrame:
    """Rows of ``df`` with the surrogate key that ``published`` gives their
    natural key; rows not published yet get keys above all published ones and
    above ``used``, the highest key that was ever given."""
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    rows = df.drop(sk)
    old = published.select(*keys, F.col(sk).alias("_old"))
    joined = stored(rows.join(old, keys, "left").select(*rows.columns, "_old"), "kept-keys")
    kept = joined.where(F.col("_old").isNotNull()).select(F.col("_old").alias(sk), *rows.columns)
    top = max(used, published.agg(F.max(sk)).first()[0] or 0)
    fresh = assign_surrogate_keys(joined.where(F.col("_old").isNull()).drop("_old"), keys, sk, start=top + 1, **kw)
    return kept.unionByName(fresh)


def rank_by_value(df: DataFrame, col: str, out: str, rows_per_range: int = ROWS_PER_RANGE,
                  hot_support: float = 0.01) -> DataFrame:
    """Add ``out`` = number of rows whose ``col`` is strictly smaller (NULL
    for a NULL value), for columns with many repeated values.

    Rows first collapse to one row per distinct value with its count (a
    map-side combined aggregation, so a value held by a third of the rows is
    one row).  The distinct values are ranked range by range with their
    counts as weights, and the result is joined back on the value: by
    broadcast when the distinct values are checked to be few, otherwise with
    values holding at least ``hot_support`` of the rows spread over salted
    sub-keys.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    ranged = in_ranges(counts, [col], rows_per_range)
    sizes = ranged.groupBy("_range").agg(F.sum("_w").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    values = (ranged.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))
              .join(F.broadcast(offsets), "_range")
              .select(col, (F.col("_offset") + F.col("_before")).cast("bigint").alias(out)))
    if values.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        # Few distinct values (checked): every row finds its rank locally.
        return df.join(F.broadcast(values), col, "left")
    return salted_join(df, values, col, "left", hot=hot_keys(df, col, hot_support))


def running_sum(df: DataFrame, group: str, order_cols: Sequence[str], value: str, out: str,
                inclusive: bool = False, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``group`` that
    come before this row in ``order_cols`` order (and the row itself when
    ``inclusive``); 0 when there are none.  ``order_cols`` must order the rows
    of a group strictly.

    A window partitioned by ``group`` would put a group holding a third of
    the rows into one task.  Here rows are cut into ranges of
    (group, order_cols); each range sums its own rows (one task per range),
    and the sums of a group's earlier ranges come from a table with one row
    per group and range.
    """
    ranged = in_ranges(df, [group, *order_cols], rows_per_range)
    per_range = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_rs"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(group, "_range", F.coalesce(F.sum("_rs").over(earlier), F.lit(0)).alias("_off"))
    upto = -1 if not inclusive else 0
    inside = Window.partitionBy("_range", group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    summed = ranged.withColumn("_in", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, [group, "_range"]).withColumn(out, F.col("_off") + F.col("_in")) \
                 .drop("_range", "_off", "_in")
