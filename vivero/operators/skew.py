"""Joins that stay balanced when a few keys carry a large share of the rows.

A sort-merge join sends all rows of one key to one task.  ``hot_keys`` counts
the keys that hold at least ``support`` of the rows (a map-side combined
aggregation of one column; at most ``1 / support`` keys come
back to the driver).  ``salted_join`` then spreads the rows of those keys over
``salts`` sub-keys and replicates only the matching rows of the other side,
which adds at most ``len(hot) * salts`` rows there.  Adaptive execution's skew
join remains on as a second line of defence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivero.session import stored

DEFAULT_SUPPORT = 0.01


def hot_keys(df: DataFrame, key: str, support: float = DEFAULT_SUPPORT) -> list:
    """Non-NULL keys that occur on at least ``support`` of the rows.

    Counted exactly with a map-side combined aggregation of the key column
    alone; at most ``1 / support`` keys can pass, so the list that reaches the
    driver is bounded whatever the data size.
    """
    col = df.select(key)
    total = col.count()
    if total == 0:
        return []
    threshold = math.ceil(support * total)
    rows = (col.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= threshold).collect())
    return sorted(r[0] for r in rows)


def default_salts(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                hot: Sequence | None = None, salts: int | None = None,
                seed_cols: Sequence[str] | None = None,
                extra: Column | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``key`` (kept once, from ``left``).

    ``extra`` is an optional additional join condition written with column
    names that are unique to one side.  Rows of ``hot`` keys on the left, and
    rows without a key, are spread over ``salts`` sub-keys, chosen by a hash of
    ``seed_cols`` so that a recomputed task assigns every row to the same
    sub-key.
    """
    rkey = f"_r_{key}"
    r = right.withColumnRenamed(key, rkey)
    salts = salts or default_salts(left)
    seed = [F.col(c) for c in (seed_cols or left.columns)]
    spread = F.col(key).isNull() | F.col(key).isin(list(hot)) if hot else F.col(key).isNull()
    l_salted = left.withColumn(
        "_salt", F.when(spread, F.pmod(F.xxhash64(*seed), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    sub_keys = F.array(F.lit(0))
    if hot:
        sub_keys = F.when(F.col(rkey).isin(list(hot)), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(sub_keys)
    r_salted = r.withColumn("_rsalt", F.explode(sub_keys))
    cond = (F.col(key) == F.col(rkey)) & (F.col("_salt") == F.col("_rsalt"))
    if extra is not None:
        cond = cond & extra
    return l_salted.join(r_salted, cond, how).drop(rkey, "_salt", "_rsalt")


SMALL_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Broadcast hint only after checking that ``df`` has at most ``max_rows``
    rows (the check reads at most ``max_rows + 1`` rows); otherwise the frame
    is returned unchanged and Spark plans a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: Words of 64 numbers each that are broadcast at most.
BROADCAST_WORDS = 2_000_000


def among(df: DataFrame, numbers: DataFrame, key: str, found: bool = True) -> DataFrame:
    """The rows of ``df`` whose whole number ``key`` is in ``numbers``, or is not (``found=False``).

    The numbers are broadcast as bits, 64 to a word, so that ``df`` isn't
    shuffled; if they are so many and so far apart that this takes too many
    words, the two are joined.
    """
    bits = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    words = stored(numbers.where(F.col(key).isNotNull()).groupBy(F.shiftright(F.col(key).cast("long"), 6).alias("_word"))
                   .agg(F.bit_or(bits).alias("_bits")), "numbers")
    if words.count() > BROADCAST_WORDS:
        return df.join(numbers.select(key), key, "left_semi" if found else "left_anti")
    held = F.expr(f"coalesce(getbit(_bits, cast({key} & 63 as int)), 0) = 1")
    marked = df.withColumn("_of_word", F.shiftright(F.col(key).cast("long"), 6)).join(
        F.broadcast(words), F.col("_of_word") == F.col("_word"), "left")
    return marked.where(held if found else ~held).select(*df.columns)


def lookup_keys(fact: DataFrame, dim: DataFrame, on: str, sk: str | list[str],
                seed_cols: Sequence[str] | None = None, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Resolve the natural key ``on`` of every fact row to the dimension's
    surrogate key(s) ``sk``; unmatched rows keep a NULL key (a left join).
    Hot natural keys of the fact are salted."""
    sks = [sk] if isinstance(sk, str) else list(sk)
    return salted_join(fact, dim.select(on, *sks), on, "left", hot=hot_keys(fact, on, support),
                       seed_cols=seed_cols)
