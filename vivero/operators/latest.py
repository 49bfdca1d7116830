"""Picking one row per key from versioned or redelivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str] | None,
          agg) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols],
                         F.col("_v._o").alias(order_col))


def latest_by(df: DataFrame, keys: str | Sequence[str], order_col: str,
              cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows of a key with an equal ``order_col`` are expected to be copies; if
    they are not, the greatest of the remaining columns wins, so the choice
    is still deterministic.  The aggregation is partial (map-side), so a key
    with many versions never moves all of them to one task.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return _pick(df, keys, order_col, cols, F.max)


def earliest_by(df: DataFrame, keys: str | Sequence[str], order_col: str,
                cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest non-NULL ``order_col``."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick(df, keys, order_col, cols, F.min)


def latest_values(df: DataFrame, keys: str | Sequence[str], order_col: str,
                  cols: Sequence[str]) -> DataFrame:
    """Per key, each column's value on the row with the greatest ``order_col``.

    One ``max_by`` per column: Catalyst drops the columns a query does not
    use, and fixed-width columns aggregate in a hash aggregate.  Use it where
    rows of a key with equal ``order_col`` are copies (otherwise values could
    come from different tied rows); ``latest_by`` is the general form.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in cols],
                                 F.max(order_col).alias(order_col))
