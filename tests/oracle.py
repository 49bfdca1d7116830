"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from vivero.sources.schemas import EXTRACTS


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _coarse(row: tuple) -> tuple:
    return tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row)


def _close(x: tuple, y: tuple) -> bool:
    return all(math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) if isinstance(u, float) and isinstance(v, float)
               else u == v for u, v in zip(x, y))


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in _coarse(row))


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Equal as multisets; doubles may differ by a relative 1e-9."""
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    la, lb = sorted(a.elements(), key=_sort_key), sorted(b.elements(), key=_sort_key)
    if len(la) == len(lb) and all(_close(x, y) for x, y in zip(la, lb)):
        return True, f"{len(la)} rows equal within float tolerance"
    only_a, only_b = a - b, b - a
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only spark: {list(only_a.items())[:3]}; only sql: {list(only_b.items())[:3]}")
