"""Exact money arithmetic: decimals throughout, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivero.sources.schemas import LINE_MONEY, MONEY, SUM_MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(cantidad: Column | str = "cantidad",
               precio: Column | str = "precio_unidad") -> Column:
    """cantidad x precio as decimal(18,2); NULL when either side is NULL."""
    return (_col(cantidad).cast("decimal(10,0)") * _col(precio)).cast(LINE_MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(38,2); NULL over only NULLs."""
    return F.sum(_col(c)).cast(SUM_MONEY)


def money_sum0(c: Column | str) -> Column:
    """Sum of a money column as decimal(38,2); 0.00 over no values."""
    return F.coalesce(money_sum(c), F.lit(0).cast(SUM_MONEY))


def to_money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is NULL or 0."""
    d = as_double(den)
    return F.when(d != 0, as_double(num) / d)
