"""Calendar expressions shared by the time dimension and the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd (NULL for a NULL date)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """tiempo_sk, anio, trimestre, mes, dia of a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        date_key(d).alias("tiempo_sk"),
        F.year(d).cast("int").alias("anio"),
        F.quarter(d).cast("int").alias("trimestre"),
        F.month(d).cast("int").alias("mes"),
        F.dayofmonth(d).cast("int").alias("dia"),
    ]


def month_index(d: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d) - 1


def wall_clock(moment: dt.datetime) -> Column:
    """A time without zone as a literal, the same whatever zones the driver and the session are in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
