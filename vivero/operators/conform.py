"""Shaping rows into a target table's columns and types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType, strict: bool = False) -> DataFrame:
    """Select, rename and cast ``df`` into ``schema``.

    ``mapping`` maps each target column to a source column or SQL expression
    (missing targets are taken from the column of the same name).  Casts are
    ``try_cast``: a value that does not convert becomes NULL instead of
    failing the job, unless ``strict``.  Target columns with no source become typed NULLs.
    """
    cols = []
    for f in schema.fields:
        source = mapping.get(f.name, f.name if f.name in df.columns else None)
        if source is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            expr = F.col(source) if source in df.columns else F.expr(source)
            cols.append((expr.cast(f.dataType) if strict else expr.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)
