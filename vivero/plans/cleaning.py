"""Cleaning and correction of master data on its way to the mart.

Rules: every text value is trimmed of white space (tabs included), composed
to Unicode NFC and turned into NULL when nothing is left; inner text and case
are kept, so spellings such as 'Spain' and 'España' stay distinct.  A
negative credit limit becomes 0.00 (NULL stays NULL).  Product codes are
trimmed and upper-cased.  No row is added or dropped, and cleaning a cleaned
table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivero.functions.text import clean_text, norm_code
from vivero.sources.schemas import MONEY
from vivero.functions.sql_text import clean_sql, code_sql, limit_sql


def credit_limit(c: str = "limite_credito"):
    """Negative credit limits become 0.00; NULL stays NULL."""
    return F.when(F.col(c) < 0, F.lit(0).cast(MONEY)).otherwise(F.col(c)).cast(MONEY)


def clean_customers(cliente: DataFrame) -> DataFrame:
    cols = []
    for f in cliente.schema.fields:
        if f.name == "limite_credito":
            cols.append(credit_limit().alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(clean_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cliente.select(*cols)


def clean_products(producto: DataFrame) -> DataFrame:
    cols = [norm_code("codigo_producto").alias("codigo_producto") if f.name == "codigo_producto"
            else (clean_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                  else F.col(f.name))
            for f in producto.schema.fields]
    return producto.select(*cols)


def clean_categories(categoria: DataFrame) -> DataFrame:
    return categoria.select(clean_text("categoria").alias("categoria"),
                            clean_text("descripcion_texto").alias("descripcion"))


# Reference SQL (DuckDB) for the cleaned records; tests compare with it.

CLEAN_CUSTOMER_RECORDS_SQL = "SELECT codigo_cliente, " + ", ".join(
    f"{clean_sql(c)} AS {c}" for c in (
        "nombre_cliente", "nombre_contacto", "apellido_contacto", "telefono", "email",
        "linea_direccion1", "linea_direccion2", "ciudad", "region", "pais", "codigo_postal")
) + f", {limit_sql('limite_credito')} AS limite_credito, fecha_alta FROM cliente"

CLEAN_PRODUCT_RECORDS_SQL = f"SELECT {code_sql('codigo_producto')} AS codigo_producto, " + ", ".join(
    f"{clean_sql(c)} AS {c}" for c in ("nombre", "categoria", "dimensiones", "proveedor", "descripcion")
) + ", cantidad_en_stock, precio_venta, precio_proveedor FROM producto"


def clean_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Clean the given string columns (all string columns by default) with
    ``clean_text``; other columns pass through unchanged."""
    names = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[clean_text(c).alias(c) if c in names else F.col(c) for c in df.columns])


def correct_values(df: DataFrame, defaults: dict | None = None,
                   rules: dict | None = None) -> DataFrame:
    """Fill NULLs with ``defaults`` (column -> value) and apply ``rules``
    (column -> (condition, replacement)): rows where the condition holds get
    the replacement, others keep their value.  Types are kept."""
    defaults, rules = defaults or {}, rules or {}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in rules:
            cond, repl = rules[f.name]
            c = F.when(cond, F.lit(repl).cast(f.dataType)).otherwise(c)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)
