"""The four dimensions of the star: categories, products, customers, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.calendar import date_parts
from vivero.operators.keys import assign_surrogate_keys
from vivero.operators.skew import broadcast_if_small
from vivero.plans.cleaning import clean_categories, clean_customers, clean_products
from vivero.functions.sql_text import key_sql

HISTORY_START = dt.date(1900, 1, 1)


def dim_categoria(categoria: DataFrame) -> DataFrame:
    """One row per category with its cleaned description and a surrogate key."""
    cats = clean_categories(categoria)
    return assign_surrogate_keys(cats, "categoria", "categoria_sk") \
        .select("categoria_sk", "categoria", "descripcion")


def dim_producto(producto: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Products with the key of their category, matched on the cleaned name
    ignoring case; unknown or missing categories leave both columns NULL."""
    prods = clean_products(producto).select(
        "codigo_producto", "nombre", "proveedor", "precio_venta",
        F.lower("categoria").alias("_cat"))
    cats = broadcast_if_small(dim_cat.select(
        F.lower("categoria").alias("_cat"), "categoria", "categoria_sk"))
    joined = prods.join(cats, "_cat", "left").drop("_cat")
    return assign_surrogate_keys(joined, "codigo_producto", "producto_sk").select(
        "producto_sk", "codigo_producto", "nombre", "proveedor", "precio_venta",
        "categoria", "categoria_sk")


def dim_cliente(cliente: DataFrame) -> DataFrame:
    """Initial load of the customer dimension: one current version each."""
    cust = clean_customers(cliente).select(
        "codigo_cliente", "nombre_cliente", "ciudad", "pais", "limite_credito")
    keyed = assign_surrogate_keys(cust, "codigo_cliente", "cliente_sk")
    return keyed.select(
        "cliente_sk", "codigo_cliente", "nombre_cliente", "ciudad", "pais", "limite_credito",
        F.lit(True).alias("vigente"), F.lit(HISTORY_START).alias("fecha_ini"),
        F.lit(None).cast("date").alias("fecha_fin"))


def event_dates(pedido: DataFrame, pago: DataFrame) -> DataFrame:
    """Distinct non-NULL order and payment dates (every order version and
    payment row counts).  Each side is de-duplicated map-side first."""
    orders = pedido.select(F.col("fecha_pedido").alias("fecha")).where("fecha IS NOT NULL").distinct()
    pays = pago.select(F.col("fecha_pago").alias("fecha")).where("fecha IS NOT NULL").distinct()
    return orders.union(pays).distinct()


def calendar_rows(dates: DataFrame) -> DataFrame:
    parts = date_parts("fecha")
    return dates.select(parts[0], F.col("fecha"), *parts[1:])


def dim_tiempo(pedido: DataFrame, pago: DataFrame) -> DataFrame:
    """Calendar rows for every date with an order or a payment."""
    return calendar_rows(event_dates(pedido, pago))


def dim_tiempo_dense(pedido: DataFrame, pago: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order or payment date."""
    span = event_dates(pedido, pago).agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    days = span.where("lo IS NOT NULL").select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("fecha"))
    return calendar_rows(days)


# Reference SQL (DuckDB) for the calendar dimensions; tests compare with it.

_CALENDAR_COLUMNS_SQL = f"""{key_sql('fecha')} AS tiempo_sk, fecha, CAST(year(fecha) AS INTEGER) AS anio,
  CAST(quarter(fecha) AS INTEGER) AS trimestre, CAST(month(fecha) AS INTEGER) AS mes,
  CAST(day(fecha) AS INTEGER) AS dia"""

EVENT_DATES_SQL = """SELECT fecha_pedido AS fecha FROM pedido WHERE fecha_pedido IS NOT NULL
UNION SELECT fecha_pago FROM pago WHERE fecha_pago IS NOT NULL"""

DIM_TIEMPO_SQL = f"SELECT {_CALENDAR_COLUMNS_SQL} FROM ({EVENT_DATES_SQL})"

DIM_TIEMPO_DENSE_SQL = f"""SELECT {_CALENDAR_COLUMNS_SQL}
FROM (SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha
      FROM ({EVENT_DATES_SQL}))"""
