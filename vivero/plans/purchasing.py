"""Questions of the purchasing department: what to reorder, and which discounts pay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.sql_text import clean_sql, code_sql, trim_sql
from vivero.functions.text import norm_code
from vivero.plans.cleaning import clean_products
from vivero.plans.customers import not_rejected
from vivero.plans.facts import LATEST_ORDERS_SQL, SalesModel


def reorder_proposal(m: SalesModel, corte: dt.date | None = None, ventana: int = 90, cobertura: int = 30) -> DataFrame:
    """What to order of each product so that its stock lasts for ``cobertura`` days.

    The rate of sale is that of the ``ventana`` days up to ``corte`` (by default
    the last order date).  Units that are owed (a negative stock) are ordered too.
    """
    if corte is None:
        corte = m.src.pedido.agg(F.max("fecha_pedido")).first()[0]
    day = F.lit(corte).cast("date")
    recent = m.orders().where((F.col("fecha_pedido") > F.date_sub(day, ventana)) & (F.col("fecha_pedido") <= day) & not_rejected())
    sold = (m.src.detalle_pedido.join(recent.select("codigo_pedido"), "codigo_pedido", "left_semi")
            .groupBy(norm_code("codigo_producto").alias("codigo_producto")).agg(F.sum("cantidad").alias("vendidas")))
    need = F.col("vendidas") * F.lit(cobertura)
    # Rounded up for negative sales too.
    units = F.call_function("div", need + F.pmod(-need, F.lit(ventana)), F.lit(ventana))
    products = clean_products(m.src.producto).select("codigo_producto", "proveedor", F.col("cantidad_en_stock").alias("stock"))
    return (products.join(sold, "codigo_producto", "left")
            .withColumn("vendidas", F.coalesce("vendidas", F.lit(0)).cast("bigint"))
            .withColumn("pedir", (units - F.col("stock")).cast("bigint")).where("pedir > 0"))


def price_sensitivity_by_product(m: SalesModel, minimo: int = 30) -> DataFrame:
    """The slope of log quantity over log price for each product with at least ``minimo`` lines and two prices.

    All sums of the regression are collected in one pass with partial sums, so
    a product with a third of all lines is no heavier than others.
    """
    if minimo < 3:
        raise ValueError("a slope with an error needs at least 3 lines")
    x, y = F.log(F.col("precio_unidad").cast("double")), F.log(F.col("cantidad").cast("double"))
    fits = (m.src.detalle_pedido.where((F.col("cantidad") > 0) & (F.col("precio_unidad") > 0))
            .groupBy(norm_code("codigo_producto").alias("codigo_producto"))
            .agg(F.count(F.lit(1)).alias("lineas"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
                 F.regr_syy(y, x).alias("syy"), (F.min("precio_unidad") < F.max("precio_unidad")).alias("prices"),
                 (F.min("cantidad") < F.max("cantidad")).alias("amounts"))
            .where((F.col("lineas") >= minimo) & F.col("prices")))
    known = m.src.producto.select(norm_code("codigo_producto").alias("codigo_producto"))
    rest = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    zero = F.lit(0.0)
    return fits.join(known, "codigo_producto", "left_semi").select(
        "codigo_producto", "lineas", F.when(F.col("amounts"), F.col("sxy") / F.col("sxx")).otherwise(zero).alias("elasticidad"),
        F.when(F.col("amounts"), F.sqrt(rest / (F.col("lineas") - 2) / F.col("sxx"))).otherwise(zero).alias("error_estandar"))


# Reference SQL (DuckDB) for the default parameters.
REORDER_PROPOSAL_SQL = f"""WITH c AS (SELECT max(fecha_pedido) AS corte FROM pedido),
s AS (SELECT {code_sql('d.codigo_producto')} AS codigo, sum(d.cantidad) AS vendidas
      FROM detalle_pedido d JOIN ({LATEST_ORDERS_SQL}) o USING (codigo_pedido), c
      WHERE o.fecha_pedido > c.corte - 90 AND o.fecha_pedido <= c.corte AND upper({trim_sql('o.estado')}) IS DISTINCT FROM 'RECHAZADO'
      GROUP BY 1)
SELECT {code_sql('p.codigo_producto')} AS codigo_producto, {clean_sql('p.proveedor')} AS proveedor, p.cantidad_en_stock AS stock,
  CAST(coalesce(vendidas, 0) AS BIGINT) AS vendidas,
  CAST(ceil(coalesce(vendidas, 0) * 30 / 90.0) - p.cantidad_en_stock AS BIGINT) AS pedir
FROM producto p LEFT JOIN s ON s.codigo = {code_sql('p.codigo_producto')}
WHERE ceil(coalesce(vendidas, 0) * 30 / 90.0) > p.cantidad_en_stock"""

PRICE_SENSITIVITY_BY_PRODUCT_SQL = f"""WITH l AS (
  SELECT {code_sql('codigo_producto')} AS codigo_producto, ln(CAST(precio_unidad AS DOUBLE)) AS x, ln(CAST(cantidad AS DOUBLE)) AS y
  FROM detalle_pedido WHERE cantidad > 0 AND precio_unidad > 0),
m AS (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM l WINDOW w AS (PARTITION BY codigo_producto)),
b AS (SELECT *, sum(dx * dy) OVER w / sum(dx * dx) OVER w AS b, max(x) OVER w > min(x) OVER w AS varia,
             max(y) OVER w > min(y) OVER w AS reacciona FROM m WINDOW w AS (PARTITION BY codigo_producto))
SELECT codigo_producto, count(*) AS lineas, CASE WHEN any_value(reacciona) THEN any_value(b) ELSE 0 END AS elasticidad,
  CASE WHEN any_value(reacciona) THEN sqrt(sum((dy - b * dx) * (dy - b * dx)) / (count(*) - 2) / sum(dx * dx)) ELSE 0 END AS error_estandar
FROM b WHERE varia AND codigo_producto IN (SELECT {code_sql('codigo_producto')} FROM producto)
GROUP BY 1 HAVING count(*) >= 30"""
