"""Approximate summaries, basket affinity, customer segments and forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivero.session import reliable_checkpoint, stored
from vivero.functions.money import line_total, money_sum
from vivero.functions.sql_text import code_sql
from vivero.functions.text import norm_code
from vivero.operators.sketches import (approx_distinct, heavy_hitters, quantile_buckets,
                                       quantiles_from_buckets)
from vivero.operators.skew import broadcast_if_small, salted_join
from vivero.plans.customers import rfm_metrics
from vivero.plans.facts import SalesModel


def approx_distinct_customers_by_month(m: SalesModel) -> DataFrame:
    rows = m.src.pedido.where(F.col("codigo_cliente").isNotNull() & F.col("fecha_pedido").isNotNull())
    return rows.groupBy(F.year("fecha_pedido").cast("int").alias("anio"),
                        F.month("fecha_pedido").cast("int").alias("mes")).agg(
        approx_distinct("codigo_cliente").alias("clientes"))


def approx_line_amount_quantiles(m: SalesModel) -> DataFrame:
    lines = m.src.detalle_pedido.select(norm_code("codigo_producto").alias("codigo_producto"),
                                        line_total().alias("importe"))
    # The sketch is built per product first (hot products collapse map-side),
    # then the product sketches merge into category sketches.
    per_product = quantile_buckets(lines, ["codigo_producto"], "importe")
    cats = m.dim_producto().select("codigo_producto", "categoria")
    per_cat = per_product.join(cats, "codigo_producto", "left").drop("codigo_producto")
    q = quantiles_from_buckets(per_cat, ["categoria"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("categoria", F.col("n").cast("bigint").alias("lineas"), "p50", "p90", "p99")


def approx_top_products(m: SalesModel, share: float = 0.01) -> DataFrame:
    codes = m.src.detalle_pedido.select(norm_code("codigo_producto").alias("codigo_producto"))
    return heavy_hitters(codes, "codigo_producto", share)


def order_baskets(m: SalesModel) -> DataFrame:
    """Distinct matched product codes per order."""
    known = m.src.producto.select(norm_code("codigo_producto").alias("codigo_producto")).distinct()
    items = m.src.detalle_pedido.select("codigo_pedido", norm_code("codigo_producto").alias("codigo_producto")).distinct()
    return salted_join(items, known, "codigo_producto", "inner", hot=m.hot_products(), seed_cols=["codigo_pedido"])


def product_pair_affinity(m: SalesModel, minimo: int = 20) -> DataFrame:
    """Pairs bought together in at least ``minimo`` orders.

    Products in fewer orders can't be in such a pair and go first.  The pairs
    of each order's other products (an order has some dozens of lines at most)
    are counted where they arise, so that only counts are shuffled.  Raise
    ``minimo`` with the number of orders to keep the result readable.
    """
    items = stored(order_baskets(m), "order-products")
    per_product = items.groupBy("codigo_producto").agg(F.count(F.lit(1)).alias("pedidos"))
    n = items.select("codigo_pedido").distinct().count()
    frequent = broadcast_if_small(per_product.where(F.col("pedidos") >= minimo).select("codigo_producto"))
    baskets = items.join(frequent, "codigo_producto", "left_semi").groupBy("codigo_pedido").agg(
        F.array_sort(F.collect_list("codigo_producto")).alias("items"))
    first = baskets.select("items", F.posexplode("items").alias("place", "codigo_a"))
    pairs = (first.select("codigo_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("codigo_b"))
             .groupBy("codigo_a", "codigo_b").agg(F.count(F.lit(1)).alias("juntos"))
             .where(F.col("juntos") >= minimo))
    a = per_product.select(F.col("codigo_producto").alias("codigo_a"), F.col("pedidos").alias("pedidos_a"))
    b = per_product.select(F.col("codigo_producto").alias("codigo_b"), F.col("pedidos").alias("pedidos_b"))
    j = pairs.join(a, "codigo_a").join(b, "codigo_b")
    nn = F.lit(float(n))
    return j.select(
        "codigo_a", "codigo_b", "juntos", "pedidos_a", "pedidos_b",
        (F.col("juntos") / nn).alias("soporte"),
        (F.col("juntos") / F.col("pedidos_a")).cast("double").alias("confianza_a_b"),
        (F.col("juntos") / F.col("pedidos_b")).cast("double").alias("confianza_b_a"),
        (F.col("juntos") * nn / (F.col("pedidos_a") * F.col("pedidos_b"))).cast("double").alias("lift"))


def customer_segments(m: SalesModel, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means on standardised recency, frequency and log value.  Segment 1
    is the cluster with the highest average value, k the lowest."""
    metrics = reliable_checkpoint(rfm_metrics(m))
    feats = metrics.select("*",
                           F.col("recencia").cast("double").alias("_r"),
                           F.log1p(F.col("frecuencia").cast("double")).alias("_f"),
                           F.log1p(F.greatest(F.col("monetario").cast("double"), F.lit(0.0))).alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(scaled)
    assigned = model.transform(scaled)
    order = assigned.groupBy("_cluster").agg(F.avg("_m").alias("_value"))
    # At most k rows: ranking them in one task is fine.
    order = order.withColumn("segmento", F.row_number().over(Window.orderBy(F.col("_value").desc())))
    return assigned.join(F.broadcast(order), "_cluster").select(
        "codigo_cliente", "recencia", "frecuencia", "monetario", F.col("segmento").cast("int"))


FORECAST_SCHEMA = "categoria string, anio int, mes int, ventas_prevista double"


def forecaster(horizon: int = 12):
    """The per-category model, built as a closure so executors receive it
    by value: a ridge regression on the gap-filled monthly history, with a
    trend and month-of-year effects.  The less history there is, the closer
    the forecast stays to its mean.  ``_end`` is the last month of all sales;
    a category without sales up to then sold nothing in those months."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["_m"].min()), int(pdf["_end"].iloc[0])
        months = np.arange(lo, hi + 1)
        y = np.zeros(len(months))
        y[pdf["_m"].to_numpy() - lo] = pdf["ventas"].astype(float).to_numpy()
        future = np.arange(hi + 1, hi + 1 + horizon)

        def design(ms):
            return np.column_stack([(ms - months.mean()) / 12, ms[:, None] % 12 == np.arange(12)])

        x = design(months)
        centre = x.mean(axis=0)
        coef = np.linalg.solve((x - centre).T @ (x - centre) + 0.5 * np.eye(x.shape[1]), (x - centre).T @ (y - y.mean()))
        pred = y.mean() + (design(future) - centre) @ coef
        return pd.DataFrame({"categoria": pdf["categoria"].iloc[0],
                             "anio": (future // 12).astype("int32"),
                             "mes": (future % 12 + 1).astype("int32"),
                             "ventas_prevista": np.maximum(pred, 0.0)})

    return fit


def monthly_sales_forecast(m: SalesModel, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of sales per category.  The history is first
    aggregated to one row per category and month, so each forecast group
    holds at most one row per month of history."""
    lines = m.lines().where(F.col("fecha_pedido").isNotNull()).groupBy(
        "codigo_producto", (F.col("anio") * 12 + F.month("fecha_pedido") - 1).alias("_m")).agg(
        money_sum("total_linea").alias("ventas"))
    cats = m.dim_producto().where(F.col("categoria").isNotNull()).select("codigo_producto", "categoria")
    monthly = lines.join(cats, "codigo_producto").groupBy("categoria", "_m").agg(
        F.sum("ventas").cast("double").alias("ventas"))
    # One row per category and month: a small window.
    monthly = monthly.withColumn("_end", F.max("_m").over(Window.partitionBy()))
    return monthly.groupBy("categoria").applyInPandas(forecaster(horizon),
                                                     FORECAST_SCHEMA)


# Reference SQL (DuckDB) for the exactly defined pair counts (minimum 20 orders).
PRODUCT_PAIR_AFFINITY_SQL = f"""WITH k AS (SELECT DISTINCT {code_sql('codigo_producto')} AS c FROM producto),
i AS (SELECT DISTINCT d.codigo_pedido, {code_sql('d.codigo_producto')} AS c
      FROM detalle_pedido d JOIN k ON k.c = {code_sql('d.codigo_producto')}),
n AS (SELECT count(DISTINCT codigo_pedido) AS n FROM i),
pp AS (SELECT c, count(*) AS pedidos FROM i GROUP BY 1),
pr AS (SELECT a.c AS ca, b.c AS cb, count(*) AS juntos FROM i a JOIN i b
       ON a.codigo_pedido = b.codigo_pedido AND a.c < b.c GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT pr.ca AS codigo_a, pr.cb AS codigo_b, pr.juntos, pa.pedidos AS pedidos_a, pb.pedidos AS pedidos_b,
  CAST(pr.juntos AS DOUBLE) / n.n AS soporte, CAST(pr.juntos AS DOUBLE) / pa.pedidos AS confianza_a_b,
  CAST(pr.juntos AS DOUBLE) / pb.pedidos AS confianza_b_a,
  CAST(pr.juntos AS DOUBLE) * n.n / (CAST(pa.pedidos AS DOUBLE) * pb.pedidos) AS lift
FROM pr JOIN pp pa ON pa.c = pr.ca JOIN pp pb ON pb.c = pr.cb CROSS JOIN n"""
