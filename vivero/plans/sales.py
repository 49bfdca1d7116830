"""Sales analyses over the order-line fact.

Every analysis aggregates the lines first, at the finest grain it needs
(partial aggregation runs map-side, so hot products or customers never put
their raw lines in one task), and only then joins descriptive attributes
from the dimensions onto the much smaller aggregate.

Measures: ``lineas`` counts lines, ``unidades`` sums ``cantidad``, ``ventas``
sums ``total_linea``; NULLs are skipped and a sum over only NULLs is NULL.
Subtotal rows carry ``nivel`` to tell them from real NULL groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum, money_sum0, ratio
from vivero.functions.text import clean_text, clean_upper, norm_code, strip_space
from vivero.functions.sql_text import clean_sql, code_sql, trim_sql
from vivero.operators.skew import salted_join
from vivero.sources.schemas import SUM_MONEY
from vivero.plans.facts import DIM_PRODUCTO_SQL, LATEST_ORDERS_SQL, SALES_LINES_SQL, SalesModel


def sales_measures(lines_col: str | None = None) -> list[Column]:
    """lineas, unidades, ventas over raw lines, or re-summed over partial
    aggregates when ``lines_col`` names their line-count column."""
    if lines_col:
        return [F.sum(lines_col).cast("bigint").alias("lineas"),
                F.sum("unidades").cast("bigint").alias("unidades"),
                money_sum("ventas").alias("ventas")]
    return [F.count(F.lit(1)).alias("lineas"),
            F.sum("cantidad").cast("bigint").alias("unidades"),
            money_sum("total_linea").alias("ventas")]


def _nivel(*cols: str) -> Column:
    total = None
    for c in cols:
        g = F.grouping(c).cast("int")
        total = g if total is None else total + g
    return total.alias("nivel")


def sales_by_time_rollup(m: SalesModel) -> DataFrame:
    lines = m.lines().select(
        "anio", F.quarter("fecha_pedido").cast("int").alias("trimestre"),
        F.month("fecha_pedido").cast("int").alias("mes"),
        F.dayofmonth("fecha_pedido").cast("int").alias("dia"),
        "cantidad", "total_linea")
    # Day-level partial aggregate first, so the rollup expands days, not lines.
    daily = lines.groupBy("anio", "trimestre", "mes", "dia").agg(*sales_measures())
    return daily.rollup("anio", "trimestre", "mes", "dia").agg(
        _nivel("dia", "mes", "trimestre", "anio"), *sales_measures("lineas")
    ).select("anio", "trimestre", "mes", "dia", F.col("nivel").cast("int"),
             "lineas", "unidades", "ventas")


def _by_product(m: SalesModel, *groups: str) -> DataFrame:
    """Lines aggregated per (groups..., codigo_producto)."""
    return m.lines().groupBy(*groups, "codigo_producto").agg(*sales_measures())


def sales_by_category_quarter(m: SalesModel) -> DataFrame:
    lines = m.lines().withColumn("trimestre", F.quarter("fecha_pedido").cast("int"))
    per_product = lines.groupBy("anio", "trimestre", "codigo_producto").agg(*sales_measures())
    cats = m.dim_producto().select("codigo_producto", "categoria")
    j = per_product.join(cats, "codigo_producto", "left")
    return j.groupBy("anio", "trimestre", "categoria").agg(*sales_measures("lineas"))


def sales_by_product(m: SalesModel) -> DataFrame:
    per_order = m.lines().groupBy("codigo_producto", "codigo_pedido").agg(*sales_measures())
    per_product = per_order.groupBy("codigo_producto").agg(
        *sales_measures("lineas"), F.count(F.lit(1)).alias("pedidos"))
    names = m.dim_producto().select("codigo_producto", "nombre", "categoria")
    return per_product.join(names, "codigo_producto", "left").select(
        "codigo_producto", "nombre", "categoria", "lineas", "unidades", "ventas", "pedidos")


def sales_by_supplier(m: SalesModel) -> DataFrame:
    per_product = _by_product(m)
    prods = m.dim_producto().select(
        "codigo_producto", F.lower("proveedor").alias("proveedor"), F.lit(1).alias("_matched"))
    j = per_product.join(prods, "codigo_producto", "left")
    return j.groupBy("proveedor").agg(
        F.count(F.when(F.col("_matched") == 1, F.col("codigo_producto"))).alias("productos"),
        *sales_measures("lineas"))


def sales_by_customer(m: SalesModel) -> DataFrame:
    per_order = m.lines().groupBy("codigo_cliente", "codigo_pedido").agg(*sales_measures())
    per_customer = per_order.groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"), *sales_measures("lineas"))
    names = m.src.cliente.select("codigo_cliente", clean_text("nombre_cliente").alias("nombre_cliente"))
    return per_customer.join(names, "codigo_cliente", "left").select(
        "codigo_cliente", "nombre_cliente", "pedidos", "lineas", "unidades", "ventas")


def customer_sales(m: SalesModel) -> DataFrame:
    """Per customer (NULL included) partial sales measures."""
    return m.lines().groupBy("codigo_cliente").agg(*sales_measures())


def sales_by_geography_rollup(m: SalesModel) -> DataFrame:
    per_customer = customer_sales(m)
    geo = m.src.cliente.select("codigo_cliente", clean_upper("pais").alias("pais"),
                               clean_upper("ciudad").alias("ciudad"))
    j = per_customer.join(geo, "codigo_cliente", "left")
    per_city = j.groupBy("pais", "ciudad").agg(*sales_measures("lineas"))
    return per_city.rollup("pais", "ciudad").agg(
        _nivel("ciudad", "pais"), *sales_measures("lineas")
    ).select("pais", "ciudad", F.col("nivel").cast("int"), "lineas", "unidades", "ventas")


def category_mix_by_country(m: SalesModel) -> DataFrame:
    per_cp = m.lines().groupBy("anio", "codigo_cliente", "codigo_producto").agg(
        money_sum("total_linea").alias("ventas"))
    cats = m.dim_producto().select("codigo_producto", "categoria")
    per_cc = salted_join(per_cp, cats, "codigo_producto", "left", hot=m.hot_products(),
                         seed_cols=["anio", "codigo_cliente"]).groupBy(
        "anio", "codigo_cliente", "categoria").agg(money_sum("ventas").alias("ventas"))
    geo = m.src.cliente.select("codigo_cliente", clean_upper("pais").alias("pais"))
    per_country = per_cc.join(geo, "codigo_cliente", "left").groupBy(
        "anio", "pais", "categoria").agg(money_sum("ventas").alias("ventas"))
    # One row per category of a year and country: a bounded window.
    total = F.sum("ventas").over(Window.partitionBy("anio", "pais"))
    return per_country.select("anio", "pais", "categoria", "ventas",
                              ratio(F.col("ventas"), total).alias("cuota"))


def top_products_per_category(m: SalesModel, top: int = 5) -> DataFrame:
    per_product = m.lines().where(F.col("anio").isNotNull()).groupBy(
        "anio", "codigo_producto").agg(
        money_sum("total_linea").alias("ventas"), F.sum("cantidad").cast("bigint").alias("unidades"))
    cats = m.dim_producto().where(F.col("categoria").isNotNull()).select("codigo_producto", "categoria")
    j = per_product.join(cats, "codigo_producto", "inner")
    w = Window.partitionBy("anio", "categoria").orderBy(
        F.col("ventas").desc_nulls_last(), F.col("codigo_producto").asc())
    ranked = j.withColumn("puesto", F.row_number().over(w)).where(F.col("puesto") <= top)
    return ranked.select("anio", "categoria", F.col("puesto").cast("int"), "codigo_producto",
                         "ventas", "unidades")


def top_customers_by_sales(m: SalesModel, top: int = 20) -> DataFrame:
    per_customer = m.lines().groupBy("codigo_cliente").agg(money_sum("total_linea").alias("ventas"))
    grand = m.lines().agg(money_sum("total_linea").alias("_all"))
    known = m.src.cliente.select("codigo_cliente", clean_text("nombre_cliente").alias("nombre_cliente"))
    ranked = (per_customer.join(known, "codigo_cliente", "inner")
              .orderBy(F.col("ventas").desc_nulls_last(), F.col("codigo_cliente").asc())
              .limit(top))
    w = Window.orderBy(F.col("ventas").desc_nulls_last(), F.col("codigo_cliente").asc())
    # The top-k result has at most ``top`` rows, so numbering it in one task is fine.
    return ranked.crossJoin(grand).select(
        F.row_number().over(w).cast("int").alias("puesto"), "codigo_cliente", "nombre_cliente",
        "ventas", ratio(F.col("ventas"), F.col("_all")).alias("cuota"))


def monthly_sales_growth(m: SalesModel) -> DataFrame:
    monthly = m.lines().where(F.col("fecha_pedido").isNotNull()).groupBy(
        "anio", F.month("fecha_pedido").cast("int").alias("mes")).agg(
        money_sum("total_linea").alias("ventas"))
    idx = F.col("anio") * 12 + F.col("mes") - 1
    cur = monthly.withColumn("_m", idx)
    prev_m = monthly.select((idx + 1).alias("_m"), F.col("ventas").alias("ventas_mes_anterior"))
    prev_y = monthly.select((idx + 12).alias("_m"), F.col("ventas").alias("ventas_anio_anterior"))
    j = cur.join(prev_m, "_m", "left").join(prev_y, "_m", "left")

    def growth(base: str) -> Column:
        return ratio(F.col("ventas") - F.col(base), F.col(base))

    return j.select("anio", "mes", "ventas", "ventas_mes_anterior", "ventas_anio_anterior",
                    growth("ventas_mes_anterior").alias("crecimiento_mensual"),
                    growth("ventas_anio_anterior").alias("crecimiento_interanual"))


def order_status_summary(m: SalesModel) -> DataFrame:
    orders = m.orders().select("codigo_pedido", F.year("fecha_pedido").cast("int").alias("anio"),
                               F.upper(strip_space("estado")).alias("estado"))
    per_order = m.src.detalle_pedido.groupBy("codigo_pedido").agg(
        F.count(F.lit(1)).alias("_n"),
        money_sum(line_total()).alias("_v"))
    j = orders.join(per_order, "codigo_pedido", "left")
    return j.groupBy("anio", "estado").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count(F.when(F.col("_n").isNull(), 1)).alias("sin_lineas"),
        money_sum0("_v").alias("ventas"))


def basket_size_distribution(m: SalesModel) -> DataFrame:
    orders = m.src.pedido.select("codigo_pedido").distinct()
    per_order = m.src.detalle_pedido.groupBy("codigo_pedido").agg(
        F.count(F.lit(1)).alias("_n"), money_sum0(line_total()).alias("_v"))
    j = orders.join(per_order, "codigo_pedido", "left").select(
        F.coalesce("_n", F.lit(0)).cast("int").alias("lineas"),
        F.coalesce("_v", F.lit(0).cast(SUM_MONEY)).alias("_v"))
    # The exact sum of amounts, divided once in double precision at the end.
    return j.groupBy("lineas").agg(F.count(F.lit(1)).alias("pedidos"),
                                   (F.sum("_v").cast("double") / F.count(F.lit(1))).alias("importe_medio"))


def discount_report(m: SalesModel) -> DataFrame:
    lines = m.src.detalle_pedido.select(norm_code("codigo_producto").alias("codigo_producto"),
                                        "cantidad", "precio_unidad")
    # Lines collapse to one row per product and unit price before the join.
    per_price = lines.groupBy("codigo_producto", "precio_unidad").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(F.col("cantidad").isNotNull(), 1)).alias("_valid"),
        F.sum("cantidad").cast("bigint").alias("_qty"))
    prods = m.src.producto.select(norm_code("codigo_producto").alias("codigo_producto"), "precio_venta")
    j = per_price.join(prods, "codigo_producto", "inner")
    disc = (F.col("precio_unidad").isNotNull() & (F.col("precio_venta") > 0)
            & (F.col("precio_venta") > F.col("precio_unidad")) & (F.col("_valid") > 0))
    rate = 1 - F.col("precio_unidad").cast("double") / F.col("precio_venta").cast("double")
    given = (F.col("precio_venta") - F.col("precio_unidad")) * F.col("_qty").cast("decimal(20,0)")
    out = j.groupBy("codigo_producto").agg(
        F.sum(F.when(disc, F.col("_valid"))).cast("bigint").alias("lineas"),
        F.sum("_all").cast("bigint").alias("lineas_total"),
        money_sum(F.when(disc, given)).alias("descuento"),
        (F.sum(F.when(disc, rate * F.col("_valid"))) / F.sum(F.when(disc, F.col("_valid")))).alias("descuento_medio"))
    return out.where(F.col("lineas") > 0).select(
        "codigo_producto", "lineas", "lineas_total", "descuento", "descuento_medio")


def product_margin_by_category(m: SalesModel) -> DataFrame:
    """Gross margin per year and category: sales against supplier cost.

    ``ventas`` sums every line; ``ventas_con_coste`` only lines whose product
    has a cost (``precio_proveedor``) and whose amount is known, ``coste`` is
    their quantity times that cost, ``margen`` the difference and
    ``margen_pct`` its share of ``ventas_con_coste``.  Lines are summed per
    year and product before the product join.
    """
    per_product = m.lines().groupBy("anio", "codigo_producto").agg(
        money_sum("total_linea").alias("_v"),
        F.sum(F.when(F.col("total_linea").isNotNull(), F.col("cantidad"))).cast("bigint").alias("_q"))
    prods = m.src.producto.select(norm_code("codigo_producto").alias("codigo_producto"), "precio_proveedor")
    cats = m.dim_producto().select("codigo_producto", "categoria")
    j = per_product.join(prods, "codigo_producto", "left").join(cats, "codigo_producto", "left")
    costed = F.col("precio_proveedor").isNotNull() & F.col("_q").isNotNull()
    cost = (F.col("_q").cast("decimal(20,0)") * F.col("precio_proveedor")).cast(SUM_MONEY)
    out = j.groupBy("anio", "categoria").agg(
        money_sum("_v").alias("ventas"),
        money_sum0(F.when(costed, F.col("_v"))).alias("ventas_con_coste"),
        money_sum0(F.when(costed, cost)).alias("coste"))
    margen = (F.col("ventas_con_coste") - F.col("coste")).cast(SUM_MONEY)
    return out.select("anio", "categoria", "ventas", "ventas_con_coste", "coste", margen.alias("margen"),
                      ratio(margen, F.col("ventas_con_coste")).alias("margen_pct"))

# Reference SQL (DuckDB) stating what each analysis returns; tests compare
# the Spark plans with it.
_LINES = f"({SALES_LINES_SQL})"
_PRODUCTS = f"({DIM_PRODUCTO_SQL})"
_SALES = """count(*) AS lineas, CAST(sum(cantidad) AS BIGINT) AS unidades,
  CAST(sum(total_linea) AS DECIMAL(38,2)) AS ventas"""

SALES_BY_TIME_ROLLUP_SQL = f"""SELECT CAST(a AS INTEGER) AS anio, CAST(t AS INTEGER) AS trimestre,
  CAST(m AS INTEGER) AS mes, CAST(d AS INTEGER) AS dia,
  CAST(grouping(a) + grouping(t) + grouping(m) + grouping(d) AS INTEGER) AS nivel, {_SALES}
FROM (SELECT year(fecha_pedido) a, quarter(fecha_pedido) t, month(fecha_pedido) m, day(fecha_pedido) d,
             cantidad, total_linea FROM {_LINES})
GROUP BY ROLLUP (a, t, m, d)"""

SALES_BY_CATEGORY_QUARTER_SQL = f"""SELECT l.anio, CAST(quarter(l.fecha_pedido) AS INTEGER) AS trimestre,
  p.categoria, {_SALES}
FROM {_LINES} l LEFT JOIN {_PRODUCTS} p USING (codigo_producto)
GROUP BY 1, 2, 3"""

SALES_BY_PRODUCT_SQL = f"""SELECT l.codigo_producto, any_value(p.nombre) AS nombre,
  any_value(p.categoria) AS categoria, {_SALES}, count(DISTINCT l.codigo_pedido) AS pedidos
FROM {_LINES} l LEFT JOIN {_PRODUCTS} p USING (codigo_producto)
GROUP BY l.codigo_producto"""

SALES_BY_SUPPLIER_SQL = f"""SELECT lower(p.proveedor) AS proveedor, count(DISTINCT p.codigo_producto) AS productos,
  {_SALES}
FROM {_LINES} l LEFT JOIN {_PRODUCTS} p USING (codigo_producto)
GROUP BY 1"""

SALES_BY_CUSTOMER_SQL = f"""SELECT l.codigo_cliente, any_value({clean_sql('c.nombre_cliente')}) AS nombre_cliente,
  count(DISTINCT l.codigo_pedido) AS pedidos, {_SALES}
FROM {_LINES} l LEFT JOIN cliente c ON c.codigo_cliente = l.codigo_cliente
GROUP BY l.codigo_cliente"""

SALES_BY_GEOGRAPHY_ROLLUP_SQL = f"""SELECT pais, ciudad, CAST(grouping(pais) + grouping(ciudad) AS INTEGER) AS nivel,
  {_SALES}
FROM (SELECT upper({clean_sql('c.pais')}) AS pais, upper({clean_sql('c.ciudad')}) AS ciudad, l.cantidad,
             l.total_linea
      FROM {_LINES} l LEFT JOIN cliente c ON c.codigo_cliente = l.codigo_cliente)
GROUP BY ROLLUP (pais, ciudad)"""

CATEGORY_MIX_BY_COUNTRY_SQL = f"""SELECT anio, pais, categoria, ventas,
  CASE WHEN sum(ventas) OVER (PARTITION BY anio, pais) <> 0
       THEN CAST(ventas AS DOUBLE) / CAST(sum(ventas) OVER (PARTITION BY anio, pais) AS DOUBLE) END AS cuota
FROM (SELECT l.anio, upper({clean_sql('c.pais')}) AS pais, p.categoria,
             CAST(sum(l.total_linea) AS DECIMAL(38,2)) AS ventas
      FROM {_LINES} l LEFT JOIN {_PRODUCTS} p USING (codigo_producto)
      LEFT JOIN cliente c ON c.codigo_cliente = l.codigo_cliente
      GROUP BY 1, 2, 3)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""SELECT anio, categoria, CAST(puesto AS INTEGER) AS puesto, codigo_producto,
  ventas, unidades
FROM (SELECT *, row_number() OVER (PARTITION BY anio, categoria
                                   ORDER BY ventas DESC NULLS LAST, codigo_producto) AS puesto
      FROM (SELECT l.anio, p.categoria, l.codigo_producto, CAST(sum(l.total_linea) AS DECIMAL(38,2)) AS ventas,
                   CAST(sum(l.cantidad) AS BIGINT) AS unidades
            FROM {_LINES} l JOIN {_PRODUCTS} p USING (codigo_producto)
            WHERE p.categoria IS NOT NULL AND l.anio IS NOT NULL
            GROUP BY 1, 2, 3))
WHERE puesto <= 5"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY ventas DESC NULLS LAST, codigo_cliente) AS INTEGER)
    AS puesto, codigo_cliente, nombre_cliente, ventas,
  CAST(ventas AS DOUBLE) / CAST((SELECT sum(total_linea) FROM {_LINES}) AS DOUBLE) AS cuota
FROM (SELECT l.codigo_cliente, any_value({clean_sql('c.nombre_cliente')}) AS nombre_cliente,
             CAST(sum(l.total_linea) AS DECIMAL(38,2)) AS ventas
      FROM {_LINES} l JOIN cliente c ON c.codigo_cliente = l.codigo_cliente
      GROUP BY l.codigo_cliente)
ORDER BY ventas DESC NULLS LAST, codigo_cliente LIMIT 20"""

MONTHLY_SALES_GROWTH_SQL = f"""WITH m AS (
  SELECT anio, CAST(month(fecha_pedido) AS INTEGER) AS mes, anio * 12 + month(fecha_pedido) - 1 AS k,
         CAST(sum(total_linea) AS DECIMAL(38,2)) AS ventas
  FROM {_LINES} WHERE fecha_pedido IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.anio, m.mes, m.ventas, p.ventas AS ventas_mes_anterior, y.ventas AS ventas_anio_anterior,
  CASE WHEN p.ventas <> 0 THEN CAST(m.ventas - p.ventas AS DOUBLE) / CAST(p.ventas AS DOUBLE) END
    AS crecimiento_mensual,
  CASE WHEN y.ventas <> 0 THEN CAST(m.ventas - y.ventas AS DOUBLE) / CAST(y.ventas AS DOUBLE) END
    AS crecimiento_interanual
FROM m LEFT JOIN m p ON p.k = m.k - 1 LEFT JOIN m y ON y.k = m.k - 12"""

ORDER_STATUS_SUMMARY_SQL = f"""SELECT CAST(year(o.fecha_pedido) AS INTEGER) AS anio, upper({trim_sql('o.estado')}) AS estado,
  count(*) AS pedidos, count(*) FILTER (WHERE d.n IS NULL) AS sin_lineas,
  CAST(coalesce(sum(d.v), 0) AS DECIMAL(38,2)) AS ventas
FROM ({LATEST_ORDERS_SQL}) o
LEFT JOIN (SELECT codigo_pedido, count(*) AS n, sum(cantidad * precio_unidad) AS v
           FROM detalle_pedido GROUP BY 1) d USING (codigo_pedido)
GROUP BY 1, 2"""

BASKET_SIZE_DISTRIBUTION_SQL = """SELECT CAST(coalesce(d.n, 0) AS INTEGER) AS lineas, count(*) AS pedidos,
  CAST(avg(coalesce(d.v, 0)) AS DOUBLE) AS importe_medio
FROM (SELECT DISTINCT codigo_pedido FROM pedido) o
LEFT JOIN (SELECT codigo_pedido, count(*) AS n, coalesce(sum(cantidad * precio_unidad), 0) AS v
           FROM detalle_pedido GROUP BY 1) d USING (codigo_pedido)
GROUP BY 1"""

DISCOUNT_REPORT_SQL = f"""SELECT c AS codigo_producto, count(*) FILTER (WHERE disc) AS lineas, count(*) AS lineas_total,
  CAST(sum((pv - pu) * cantidad) FILTER (WHERE disc) AS DECIMAL(38,2)) AS descuento,
  avg(1 - CAST(pu AS DOUBLE) / CAST(pv AS DOUBLE)) FILTER (WHERE disc) AS descuento_medio
FROM (SELECT d.c, d.cantidad, d.pu, p.pv,
             coalesce(d.pu IS NOT NULL AND d.cantidad IS NOT NULL AND p.pv > 0 AND p.pv > d.pu, false) AS disc
      FROM (SELECT {code_sql('codigo_producto')} AS c, cantidad, precio_unidad AS pu FROM detalle_pedido) d
      JOIN (SELECT {code_sql('codigo_producto')} AS c, precio_venta AS pv FROM producto) p USING (c))
GROUP BY c HAVING count(*) FILTER (WHERE disc) > 0"""

PRODUCT_MARGIN_BY_CATEGORY_SQL = f"""WITH pp AS (
  SELECT l.anio, l.codigo_producto, sum(l.total_linea) AS v,
         sum(l.cantidad) FILTER (WHERE l.total_linea IS NOT NULL) AS q
  FROM {_LINES} l GROUP BY 1, 2),
c AS (SELECT {code_sql('codigo_producto')} AS codigo_producto, precio_proveedor FROM producto),
g AS (SELECT pp.anio, p.categoria, sum(pp.v) AS ventas,
             coalesce(sum(pp.v) FILTER (WHERE c.precio_proveedor IS NOT NULL AND pp.q IS NOT NULL), 0) AS vc,
             coalesce(sum(pp.q * c.precio_proveedor)
                      FILTER (WHERE c.precio_proveedor IS NOT NULL AND pp.q IS NOT NULL), 0) AS coste
      FROM pp LEFT JOIN c USING (codigo_producto) LEFT JOIN {_PRODUCTS} p USING (codigo_producto)
      GROUP BY 1, 2)
SELECT anio, categoria, CAST(ventas AS DECIMAL(38,2)) AS ventas, CAST(vc AS DECIMAL(38,2)) AS ventas_con_coste,
  CAST(coste AS DECIMAL(38,2)) AS coste, CAST(vc - coste AS DECIMAL(38,2)) AS margen,
  CASE WHEN vc <> 0 THEN CAST(vc - coste AS DOUBLE) / CAST(vc AS DOUBLE) END AS margen_pct
FROM g"""
