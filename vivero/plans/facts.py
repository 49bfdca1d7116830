"""The two facts and the shared, lazily built pieces of the star.

``SalesModel`` wraps one set of extracts.  Each analysis asks it only for the
joins it needs: every line gets its order's latest version (one shuffle on
``codigo_pedido``, with the order side pre-aggregated), product and customer
keys are added by skew-safe joins only when a query uses them.  Repeated and
re-sent lines stay, because the source has no line id; nothing is dropped, so
fact totals equal source totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.calendar import date_key
from vivero.functions.money import line_total, money_sum
from vivero.functions.text import norm_code
from vivero.operators.latest import earliest_by, latest_values
from vivero.operators.skew import hot_keys, salted_join
from vivero.plans import dimensions
from vivero.sources.extracts import Source
from vivero.functions.sql_text import clean_sql, code_sql, key_sql, limit_sql

LINE_SEED = ["codigo_pedido", "numero_linea"]

FACT_VENTAS_COLUMNS = [
    "codigo_pedido", "numero_linea", "codigo_producto", "cantidad", "precio_unidad",
    "total_linea", "codigo_cliente", "fecha_pedido", "anio", "tiempo_sk",
    "cliente_sk", "producto_sk", "categoria_sk"]

FACT_PAGOS_COLUMNS = [
    "id_transaccion", "codigo_cliente", "fecha_pago", "total", "recibido",
    "anio", "tiempo_sk", "cliente_sk"]


def latest_orders(pedido: DataFrame,
                  cols: Sequence[str] = ("codigo_cliente", "fecha_pedido", "estado")) -> DataFrame:
    """Each order's latest version (greatest ``actualizado``).  Versions of an
    order with equal ``actualizado`` are copies, so values are taken column
    by column and unused columns are pruned from the scan."""
    return latest_values(pedido, "codigo_pedido", "actualizado", list(cols))


def join_lines_to_orders(detalle: DataFrame, pedido: DataFrame,
                         cols: Sequence[str] = ("codigo_cliente", "fecha_pedido", "estado")) -> DataFrame:
    """Every order line with its order's latest customer, date and status;
    NULL when the order is unknown.  Row count equals the lines'."""
    orders = latest_orders(pedido, cols).drop("actualizado")
    return detalle.join(orders, "codigo_pedido", "left")


class SalesModel:
    """Shared building blocks of the star for one set of extracts."""

    def __init__(self, src: Source, hot_support: float = 0.01):
        self.src = src
        self.spark = src.spark
        self.hot_support = hot_support
        self._memo: dict[str, object] = {}

    def _once(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # dimensions -----------------------------------------------------------
    def dim_categoria(self) -> DataFrame:
        return self._once("dim_categoria", lambda: dimensions.dim_categoria(self.src.categoria))

    def dim_producto(self) -> DataFrame:
        return self._once("dim_producto", lambda: dimensions.dim_producto(
            self.src.producto, self.dim_categoria()))

    def dim_cliente(self) -> DataFrame:
        return self._once("dim_cliente", lambda: dimensions.dim_cliente(self.src.cliente))

    def dim_tiempo(self) -> DataFrame:
        return dimensions.dim_tiempo(self.src.pedido, self.src.pago)

    # hot keys (bounded lists, found with one pass each) ------------------------
    def hot_products(self) -> list:
        return self._once("hot_products", lambda: hot_keys(
            self.src.detalle_pedido.select(norm_code("codigo_producto").alias("codigo_producto")),
            "codigo_producto", self.hot_support))

    def hot_order_customers(self) -> list:
        return self._once("hot_order_customers", lambda: hot_keys(
            self.src.pedido, "codigo_cliente", self.hot_support))

    def hot_payment_customers(self) -> list:
        return self._once("hot_payment_customers", lambda: hot_keys(
            self.src.pago, "codigo_cliente", self.hot_support))

    # sales ----------------------------------------------------------------
    def orders(self) -> DataFrame:
        return latest_orders(self.src.pedido).drop("actualizado")

    def lines(self, orders: DataFrame | None = None) -> DataFrame:
        """Fact rows without product keys: every detalle_pedido row with its
        normalised code, exact line total and the columns of ``orders`` (by
        default the latest order attributes)."""
        d = self.src.detalle_pedido.select(
            "codigo_pedido", "numero_linea",
            norm_code("codigo_producto").alias("codigo_producto"),
            "cantidad", "precio_unidad", line_total().alias("total_linea"))
        j = d.join(self.orders() if orders is None else orders, "codigo_pedido", "left")
        return j.withColumn("anio", F.year("fecha_pedido").cast("int")) \
                .withColumn("tiempo_sk", date_key("fecha_pedido"))

    def with_product(self, lines: DataFrame,
                     cols: Sequence[str] = ("producto_sk", "categoria_sk")) -> DataFrame:
        dp = self.dim_producto().select("codigo_producto", *cols)
        return salted_join(lines, dp, "codigo_producto", "left", hot=self.hot_products(),
                           seed_cols=LINE_SEED)

    def with_customer_key(self, rows: DataFrame, date_col: str, hot: Sequence | None,
                          seed_cols: Sequence[str]) -> DataFrame:
        """Add the ``cliente_sk`` of each row's customer.  ``date_col`` decides
        between versions where the dimension holds several of a customer."""
        dc = self.dim_cliente().select("codigo_cliente", "cliente_sk")
        return salted_join(rows, dc, "codigo_cliente", "left", hot=hot, seed_cols=seed_cols)

    def fact_ventas(self) -> DataFrame:
        # The customer depends on the order alone, and there are far fewer orders than lines.
        orders = self.with_customer_key(self.orders(), "fecha_pedido", self.hot_order_customers(), ["codigo_pedido"])
        return self.with_product(self.lines(orders)).select(*FACT_VENTAS_COLUMNS)

    # payments -------------------------------------------------------------
    def payments(self) -> DataFrame:
        """One row per id_transaccion, from its earliest arrival."""
        return self._once("payments", lambda: earliest_by(
            self.src.pago, "id_transaccion", "recibido",
            ["codigo_cliente", "forma_pago", "fecha_pago", "total"]))

    def fact_pagos(self) -> DataFrame:
        p = self.payments().withColumn("anio", F.year("fecha_pago").cast("int")) \
                           .withColumn("tiempo_sk", date_key("fecha_pago"))
        j = self.with_customer_key(p, "fecha_pago", self.hot_payment_customers(), ["id_transaccion"])
        return j.select(*FACT_PAGOS_COLUMNS)

    def fact_pagos_daily(self) -> DataFrame:
        daily = self.payments().groupBy("codigo_cliente", "fecha_pago").agg(
            F.count(F.lit(1)).alias("num_pagos"), money_sum("total").alias("total"))
        j = self.with_customer_key(daily, "fecha_pago", None, ["codigo_cliente", "fecha_pago"])
        return j.select("codigo_cliente", "fecha_pago",
                        F.year("fecha_pago").cast("int").alias("anio"),
                        date_key("fecha_pago").alias("tiempo_sk"),
                        "cliente_sk", "num_pagos", "total")


# Reference SQL (DuckDB) stating what the facts and their building blocks
# return; tests compare the Spark plans with it.

LATEST_ORDERS_SQL = """SELECT * FROM pedido
QUALIFY row_number() OVER (PARTITION BY codigo_pedido ORDER BY actualizado DESC) = 1"""

SALES_LINES_SQL = f"""SELECT d.codigo_pedido, d.numero_linea, {code_sql('d.codigo_producto')} AS codigo_producto,
  d.cantidad, d.precio_unidad, CAST(d.cantidad * d.precio_unidad AS DECIMAL(18,2)) AS total_linea,
  o.codigo_cliente, o.fecha_pedido, o.estado, CAST(year(o.fecha_pedido) AS INTEGER) AS anio
FROM detalle_pedido d LEFT JOIN ({LATEST_ORDERS_SQL}) o USING (codigo_pedido)"""

DIM_CATEGORIA_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY categoria) AS BIGINT) AS categoria_sk,
  categoria, descripcion
FROM (SELECT {clean_sql('categoria')} AS categoria, {clean_sql('descripcion_texto')} AS descripcion
      FROM categoria)"""

DIM_PRODUCTO_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY p.codigo_producto) AS BIGINT) AS producto_sk,
  p.codigo_producto, p.nombre, p.proveedor, p.precio_venta, c.categoria, c.categoria_sk
FROM (SELECT {code_sql('codigo_producto')} AS codigo_producto, {clean_sql('nombre')} AS nombre,
             {clean_sql('proveedor')} AS proveedor, precio_venta, lower({clean_sql('categoria')}) AS _cat
      FROM producto) p
LEFT JOIN ({DIM_CATEGORIA_SQL}) c ON p._cat = lower(c.categoria)"""

DIM_CLIENTE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY codigo_cliente) AS BIGINT) AS cliente_sk,
  codigo_cliente, {clean_sql('nombre_cliente')} AS nombre_cliente, {clean_sql('ciudad')} AS ciudad,
  {clean_sql('pais')} AS pais, {limit_sql('limite_credito')} AS limite_credito, true AS vigente,
  DATE '1900-01-01' AS fecha_ini, CAST(NULL AS DATE) AS fecha_fin
FROM cliente"""

FACT_VENTAS_SQL = f"""SELECT l.codigo_pedido, l.numero_linea, l.codigo_producto, l.cantidad, l.precio_unidad,
  l.total_linea, l.codigo_cliente, l.fecha_pedido, l.anio, {key_sql('l.fecha_pedido')} AS tiempo_sk,
  c.cliente_sk, p.producto_sk, p.categoria_sk
FROM ({SALES_LINES_SQL}) l
LEFT JOIN ({DIM_PRODUCTO_SQL}) p ON p.codigo_producto = l.codigo_producto
LEFT JOIN ({DIM_CLIENTE_SQL}) c ON c.codigo_cliente = l.codigo_cliente"""

PAYMENTS_SQL = """SELECT * FROM pago
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY recibido) = 1"""

FACT_PAGOS_SQL = f"""SELECT p.id_transaccion, p.codigo_cliente, p.fecha_pago, p.total, p.recibido,
  CAST(year(p.fecha_pago) AS INTEGER) AS anio, {key_sql('p.fecha_pago')} AS tiempo_sk, c.cliente_sk
FROM ({PAYMENTS_SQL}) p LEFT JOIN ({DIM_CLIENTE_SQL}) c ON c.codigo_cliente = p.codigo_cliente"""

FACT_PAGOS_DAILY_SQL = f"""SELECT p.codigo_cliente, p.fecha_pago, CAST(year(p.fecha_pago) AS INTEGER) AS anio,
  {key_sql('p.fecha_pago')} AS tiempo_sk, any_value(c.cliente_sk) AS cliente_sk, count(*) AS num_pagos,
  CAST(sum(p.total) AS DECIMAL(38,2)) AS total
FROM ({PAYMENTS_SQL}) p LEFT JOIN ({DIM_CLIENTE_SQL}) c ON c.codigo_cliente = p.codigo_cliente
GROUP BY p.codigo_cliente, p.fecha_pago"""

JOIN_LINES_TO_ORDERS_SQL = f"""SELECT d.codigo_pedido, d.numero_linea, d.codigo_producto, d.cantidad,
  d.precio_unidad, o.codigo_cliente, o.fecha_pedido, o.estado
FROM detalle_pedido d LEFT JOIN ({LATEST_ORDERS_SQL}) o USING (codigo_pedido)"""

RESOLVE_PRODUCT_KEYS_SQL = f"""SELECT d.codigo_pedido, d.numero_linea, d.codigo_producto,
  p.codigo_producto AS matched_codigo, p.producto_sk
FROM detalle_pedido d LEFT JOIN ({DIM_PRODUCTO_SQL}) p ON p.codigo_producto = {code_sql('d.codigo_producto')}"""

NUMBER_CUSTOMERS_SQL = """SELECT codigo_cliente,
  CAST(row_number() OVER (ORDER BY codigo_cliente) AS BIGINT) AS cliente_sk FROM cliente"""
