"""Credit control: what each order did to the balance of its customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum
from vivero.functions.sql_text import trim_sql
from vivero.operators.history import as_of
from vivero.operators.keys import running_sum
from vivero.plans.customers import not_rejected
from vivero.plans.facts import LATEST_ORDERS_SQL, PAYMENTS_SQL, SalesModel
from vivero.plans.history import APPLY_CUSTOMER_CHANGES_SQL, customer_versions
from vivero.sources.schemas import SUM_MONEY


def order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders of known customers and days that weren't rejected, with their amount (0.00 without lines)."""
    lines = lines.groupBy("codigo_pedido").agg(money_sum(line_total()).alias("importe"))
    return (orders.where(F.col("codigo_cliente").isNotNull() & F.col("fecha_pedido").isNotNull() & not_rejected())
            .join(lines, "codigo_pedido", "left")
            .select("codigo_pedido", "codigo_cliente", "fecha_pedido",
                    F.coalesce("importe", F.lit(0)).cast(SUM_MONEY).alias("importe")))


def orders_over_credit_limit(m: SalesModel) -> DataFrame:
    """Orders after which a customer owed more than the credit limit valid on that day.

    Payments of a day count before its orders.  Both run through one sum per
    customer, which is split over tasks for customers with many orders.
    """
    orders = order_amounts(m.orders(), m.src.detalle_pedido)
    paid = (m.payments().where(F.col("codigo_cliente").isNotNull() & F.col("fecha_pago").isNotNull())
            .groupBy("codigo_cliente", F.col("fecha_pago").alias("fecha_pedido"))
            .agg((-money_sum("total")).cast(SUM_MONEY).alias("importe")))
    moves = orders.withColumn("_order", F.lit(1)).unionByName(paid.withColumn("_order", F.lit(0)), allowMissingColumns=True)
    moves = moves.withColumn("codigo_pedido", F.coalesce("codigo_pedido", F.lit(0)))
    owed = running_sum(moves, "codigo_cliente", ["fecha_pedido", "_order", "codigo_pedido"], "importe", "saldo", inclusive=True)
    due = owed.where((F.col("_order") == 1) & (F.col("importe") > 0) & (F.col("saldo") > 0)).drop("_order")
    found = as_of(due, customer_versions(m.src.cliente, m.src.cliente_cambio), "codigo_cliente", "fecha_pedido", ["limite_credito"],
                  hot=m.hot_order_customers(), seed_cols=["codigo_pedido"])
    return found.where(F.col("saldo") > F.col("limite_credito")).select(
        "codigo_pedido", "codigo_cliente", "fecha_pedido", "importe", "limite_credito", F.col("saldo").cast(SUM_MONEY).alias("saldo"),
        (F.col("saldo") - F.col("limite_credito")).cast(SUM_MONEY).alias("exceso"))


ORDER_AMOUNTS_SQL = f"""SELECT o.codigo_pedido, o.codigo_cliente, o.fecha_pedido, coalesce(d.importe, 0) AS importe
FROM ({LATEST_ORDERS_SQL}) o
LEFT JOIN (SELECT codigo_pedido, sum(cantidad * precio_unidad) AS importe FROM detalle_pedido GROUP BY 1) d USING (codigo_pedido)
WHERE o.codigo_cliente IS NOT NULL AND o.fecha_pedido IS NOT NULL AND upper({trim_sql('o.estado')}) IS DISTINCT FROM 'RECHAZADO'"""

ORDERS_OVER_CREDIT_LIMIT_SQL = f"""WITH o AS (
  SELECT *, sum(importe) OVER (PARTITION BY codigo_cliente ORDER BY fecha_pedido, codigo_pedido) AS pedido_hasta FROM ({ORDER_AMOUNTS_SQL})),
s AS (SELECT o.*, pedido_hasta - coalesce((SELECT sum(total) FROM ({PAYMENTS_SQL}) p
        WHERE p.codigo_cliente = o.codigo_cliente AND p.fecha_pago <= o.fecha_pedido), 0) AS saldo FROM o)
SELECT s.codigo_pedido, s.codigo_cliente, s.fecha_pedido, CAST(s.importe AS DECIMAL(38,2)) AS importe, h.limite_credito,
  CAST(s.saldo AS DECIMAL(38,2)) AS saldo, CAST(s.saldo - h.limite_credito AS DECIMAL(38,2)) AS exceso
FROM s JOIN ({APPLY_CUSTOMER_CHANGES_SQL}) h ON h.codigo_cliente = s.codigo_cliente AND h.fecha_ini <= s.fecha_pedido
  AND (h.fecha_fin IS NULL OR s.fecha_pedido < h.fecha_fin)
WHERE s.importe > 0 AND s.saldo > h.limite_credito"""


def unpaid_orders(orders: DataFrame, payments: DataFrame, hoy: dt.date, dias: int = 30) -> DataFrame:
    """Orders (as in ``order_amounts``) whose term of ``dias`` days ended before ``hoy`` and that aren't fully paid.

    What a customer had paid by the end of an order's term goes to the oldest
    orders first.  As all terms are equally long, orders and payments stand in
    one sequence per customer.
    """
    due = orders.where(F.col("importe") > 0).withColumn("vence", F.date_add("fecha_pedido", dias)).where(F.col("vence") < F.lit(hoy))
    paid = (payments.where(F.col("codigo_cliente").isNotNull() & (F.col("fecha_pago") < F.lit(hoy)))
            .groupBy("codigo_cliente", F.col("fecha_pago").alias("vence")).agg(money_sum("total").alias("_paid")))
    moves = due.unionByName(paid, allowMissingColumns=True).withColumns({
        "codigo_pedido": F.coalesce("codigo_pedido", F.lit(0)), "_order": F.col("importe").isNotNull()})
    for value, out in (("importe", "_ordered"), ("_paid", "_received")):
        moves = running_sum(moves, "codigo_cliente", ["vence", "_order", "codigo_pedido"], value, out, inclusive=True)
    rest = F.least("importe", F.col("_ordered") - F.greatest(F.col("_received"), F.lit(0)))
    return moves.where("_order").withColumn("pendiente", rest.cast(SUM_MONEY)).where("pendiente > 0").select(
        "codigo_pedido", "codigo_cliente", "fecha_pedido", "vence", "importe", "pendiente")


# Reference SQL (DuckDB) for a term of 30 days, as of the last arrival of a payment.
UNPAID_ORDERS_SQL = f"""WITH o AS (
  SELECT *, fecha_pedido + 30 AS vence, sum(importe) OVER (PARTITION BY codigo_cliente ORDER BY fecha_pedido, codigo_pedido) AS hasta
  FROM ({ORDER_AMOUNTS_SQL}) WHERE importe > 0),
p AS (SELECT o.*, greatest(coalesce((SELECT sum(total) FROM ({PAYMENTS_SQL}) p
        WHERE p.codigo_cliente = o.codigo_cliente AND p.fecha_pago <= o.vence), 0), 0) AS pagado FROM o)
SELECT codigo_pedido, codigo_cliente, fecha_pedido, CAST(vence AS DATE) AS vence, CAST(importe AS DECIMAL(38,2)) AS importe,
  CAST(least(importe, hasta - pagado) AS DECIMAL(38,2)) AS pendiente
FROM p WHERE vence < (SELECT CAST(max(recibido) AS DATE) FROM pago) AND hasta > pagado"""
