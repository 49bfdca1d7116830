"""Questions of the accounts department: how fast orders are paid, and what changed after a month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum, money_sum0
from vivero.functions.sql_text import trim_sql
from vivero.plans.customers import not_rejected
from vivero.plans.dimensions import EVENT_DATES_SQL, event_dates
from vivero.plans.facts import LATEST_ORDERS_SQL, PAYMENTS_SQL, SalesModel


def payment_matching(m: SalesModel, dias: int = 90) -> DataFrame:
    """Days that each order takes to be paid.

    A payment belongs to its customer's latest order of the ``dias`` days up
    to it.  Orders and payments are first reduced to one row per customer and
    day, so that a window holds at most one row per calendar day.
    """
    orders = m.orders().where(
        F.col("codigo_cliente").isNotNull() & F.col("fecha_pedido").isNotNull() & not_rejected()).select(
        "codigo_pedido", "codigo_cliente", "fecha_pedido")
    placed = orders.groupBy("codigo_cliente", F.col("fecha_pedido").alias("dia")).agg(
        F.max("codigo_pedido").alias("_pedido"))
    paid = (m.payments().where(F.col("codigo_cliente").isNotNull() & F.col("fecha_pago").isNotNull() & (F.col("total") > 0))
            .groupBy("codigo_cliente", F.col("fecha_pago").alias("dia"))
            .agg(F.count(F.lit(1)).alias("_n"), money_sum("total").alias("_total")))
    so_far = Window.partitionBy("codigo_cliente").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("_pedido").isNotNull(), F.struct("dia", "_pedido")), ignorenulls=True).over(so_far)
    matched = (placed.join(paid, ["codigo_cliente", "dia"], "full_outer").withColumn("_order", latest)
               .withColumn("_dias", F.datediff("dia", F.col("_order.dia")))
               .where(F.col("_n").isNotNull() & (F.col("_dias") <= dias))
               .groupBy(F.col("_order._pedido").alias("codigo_pedido"))
               .agg(F.sum("_n").alias("_n"), money_sum("_total").alias("_total"),
                    F.min("_dias").alias("dias_primer_pago"), F.max("_dias").alias("dias_ultimo_pago")))
    return orders.join(matched, "codigo_pedido", "left").select(
        "codigo_pedido", "codigo_cliente", "fecha_pedido", F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_pagos"),
        F.coalesce("_total", F.lit(0).cast("decimal(38,2)")).alias("pagado"), "dias_primer_pago", "dias_ultimo_pago")


def month_end_restatement(m: SalesModel) -> DataFrame:
    """Each month's sales and payments as known when the month ended, and as known now.

    At the close an order counts by its latest version of that time, now by
    its latest version of all.
    """
    month, close = lambda day: F.trunc(day, "month"), F.add_months("cierre_de", 1).cast("timestamp_ntz")
    versions = m.src.pedido.select("codigo_pedido", month("fecha_pedido").alias("mes"), "estado", "actualizado")
    months_of_order = versions.where(F.col("mes").isNotNull()).select(
        "codigo_pedido", F.col("mes").alias("cierre_de")).distinct()
    at_close = (months_of_order.join(versions, "codigo_pedido").where(F.col("actualizado") < close)
                .groupBy("codigo_pedido", "cierre_de")
                .agg(F.max_by(F.struct("mes", "estado"), "actualizado").alias("_v"))
                .select("codigo_pedido", "cierre_de", "_v.*")
                .where((F.col("mes") == F.col("cierre_de")) & not_rejected())
                .select("codigo_pedido", "mes", F.lit(True).alias("al_cierre")))
    now = m.orders().where(F.col("fecha_pedido").isNotNull() & not_rejected()).select(
        "codigo_pedido", month("fecha_pedido").alias("mes"), F.lit(False).alias("al_cierre"))
    amounts = m.src.detalle_pedido.groupBy("codigo_pedido").agg(money_sum(line_total()).alias("importe"))
    sales = at_close.unionByName(now).join(amounts, "codigo_pedido").groupBy("mes").agg(
        money_sum0(F.when(F.col("al_cierre"), F.col("importe"))).alias("ventas_cierre"),
        money_sum0(F.when(~F.col("al_cierre"), F.col("importe"))).alias("ventas_actual"))
    paid = m.payments().withColumn("cierre_de", month("fecha_pago")).groupBy(F.col("cierre_de").alias("mes")).agg(
        money_sum0(F.when(F.col("recibido") < close, F.col("total"))).alias("pagos_cierre"),
        money_sum0("total").alias("pagos_actual"))
    months = event_dates(m.src.pedido, m.src.pago).select(month("fecha").alias("mes")).distinct()
    measures = ["ventas_cierre", "ventas_actual", "pagos_cierre", "pagos_actual"]
    return months.join(sales, "mes", "left").join(paid, "mes", "left").select(
        F.year("mes").cast("int").alias("anio"), F.month("mes").cast("int").alias("mes"),
        *[F.coalesce(c, F.lit(0).cast("decimal(38,2)")).alias(c) for c in measures])


# Reference SQL (DuckDB); tests compare the plans with it.
_NOT_REJECTED_SQL = f"coalesce(upper({trim_sql('estado')}), '') <> 'RECHAZADO'"

PAYMENT_MATCHING_SQL = f"""WITH o AS (
  SELECT codigo_pedido, codigo_cliente, fecha_pedido FROM ({LATEST_ORDERS_SQL})
  WHERE codigo_cliente IS NOT NULL AND fecha_pedido IS NOT NULL AND {_NOT_REJECTED_SQL}),
p AS (SELECT o.codigo_pedido, p.total, p.fecha_pago - o.fecha_pedido AS dias
      FROM ({PAYMENTS_SQL}) p JOIN o ON o.codigo_cliente = p.codigo_cliente
        AND o.fecha_pedido <= p.fecha_pago AND p.fecha_pago - o.fecha_pedido <= 90
      WHERE p.total > 0
      QUALIFY row_number() OVER (PARTITION BY p.id_transaccion ORDER BY o.fecha_pedido DESC, o.codigo_pedido DESC) = 1)
SELECT o.codigo_pedido, o.codigo_cliente, o.fecha_pedido, count(p.dias) AS num_pagos,
  CAST(coalesce(sum(p.total), 0) AS DECIMAL(38,2)) AS pagado,
  CAST(min(p.dias) AS INTEGER) AS dias_primer_pago, CAST(max(p.dias) AS INTEGER) AS dias_ultimo_pago
FROM o LEFT JOIN p USING (codigo_pedido) GROUP BY ALL"""

MONTH_END_RESTATEMENT_SQL = f"""WITH v AS (
  SELECT codigo_pedido, CAST(date_trunc('month', fecha_pedido) AS DATE) AS mes, estado, actualizado FROM pedido),
at_close AS (
  SELECT c.codigo_pedido, c.mes AS cierre_de, v.mes, v.estado
  FROM (SELECT DISTINCT codigo_pedido, mes FROM v WHERE mes IS NOT NULL) c JOIN v ON v.codigo_pedido = c.codigo_pedido
  WHERE v.actualizado < c.mes + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY c.codigo_pedido, c.mes ORDER BY v.actualizado DESC) = 1),
a AS (SELECT codigo_pedido, sum(cantidad * precio_unidad) AS importe FROM detalle_pedido GROUP BY 1),
facts AS (
  SELECT mes, importe AS vc, 0 AS va, 0 AS pc, 0 AS pa FROM at_close JOIN a USING (codigo_pedido)
  WHERE mes = cierre_de AND {_NOT_REJECTED_SQL}
  UNION ALL SELECT date_trunc('month', fecha_pedido), 0, importe, 0, 0
  FROM ({LATEST_ORDERS_SQL}) JOIN a USING (codigo_pedido) WHERE {_NOT_REJECTED_SQL}
  UNION ALL SELECT date_trunc('month', fecha_pago), 0, 0,
    CASE WHEN recibido < date_trunc('month', fecha_pago) + INTERVAL 1 MONTH THEN total END, total FROM ({PAYMENTS_SQL})
  UNION ALL SELECT date_trunc('month', fecha), 0, 0, 0, 0 FROM ({EVENT_DATES_SQL}))
SELECT CAST(year(mes) AS INTEGER) AS anio, CAST(month(mes) AS INTEGER) AS mes,
  CAST(coalesce(sum(vc), 0) AS DECIMAL(38,2)) AS ventas_cierre, CAST(coalesce(sum(va), 0) AS DECIMAL(38,2)) AS ventas_actual,
  CAST(coalesce(sum(pc), 0) AS DECIMAL(38,2)) AS pagos_cierre, CAST(coalesce(sum(pa), 0) AS DECIMAL(38,2)) AS pagos_actual
FROM facts WHERE facts.mes IS NOT NULL GROUP BY year(facts.mes), month(facts.mes)"""
