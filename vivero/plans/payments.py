"""Payment analyses over the payments fact (one row per transaction id).

``num_pagos`` counts payments; ``pagos`` sums non-NULL totals (refunds are
negative) and is NULL when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivero.functions.money import money_sum, money_sum0, ratio
from vivero.functions.text import clean_text, clean_upper
from vivero.functions.sql_text import clean_sql
from vivero.plans.facts import PAYMENTS_SQL, SALES_LINES_SQL, SalesModel
from vivero.sources.schemas import SUM_MONEY


def payments_by_time_rollup(m: SalesModel) -> DataFrame:
    p = m.payments().select(
        F.year("fecha_pago").cast("int").alias("anio"),
        F.quarter("fecha_pago").cast("int").alias("trimestre"),
        F.month("fecha_pago").cast("int").alias("mes"), "total")
    monthly = p.groupBy("anio", "trimestre", "mes").agg(
        F.count(F.lit(1)).alias("num_pagos"), money_sum("total").alias("pagos"))
    nivel = (F.grouping("mes").cast("int") + F.grouping("trimestre").cast("int")
             + F.grouping("anio").cast("int"))
    return monthly.rollup("anio", "trimestre", "mes").agg(
        nivel.alias("nivel"), F.sum("num_pagos").cast("bigint").alias("num_pagos"),
        money_sum("pagos").alias("pagos")
    ).select("anio", "trimestre", "mes", F.col("nivel").cast("int"), "num_pagos", "pagos")


def payments_by_customer(m: SalesModel) -> DataFrame:
    per_customer = m.payments().groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("num_pagos"), money_sum("total").alias("pagos"),
        money_sum0(F.when(F.col("total") < 0, F.col("total"))).alias("reembolsos"),
        F.min("fecha_pago").alias("primer_pago"), F.max("fecha_pago").alias("ultimo_pago"))
    names = m.src.cliente.select("codigo_cliente", clean_text("nombre_cliente").alias("nombre_cliente"))
    return per_customer.join(names, "codigo_cliente", "left").select(
        "codigo_cliente", "nombre_cliente", "num_pagos", "pagos", "reembolsos",
        "primer_pago", "ultimo_pago")


def customer_payments(m: SalesModel) -> DataFrame:
    """Per customer sum of payment totals (NULL customer included)."""
    return m.payments().groupBy("codigo_cliente").agg(money_sum("total").alias("pagos"))


def payment_method_mix(m: SalesModel) -> DataFrame:
    p = m.payments().select(F.year("fecha_pago").cast("int").alias("anio"),
                            clean_upper("forma_pago").alias("forma_pago"), "total")
    per_method = p.groupBy("anio", "forma_pago").agg(
        F.count(F.lit(1)).alias("num_pagos"), money_sum("total").alias("pagos"))
    # A handful of methods per year: the per-year window is bounded.
    year_total = F.sum("num_pagos").over(Window.partitionBy("anio"))
    return per_method.select("anio", "forma_pago", "num_pagos", "pagos",
                             ratio(F.col("num_pagos"), year_total).alias("cuota"))


def sales_vs_payments(m: SalesModel) -> DataFrame:
    ventas = m.lines().where(F.col("codigo_cliente").isNotNull()).groupBy("codigo_cliente").agg(
        money_sum("total_linea").alias("ventas"))
    pagos = customer_payments(m).where(F.col("codigo_cliente").isNotNull())
    known = m.src.cliente.select("codigo_cliente").where(F.col("codigo_cliente").isNotNull())
    zero = F.lit(0).cast(SUM_MONEY)
    j = known.join(ventas, "codigo_cliente", "full_outer").join(pagos, "codigo_cliente", "full_outer")
    v = F.coalesce("ventas", zero)
    p = F.coalesce("pagos", zero)
    return j.select("codigo_cliente", v.alias("ventas"), p.alias("pagos"),
                    (v - p).cast(SUM_MONEY).alias("diferencia"))


# Reference SQL (DuckDB) stating what each analysis returns.
_PAYMENTS = f"({PAYMENTS_SQL})"

PAYMENTS_BY_TIME_ROLLUP_SQL = f"""SELECT CAST(a AS INTEGER) AS anio, CAST(t AS INTEGER) AS trimestre,
  CAST(m AS INTEGER) AS mes, CAST(grouping(a) + grouping(t) + grouping(m) AS INTEGER) AS nivel,
  count(*) AS num_pagos, CAST(sum(total) AS DECIMAL(38,2)) AS pagos
FROM (SELECT year(fecha_pago) a, quarter(fecha_pago) t, month(fecha_pago) m, total FROM {_PAYMENTS})
GROUP BY ROLLUP (a, t, m)"""

PAYMENTS_BY_CUSTOMER_SQL = f"""SELECT p.codigo_cliente, any_value({clean_sql('c.nombre_cliente')}) AS nombre_cliente,
  count(*) AS num_pagos, CAST(sum(p.total) AS DECIMAL(38,2)) AS pagos,
  CAST(coalesce(sum(p.total) FILTER (WHERE p.total < 0), 0) AS DECIMAL(38,2)) AS reembolsos,
  min(p.fecha_pago) AS primer_pago, max(p.fecha_pago) AS ultimo_pago
FROM {_PAYMENTS} p LEFT JOIN cliente c ON c.codigo_cliente = p.codigo_cliente
GROUP BY p.codigo_cliente"""

PAYMENT_METHOD_MIX_SQL = f"""SELECT anio, forma_pago, num_pagos, pagos,
  CAST(num_pagos AS DOUBLE) / CAST(sum(num_pagos) OVER (PARTITION BY anio) AS DOUBLE) AS cuota
FROM (SELECT CAST(year(fecha_pago) AS INTEGER) AS anio, upper({clean_sql('forma_pago')}) AS forma_pago,
             count(*) AS num_pagos, CAST(sum(total) AS DECIMAL(38,2)) AS pagos
      FROM {_PAYMENTS} GROUP BY 1, 2)"""

SALES_VS_PAYMENTS_SQL = f"""WITH v AS (SELECT codigo_cliente, sum(total_linea) AS ventas FROM ({SALES_LINES_SQL})
           WHERE codigo_cliente IS NOT NULL GROUP BY 1),
p AS (SELECT codigo_cliente, sum(total) AS pagos FROM {_PAYMENTS} WHERE codigo_cliente IS NOT NULL GROUP BY 1),
k AS (SELECT codigo_cliente FROM cliente WHERE codigo_cliente IS NOT NULL
      UNION SELECT codigo_cliente FROM v UNION SELECT codigo_cliente FROM p)
SELECT k.codigo_cliente, CAST(coalesce(v.ventas, 0) AS DECIMAL(38,2)) AS ventas,
  CAST(coalesce(p.pagos, 0) AS DECIMAL(38,2)) AS pagos,
  CAST(coalesce(v.ventas, 0) - coalesce(p.pagos, 0) AS DECIMAL(38,2)) AS diferencia
FROM k LEFT JOIN v USING (codigo_cliente) LEFT JOIN p USING (codigo_cliente)"""
