"""Reports that read a published mart and nothing else."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import money_sum, money_sum0, ratio
from vivero.plans.countries import CORRECT_CUSTOMER_COUNTRIES_SQL, correct_customer_countries
from vivero.plans.facts import PAYMENTS_SQL, SALES_LINES_SQL


def sales_and_payments_by_quarter(mart: dict[str, DataFrame], years: Sequence[int] | None = None) -> DataFrame:
    """Sales and payments per quarter and customer country, and the share of the sales that was paid.

    Both facts are stored by year, so with ``years`` only these years' files are
    read.  Each fact is summed per quarter and customer before the customers'
    countries are looked up.
    """

    def summed(fact: str, date: str, rows: str, amount: str, total: str) -> DataFrame:
        df = mart[fact] if years is None else mart[fact].where(F.col("anio").isin(list(years)))
        return df.groupBy("anio", F.quarter(date).alias("trimestre"), "cliente_sk").agg(
            F.count(F.lit(1)).alias(rows), money_sum(amount).alias(total))

    both = summed("fact_ventas", "fecha_pedido", "lineas", "total_linea", "ventas").unionByName(
        summed("fact_pagos", "fecha_pago", "num_pagos", "total", "pagos"), allowMissingColumns=True)
    # Keys of customer versions take the place of customer codes here.
    country = correct_customer_countries(mart["dim_cliente"].select(F.col("cliente_sk").alias("codigo_cliente"), "pais"))
    found = both.join(country.select(F.col("codigo_cliente").alias("cliente_sk"), "pais"), "cliente_sk", "left")
    none = F.lit(0).cast("bigint")
    return found.groupBy("anio", "trimestre", "pais").agg(
        F.coalesce(F.sum("lineas"), none).alias("lineas"), money_sum0("ventas").alias("ventas"),
        F.coalesce(F.sum("num_pagos"), none).alias("num_pagos"), money_sum0("pagos").alias("pagos")).select(
        "*", F.when(F.col("ventas") > 0, ratio("pagos", "ventas")).alias("cobro"))


# Reference SQL (DuckDB) over the extracts from which the mart was built.
SALES_AND_PAYMENTS_BY_QUARTER_SQL = f"""WITH f AS (
  SELECT fecha_pedido AS fecha, codigo_cliente, 1 AS l, total_linea AS v, 0 AS n, NULL AS p FROM ({SALES_LINES_SQL})
  UNION ALL SELECT fecha_pago, codigo_cliente, 0, NULL, 1, total FROM ({PAYMENTS_SQL}))
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(quarter(fecha) AS INTEGER) AS trimestre, c.pais, CAST(sum(l) AS BIGINT) AS lineas,
  CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS ventas, CAST(sum(n) AS BIGINT) AS num_pagos,
  CAST(coalesce(sum(p), 0) AS DECIMAL(38,2)) AS pagos,
  CASE WHEN sum(v) > 0 THEN CAST(coalesce(sum(p), 0) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS cobro
FROM f LEFT JOIN ({CORRECT_CUSTOMER_COUNTRIES_SQL}) c USING (codigo_cliente)
GROUP BY 1, 2, 3"""
