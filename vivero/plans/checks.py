"""Post-load checks: record counts, total parity and key integrity.

Each check compares a value recomputed from the source or staging side with
the same value read from the mart; ``diff = actual - expected`` and ``ok``
demands equality (no tolerance).  Every side is a single aggregation pass,
and only the one-row results are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum0
from vivero.operators.report import checks, one_row
from vivero.plans.dimensions import DIM_TIEMPO_SQL, EVENT_DATES_SQL, event_dates
from vivero.plans.facts import (DIM_CATEGORIA_SQL, DIM_CLIENTE_SQL, DIM_PRODUCTO_SQL, FACT_PAGOS_SQL, FACT_VENTAS_SQL,
                                PAYMENTS_SQL, SALES_LINES_SQL, SalesModel, latest_orders)
from vivero.sources.extracts import Source
from vivero.sources.schemas import SUM_MONEY

STAGED = ("categoria", "producto", "cliente", "pedido", "detalle_pedido", "pago")


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def check_row_counts(source: Source, staged: Source, mart: dict[str, DataFrame]) -> DataFrame:
    frames, items = [], []
    for t in STAGED:
        frames += [_count(source[t], f"e_{t}"), _count(staged[t], f"a_{t}")]
        items.append((f"staging_{t}", f"e_{t}", f"a_{t}"))
    frames += [
        _count(staged.detalle_pedido, "e_fv"), _count(mart["fact_ventas"], "a_fv"),
        staged.pago.agg(F.count_distinct("id_transaccion").alias("e_fp")), _count(mart["fact_pagos"], "a_fp"),
        _count(staged.cliente, "e_dc"), _count(mart["dim_cliente"].where("vigente"), "a_dc"),
        _count(staged.producto, "e_dp"), _count(mart["dim_producto"], "a_dp"),
        _count(staged.categoria, "e_dcat"), _count(mart["dim_categoria"], "a_dcat"),
        _count(event_dates(staged.pedido, staged.pago), "e_dt"), _count(mart["dim_tiempo"], "a_dt"),
    ]
    items += [("fact_ventas_rows", "e_fv", "a_fv"), ("fact_pagos_rows", "e_fp", "a_fp"),
              ("dim_cliente_rows", "e_dc", "a_dc"), ("dim_producto_rows", "e_dp", "a_dp"),
              ("dim_categoria_rows", "e_dcat", "a_dcat"), ("dim_tiempo_rows", "e_dt", "a_dt")]
    return checks(one_row(*frames), items, "bigint")


def check_total_parity(staged: Source, mart: dict[str, DataFrame]) -> DataFrame:
    m = SalesModel(staged)
    d = staged.detalle_pedido
    expected = one_row(
        d.agg(F.coalesce(F.sum("cantidad"), F.lit(0)).alias("e_units"), money_sum0(line_total()).alias("e_sales")),
        m.payments().agg(money_sum0("total").alias("e_paid")))
    actual = one_row(
        mart["fact_ventas"].agg(F.coalesce(F.sum("cantidad"), F.lit(0)).alias("a_units"), money_sum0("total_linea").alias("a_sales")),
        mart["fact_pagos"].agg(money_sum0("total").alias("a_paid")))
    totals = checks(one_row(expected, actual), [
        ("units", "e_units", "a_units"), ("sales", "e_sales", "a_sales"),
        ("payments", "e_paid", "a_paid")], "decimal(38,2)")
    # Sales per order year: staged lines take the year of their order's latest version.
    orders = latest_orders(staged.pedido, ["fecha_pedido"]).select(
        "codigo_pedido", F.year("fecha_pedido").cast("int").alias("anio"))
    e_year = (d.select("codigo_pedido", line_total().alias("_t")).join(orders, "codigo_pedido", "left")
              .where(F.col("anio").isNotNull()).groupBy("anio").agg(money_sum0("_t").alias("expected")))
    a_year = (mart["fact_ventas"].where(F.col("anio").isNotNull()).groupBy("anio")
              .agg(money_sum0("total_linea").alias("actual")))
    zero = F.lit(0).cast(SUM_MONEY)
    years = e_year.join(a_year, "anio", "full_outer").select(
        F.concat(F.lit("sales_by_year_"), F.col("anio").cast("string")).alias("check_name"),
        F.coalesce("expected", zero).cast(SUM_MONEY).alias("expected"),
        F.coalesce("actual", zero).cast(SUM_MONEY).alias("actual"))
    years = years.select("*", (F.col("actual") - F.col("expected")).cast(SUM_MONEY).alias("diff")) \
                 .withColumn("ok", F.col("diff") == 0)
    return totals.unionByName(years)


def check_keys(mart: dict[str, DataFrame]) -> DataFrame:
    fv, fp = mart["fact_ventas"], mart["fact_pagos"]

    def nulls(df: DataFrame, col: str, alias: str):
        return F.count(F.when(F.col(col).isNull(), 1)).alias(alias)

    def dups(dim: DataFrame, key: str, alias: str, current: bool = False) -> DataFrame:
        rows = dim.where("vigente") if current else dim
        return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(alias)))

    row = one_row(
        fv.agg(nulls(fv, "producto_sk", "v_p"), nulls(fv, "cliente_sk", "v_c"),
               nulls(fv, "tiempo_sk", "v_t"), nulls(fv, "categoria_sk", "v_cat")),
        fp.agg(nulls(fp, "cliente_sk", "p_c"), nulls(fp, "tiempo_sk", "p_t")),
        dups(mart["dim_cliente"], "codigo_cliente", "d_c", current=True),
        dups(mart["dim_producto"], "codigo_producto", "d_p"),
        dups(mart["dim_categoria"], "categoria", "d_cat"),
    ).withColumn("zero", F.lit(0))
    return checks(row, [
        ("ventas_null_producto_sk", "zero", "v_p"), ("ventas_null_cliente_sk", "zero", "v_c"),
        ("ventas_null_tiempo_sk", "zero", "v_t"), ("ventas_null_categoria_sk", "zero", "v_cat"),
        ("pagos_null_cliente_sk", "zero", "p_c"), ("pagos_null_tiempo_sk", "zero", "p_t"),
        ("dup_dim_cliente", "zero", "d_c"), ("dup_dim_producto", "zero", "d_p"),
        ("dup_dim_categoria", "zero", "d_cat"),
    ], "bigint", with_diff=False)


# Reference SQL (DuckDB) for the three check reports over a correct build.
_FV = f"({FACT_VENTAS_SQL})"
_FP = f"({FACT_PAGOS_SQL})"


def _count_check_sql(name: str, expected: str, actual: str) -> str:
    return (f"SELECT '{name}' AS check_name, ({expected}) AS expected, ({actual}) AS actual, "
            f"({actual}) - ({expected}) AS diff, ({actual}) = ({expected}) AS ok")


CHECK_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    [_count_check_sql(f"staging_{t}", f"SELECT count(*) FROM {t}", f"SELECT count(*) FROM {t}") for t in STAGED] + [
        _count_check_sql("fact_ventas_rows", "SELECT count(*) FROM detalle_pedido", f"SELECT count(*) FROM {_FV}"),
        _count_check_sql("fact_pagos_rows", "SELECT count(DISTINCT id_transaccion) FROM pago",
                         f"SELECT count(*) FROM {_FP}"),
        _count_check_sql("dim_cliente_rows", "SELECT count(*) FROM cliente",
                         f"SELECT count(*) FROM ({DIM_CLIENTE_SQL}) WHERE vigente"),
        _count_check_sql("dim_producto_rows", "SELECT count(*) FROM producto",
                         f"SELECT count(*) FROM ({DIM_PRODUCTO_SQL})"),
        _count_check_sql("dim_categoria_rows", "SELECT count(*) FROM categoria",
                         f"SELECT count(*) FROM ({DIM_CATEGORIA_SQL})"),
        _count_check_sql("dim_tiempo_rows", f"SELECT count(*) FROM ({EVENT_DATES_SQL})",
                         f"SELECT count(*) FROM ({DIM_TIEMPO_SQL})"),
    ])


def _money_check_sql(name: str, expected: str, actual: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(({expected}) AS DECIMAL(38,2)) AS expected, "
            f"CAST(({actual}) AS DECIMAL(38,2)) AS actual, CAST(({actual}) - ({expected}) AS DECIMAL(38,2)) AS diff, "
            f"({actual}) = ({expected}) AS ok")


CHECK_TOTAL_PARITY_SQL = "\nUNION ALL ".join([
    _money_check_sql("units", "SELECT coalesce(sum(cantidad), 0) FROM detalle_pedido",
                     f"SELECT coalesce(sum(cantidad), 0) FROM {_FV}"),
    _money_check_sql("sales", "SELECT coalesce(sum(cantidad * precio_unidad), 0) FROM detalle_pedido",
                     f"SELECT coalesce(sum(total_linea), 0) FROM {_FV}"),
    _money_check_sql("payments", f"SELECT coalesce(sum(total), 0) FROM ({PAYMENTS_SQL})",
                     f"SELECT coalesce(sum(total), 0) FROM {_FP}"),
    f"""SELECT 'sales_by_year_' || CAST(anio AS VARCHAR) AS check_name, CAST(v AS DECIMAL(38,2)) AS expected,
  CAST(v AS DECIMAL(38,2)) AS actual, CAST(0 AS DECIMAL(38,2)) AS diff, true AS ok
FROM (SELECT anio, coalesce(sum(total_linea), 0) AS v FROM ({SALES_LINES_SQL}) WHERE anio IS NOT NULL GROUP BY 1)""",
])


def _key_check_sql(name: str, actual: str) -> str:
    return f"SELECT '{name}' AS check_name, CAST(0 AS BIGINT) AS expected, ({actual}) AS actual, ({actual}) = 0 AS ok"


CHECK_KEYS_SQL = "\nUNION ALL ".join(
    [_key_check_sql(f"ventas_null_{k}", f"SELECT count(*) FROM {_FV} WHERE {k} IS NULL")
     for k in ("producto_sk", "cliente_sk", "tiempo_sk", "categoria_sk")]
    + [_key_check_sql(f"pagos_null_{k}", f"SELECT count(*) FROM {_FP} WHERE {k} IS NULL")
       for k in ("cliente_sk", "tiempo_sk")]
    + [_key_check_sql(f"dup_dim_{d}", f"SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT {k}, count(*) AS n "
                                      f"FROM ({sql}) GROUP BY 1 HAVING count(*) > 1)")
       for d, k, sql in (("cliente", "codigo_cliente", DIM_CLIENTE_SQL),
                         ("producto", "codigo_producto", DIM_PRODUCTO_SQL),
                         ("categoria", "categoria", DIM_CATEGORIA_SQL))])
