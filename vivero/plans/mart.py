"""Building, validating and publishing the star-schema mart.

A build writes the four dimensions first, reads them back (so the facts join
the stored keys instead of recomputing them), then writes the two facts
partitioned by year, validates everything it wrote against the staged
extracts, and publishes the whole set in one manifest.  Readers never see a
partial build; a build that stopped part-way is simply rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.functions.money import line_total, money_sum0
from vivero.operators.report import checks, one_row, raise_on_failure
from vivero.plans.dimensions import EVENT_DATES_SQL, HISTORY_START
from vivero.plans.facts import (DIM_CATEGORIA_SQL, DIM_CLIENTE_SQL, DIM_PRODUCTO_SQL, FACT_PAGOS_COLUMNS,
                                FACT_PAGOS_SQL, FACT_VENTAS_COLUMNS, FACT_VENTAS_SQL, PAYMENTS_SQL, SalesModel)
from vivero.sources.extracts import Source
from vivero.sources.storage import TableSet

DIMENSIONS = ("dim_categoria", "dim_producto", "dim_cliente", "dim_tiempo")
FACTS = ("fact_ventas", "fact_pagos")
MART_TABLES = DIMENSIONS + FACTS
COLUMNS = {"fact_ventas": FACT_VENTAS_COLUMNS, "fact_pagos": FACT_PAGOS_COLUMNS}


class BuildInterrupted(RuntimeError):
    """Raised on purpose by ``write_mart(stop_after=...)`` to stop a build."""


def read_mart_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*COLUMNS[name]) if name in COLUMNS else df


# Tables written together; each phase needs the tables of the phases before.
PHASES = (("dim_categoria", "dim_cliente", "dim_tiempo"), ("dim_producto",),
          ("fact_ventas", "fact_pagos"))


def write_mart(m: SalesModel, run_dir: str, stop_after: int | None = None) -> dict[str, str]:
    """Write the six mart tables under ``run_dir``; returns table -> folder.

    Tables of one phase are written by concurrent Spark jobs.  Each written
    dimension is read back, so later tables join the stored keys instead of
    recomputing them.  ``stop_after`` stops the build (by raising
    ``BuildInterrupted``) once that many tables are written.
    """
    spark = m.spark
    paths: dict[str, str] = {}
    builders = {
        "dim_categoria": m.dim_categoria, "dim_producto": m.dim_producto,
        "dim_cliente": m.dim_cliente, "dim_tiempo": m.dim_tiempo,
        "fact_ventas": m.fact_ventas, "fact_pagos": m.fact_pagos,
    }

    def write(name: str) -> str:
        path = f"{run_dir}/{name}"
        writer = builders[name]().write.mode("overwrite")
        if name in FACTS:
            writer = writer.partitionBy("anio")
        writer.parquet(path)
        return path

    for phase in PHASES:
        with ThreadPoolExecutor(max_workers=len(phase)) as pool:
            for name, path in zip(phase, pool.map(write, phase)):
                paths[name] = path
                if name in DIMENSIONS:
                    m._memo[name] = spark.read.parquet(path)
        if stop_after is not None and len(paths) >= stop_after:
            raise BuildInterrupted(f"stopped after {', '.join(paths)}")
    return paths


def load_report(src: Source, mart: dict[str, DataFrame]) -> DataFrame:
    """The load validation report: counts, totals and unresolved keys."""
    m = SalesModel(src)
    d = src.detalle_pedido
    lines = d.agg(F.count(F.lit(1)).alias("e_lines"), F.coalesce(F.sum("cantidad"), F.lit(0)).alias("e_units"),
                  money_sum0(line_total()).alias("e_sales"))
    pays = m.payments().agg(F.count(F.lit(1)).alias("e_pays"), money_sum0("total").alias("e_paid"))
    masters = one_row(src.cliente.agg(F.count(F.lit(1)).alias("e_cust")),
                      src.producto.agg(F.count(F.lit(1)).alias("e_prod")),
                      src.categoria.agg(F.count(F.lit(1)).alias("e_cat")))
    fv = mart["fact_ventas"].agg(
        F.count(F.lit(1)).alias("a_lines"), F.coalesce(F.sum("cantidad"), F.lit(0)).alias("a_units"),
        money_sum0("total_linea").alias("a_sales"),
        F.count(F.when(F.col("producto_sk").isNull(), 1)).alias("a_unres_prod"),
        F.count(F.when(F.col("cliente_sk").isNull(), 1)).alias("_v_unres_cust"))
    fp = mart["fact_pagos"].agg(
        F.count(F.lit(1)).alias("a_pays"), money_sum0("total").alias("a_paid"),
        F.count(F.when(F.col("cliente_sk").isNull(), 1)).alias("_p_unres_cust"))
    # A customer has one version from the start of the history, and may have later ones.
    first = mart["dim_cliente"].where(F.col("fecha_ini") == F.lit(HISTORY_START))
    dims = one_row(first.agg(F.count(F.lit(1)).alias("a_cust")),
                   mart["dim_producto"].agg(F.count(F.lit(1)).alias("a_prod")),
                   mart["dim_categoria"].agg(F.count(F.lit(1)).alias("a_cat")))
    row = one_row(lines, pays, masters, fv, fp, dims).select(
        "*", F.lit(0).alias("zero"),
        (F.col("_v_unres_cust") + F.col("_p_unres_cust")).alias("a_unres_cust"))
    return checks(row, [
        ("lines_count", "e_lines", "a_lines"),
        ("units_total", "e_units", "a_units"),
        ("sales_total", "e_sales", "a_sales"),
        ("payments_count", "e_pays", "a_pays"),
        ("payments_total", "e_paid", "a_paid"),
        ("customers_count", "e_cust", "a_cust"),
        ("products_count", "e_prod", "a_prod"),
        ("categories_count", "e_cat", "a_cat"),
        ("unresolved_product_keys", "zero", "a_unres_prod"),
        ("unresolved_customer_keys", "zero", "a_unres_cust"),
    ], "decimal(38,2)")


def build_star_mart(src: Source, mart_root: str, strict: bool = True, stop_after: int | None = None,
                    model: SalesModel | None = None, tolerated: Sequence[str] = ()) -> tuple[DataFrame, TableSet]:
    """Full rebuild into a fresh run folder, validation, then publication.

    The report is computed from the written tables.  A strict build that
    fails a check not named in ``tolerated`` raises after writing and is not
    published; a non-strict build is published with its report in the
    manifest.  ``model`` builds the tables (by default those of a first load).
    """
    tables = TableSet(src.spark, mart_root)
    run_dir = tables.new_run_dir()
    paths = write_mart(model or SalesModel(src), run_dir, stop_after=stop_after)
    mart = {n: read_mart_table(src.spark, n, p) for n, p in paths.items()}
    report = load_report(src, mart).cache()
    failed = report.where(~F.col("ok")).count()
    if strict and failed:
        raise_on_failure(report.where(~F.col("check_name").isin(list(tolerated))) if tolerated else report)
    tables.publish(paths, {"run_dir": run_dir, "failed_checks": failed, "highest_keys": highest_keys(mart, tables)})
    return report, tables


def highest_keys(mart: dict[str, DataFrame], tables: TableSet) -> dict[str, int]:
    """The highest surrogate key that ``mart`` or any mart published before it in ``tables`` has given, by column."""
    columns = {"dim_categoria": "categoria_sk", "dim_producto": "producto_sk", "dim_cliente": "cliente_sk"}
    now = one_row(*[mart[name].agg(F.max(sk).alias(sk)) for name, sk in columns.items()]).first().asDict()
    before = tables.manifest()[1].get("highest_keys", {})
    return {sk: max(top or 0, before.get(sk, 0)) for sk, top in now.items()}


def published_mart(tables: TableSet) -> dict[str, DataFrame]:
    paths, _ = tables.manifest()
    return {n: read_mart_table(tables.spark, n, p) for n, p in paths.items()}


def mart_summary(mart: dict[str, DataFrame]) -> DataFrame:
    """Per mart table: rows and the money total of the facts."""
    parts = []
    for name in MART_TABLES:
        df = mart[name]
        amount = {"fact_ventas": "total_linea", "fact_pagos": "total"}.get(name)
        total = F.sum(amount).cast("decimal(38,2)") if amount else F.lit(None).cast("decimal(38,2)")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("amount_total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "amount_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the load report and the published mart summary.
_FV = f"({FACT_VENTAS_SQL})"
_FP = f"({FACT_PAGOS_SQL})"
_PAY = f"({PAYMENTS_SQL})"


def _check_sql(name: str, expected: str, actual: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(({expected}) AS DECIMAL(38,2)) AS expected, "
            f"CAST(({actual}) AS DECIMAL(38,2)) AS actual, "
            f"CAST(({actual}) - ({expected}) AS DECIMAL(38,2)) AS diff, ({actual}) = ({expected}) AS ok")


BUILD_STAR_MART_SQL = "\nUNION ALL ".join([
    _check_sql("lines_count", "SELECT count(*) FROM detalle_pedido", f"SELECT count(*) FROM {_FV}"),
    _check_sql("units_total", "SELECT coalesce(sum(cantidad), 0) FROM detalle_pedido",
               f"SELECT coalesce(sum(cantidad), 0) FROM {_FV}"),
    _check_sql("sales_total", "SELECT coalesce(sum(cantidad * precio_unidad), 0) FROM detalle_pedido",
               f"SELECT coalesce(sum(total_linea), 0) FROM {_FV}"),
    _check_sql("payments_count", "SELECT count(DISTINCT id_transaccion) FROM pago", f"SELECT count(*) FROM {_FP}"),
    _check_sql("payments_total", f"SELECT coalesce(sum(total), 0) FROM {_PAY}",
               f"SELECT coalesce(sum(total), 0) FROM {_FP}"),
    _check_sql("customers_count", "SELECT count(*) FROM cliente", f"SELECT count(*) FROM ({DIM_CLIENTE_SQL})"),
    _check_sql("products_count", "SELECT count(*) FROM producto", f"SELECT count(*) FROM ({DIM_PRODUCTO_SQL})"),
    _check_sql("categories_count", "SELECT count(*) FROM categoria", f"SELECT count(*) FROM ({DIM_CATEGORIA_SQL})"),
    _check_sql("unresolved_product_keys", "SELECT 0",
               f"SELECT count(*) FROM {_FV} WHERE producto_sk IS NULL"),
    _check_sql("unresolved_customer_keys", "SELECT 0",
               f"SELECT (SELECT count(*) FROM {_FV} WHERE cliente_sk IS NULL) + "
               f"(SELECT count(*) FROM {_FP} WHERE cliente_sk IS NULL)"),
])

REBUILD_MART_AFTER_INTERRUPTION_SQL = f"""SELECT 'dim_categoria' AS table_name, count(*) AS row_count,
  CAST(NULL AS DECIMAL(38,2)) AS amount_total FROM categoria
UNION ALL SELECT 'dim_producto', count(*), NULL FROM producto
UNION ALL SELECT 'dim_cliente', count(*), NULL FROM cliente
UNION ALL SELECT 'dim_tiempo', count(*), NULL FROM ({EVENT_DATES_SQL})
UNION ALL SELECT 'fact_ventas', count(*), CAST(sum(cantidad * precio_unidad) AS DECIMAL(38,2)) FROM detalle_pedido
UNION ALL SELECT 'fact_pagos', count(*), CAST(sum(total) AS DECIMAL(38,2)) FROM {_PAY}"""
