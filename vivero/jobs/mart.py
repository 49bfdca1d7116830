"""Jobs that stage the extracts, build the mart and validate the load.

Each job takes a Spark session and the folder holding the extracts
(``<table>.parquet``).  Jobs that write use a fresh folder under the
session's checkpoint root and return what they read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.functions.text import norm_code
from vivero.operators.keys import assign_surrogate_keys
from vivero.operators.skew import salted_join
from vivero.plans import checks, cleaning, countries, published, quarantine, refresh
from vivero.plans.dimensions import dim_tiempo_dense as dense_calendar
from vivero.plans.facts import SalesModel, join_lines_to_orders as lines_with_orders
from vivero.plans.mart import (BuildInterrupted, build_star_mart as _build, mart_summary,
                               published_mart)
from vivero.session import checkpoint_root, new_work_dir
from vivero.sources.extracts import Source, Tables
from vivero.sources.staging import stage_extracts
from vivero.sources.storage import TableSet


def model(spark: SparkSession, source_dir: str) -> SalesModel:
    """The star's building blocks over the extracts in ``source_dir``."""
    return SalesModel(Source(spark, source_dir))


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh work folder and read it back."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def stage_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the seven extracts unchanged into staging tables; one row per table with rows read and rows written."""
    source = hashlib.sha256(source_dir.encode()).hexdigest()[:12]
    report, _ = stage_extracts(spark, source_dir, f"{checkpoint_root(spark)}/vivero/staging-of-{source}")
    return report


def clean_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records with trimmed, NFC-composed text, blanks as NULL and negative credit limits set to 0.00."""
    return cleaning.clean_customers(Source(spark, source_dir).cliente)


def correct_customer_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's country by one name, whatever spelling or language the extract has."""
    return countries.correct_customer_countries(Source(spark, source_dir).cliente)


def clean_product_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product records with cleaned text and trimmed, upper-cased codes."""
    return cleaning.clean_products(Source(spark, source_dir).producto)


def dim_categoria(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension (written and read back): cleaned name, description and surrogate key."""
    return written(model(spark, source_dir).dim_categoria(), "dim_categoria")


def dim_producto(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension (written and read back): code, name, supplier, list price and category key."""
    return written(model(spark, source_dir).dim_producto(), "dim_producto")


def dim_cliente(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of an initial load (written and read back): one current version per customer."""
    return written(model(spark, source_dir).dim_cliente(), "dim_cliente")


def dim_tiempo(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension (written and read back) for every order or payment date."""
    return written(model(spark, source_dir).dim_tiempo(), "dim_tiempo")


def dim_tiempo_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free calendar from the first to the last order or payment date."""
    src = Source(spark, source_dir)
    return dense_calendar(src.pedido, src.pago)


def fact_ventas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact at order-line grain (written by year and read back)."""
    return written(model(spark, source_dir).fact_ventas(), "fact_ventas", "anio")


def fact_pagos(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments fact, one row per transaction from its earliest arrival (written by year and read back)."""
    return written(model(spark, source_dir).fact_pagos(), "fact_pagos", "anio")


def fact_pagos_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments summarised per customer and payment day (written by year and read back)."""
    return written(model(spark, source_dir).fact_pagos_daily(), "fact_pagos_daily", "anio")


def number_customers(spark: SparkSession, source_dir: str, start: int = 1) -> DataFrame:
    """Consecutive surrogate keys from ``start`` in ascending customer-code order; NULL or repeated codes fail the job."""
    cliente = Source(spark, source_dir).cliente.select("codigo_cliente")
    return assign_surrogate_keys(cliente, "codigo_cliente", "cliente_sk", start=start) \
        .select("codigo_cliente", "cliente_sk")


def resolve_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the product code it matches after normalisation and that product's surrogate key."""
    m = model(spark, source_dir)
    lines = m.src.detalle_pedido.select(
        "codigo_pedido", "numero_linea", "codigo_producto",
        norm_code("codigo_producto").alias("_code"))
    dp = m.dim_producto().select(F.col("codigo_producto").alias("_code"),
                                 F.col("codigo_producto").alias("matched_codigo"), "producto_sk")
    j = salted_join(lines, dp, "_code", "left", hot=m.hot_products(),
                    seed_cols=["codigo_pedido", "numero_linea"])
    return j.select("codigo_pedido", "numero_linea", "codigo_producto", "matched_codigo", "producto_sk")


def join_lines_to_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the customer, date and status of its order's latest version."""
    src = Source(spark, source_dir)
    return lines_with_orders(src.detalle_pedido, src.pedido).select(
        "codigo_pedido", "numero_linea", "codigo_producto", "cantidad", "precio_unidad",
        "codigo_cliente", "fecha_pedido", "estado")


# -- full builds ---------------------------------------------------------------

def _staged_build(spark: SparkSession, source_dir: str, strict: bool = False):
    """Stage the extracts and build, validate and publish a mart from them."""
    work = new_work_dir(spark, "etl")
    _, staged = stage_extracts(spark, source_dir, f"{work}/staging")
    report, tables = _build(staged, f"{work}/mart", strict=strict)
    return staged, report, tables


def build_star_mart(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Stage, build, validate and publish the mart; returns the validation report (``strict`` fails the job when a check fails)."""
    _, report, _ = _staged_build(spark, source_dir, strict)
    return report


def load_mart_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and build a mart whose facts resolve in full; per fact, the rows and totals of source, fact and quarantine."""
    work = new_work_dir(spark, "resolved")
    _, staged = stage_extracts(spark, source_dir, f"{work}/staging")
    report, _ = quarantine.load_resolved_mart(staged, f"{work}/mart")
    return report


def shared_mart(spark: SparkSession, source_dir: str) -> tuple[Source, dict[str, DataFrame]]:
    """The staged tables and the mart last published from ``source_dir``; both are built only if there are none yet."""
    source = hashlib.sha256(source_dir.encode()).hexdigest()[:12]
    root = f"{checkpoint_root(spark)}/vivero/mart-of-{source}"
    staging, mart = TableSet(spark, f"{root}/staging"), TableSet(spark, f"{root}/mart")
    if mart.version() is None:
        run_etl(spark, source_dir, root, strict=False)
    return Tables(spark, staging.tables()), published_mart(mart)


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record counts after a full load: source against staging and staged rows against the mart tables."""
    staged, mart = shared_mart(spark, source_dir)
    return checks.check_row_counts(Source(spark, source_dir), staged, mart)


def check_total_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit, sales and payment totals recomputed from staging against the mart facts, overall and per year."""
    return checks.check_total_parity(*shared_mart(spark, source_dir))


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with unresolved dimension keys and dimension rows whose natural key repeats."""
    return checks.check_keys(shared_mart(spark, source_dir)[1])


def report_from_published_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales against payments per quarter and customer country, read from the published mart."""
    return published.sales_and_payments_by_quarter(shared_mart(spark, source_dir)[1])


def rebuild_mart_after_interruption(spark: SparkSession, source_dir: str,
                                    stop_after: int = 3) -> DataFrame:
    """Stop a build part-way, restart it, and summarise the published mart.

    The stopped build wrote some tables into its own run folder but never
    published them; the restart writes a complete new run and publishes it.
    """
    work = new_work_dir(spark, "rebuild")
    _, staged = stage_extracts(spark, source_dir, f"{work}/staging")
    root = f"{work}/mart"
    try:
        _build(staged, root, strict=False, stop_after=stop_after)
    except BuildInterrupted:
        pass
    if TableSet(spark, root).version() is not None:
        raise RuntimeError("an interrupted build must not publish anything")
    _, tables = _build(staged, root, strict=False)
    return mart_summary(published_mart(tables))


def run_etl(spark: SparkSession, source_dir: str, target_dir: str,
            strict: bool = True) -> tuple[TableSet, DataFrame]:
    """The whole load: stage the extracts under ``target_dir/staging``, build
    the mart from the staged tables into ``target_dir/mart``, validate it and
    publish it.  A strict run raises (and publishes nothing) when a check
    fails.  Returns the published table set and the validation report."""
    _, staged = stage_extracts(spark, source_dir, f"{target_dir.rstrip('/')}/staging")
    report, tables = _build(staged, f"{target_dir.rstrip('/')}/mart", strict=strict)
    return tables, report


def refresh_mart(spark: SparkSession, source_dir: str, target_dir: str) -> tuple[TableSet, DataFrame]:
    """Bring the mart under ``target_dir`` (as ``run_etl`` lays it out) up to date with the extracts.

    Customers keep their history and all rows their keys.  Readers see the new
    mart once its counts and totals agree with staging; otherwise this raises
    and they keep the one before.
    """
    _, staged = stage_extracts(spark, source_dir, f"{target_dir.rstrip('/')}/staging")
    report, tables = refresh.refresh_mart(staged, f"{target_dir.rstrip('/')}/mart")
    return tables, report
