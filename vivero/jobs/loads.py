"""Jobs for data quality, customer history and incremental loads."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivero.functions.calendar import wall_clock
from vivero.jobs.mart import model, written
from vivero.plans import history, incremental, quality
from vivero.session import new_work_dir
from vivero.sources.extracts import Source
from vivero.sources.schemas import EXTRACT_SCHEMAS


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once: copies and distinct variants per order and line number."""
    return quality.repeated_order_lines(Source(spark, source_dir).detalle_pedido)


def unknown_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reference value that points to no row of its target table, with how many rows use it."""
    return quality.unknown_references(Source(spark, source_dir))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write loadable rows and the quarantine; return the quarantine."""
    src = Source(spark, source_dir)
    flagged = quality.flag_invalid_rows(src)
    work = new_work_dir(spark, "quarantine")
    writes = {f"{work}/loadable/{name}": quality.loadable_rows(
        flagged, name, [f.name for f in EXTRACT_SCHEMAS[name].fields]) for name in flagged}
    writes[f"{work}/quarantine"] = quality.quarantine_rows(flagged)
    # Independent writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(item[0]), writes.items()))
    return spark.read.parquet(f"{work}/quarantine")


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every extract: rows, NULLs, blanks, exact distinct values, smallest and largest value as text."""
    return quality.profile_source_columns(Source(spark, source_dir))


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history, written and read back."""
    return written(history.apply_customer_changes(Source(spark, source_dir)), "dim_cliente_historia")


def apply_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history dimension: first versions from the master data, then the change feed applied by effective date."""
    return _history(spark, source_dir)


def customer_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the customer version in force on its order date."""
    return history.customer_version_as_of(model(spark, source_dir), _history(spark, source_dir))


def customer_history_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customer versions on two time axes: when they were valid, and when that was known."""
    return history.customer_history_as_known(Source(spark, source_dir))


def sales_by_city_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer's country and city on the order date, against the customer's current location."""
    return history.sales_by_city_as_of_order(model(spark, source_dir), _history(spark, source_dir))


def _run_plan(df: DataFrame, col: str) -> list[dt.datetime]:
    """Cut-offs for a demonstration sequence: each quartile boundary, the
    second one repeated (a harmless rerun), then the greatest value."""
    cuts = incremental.cutoffs(df, col, 4)
    return cuts[:2] + cuts[1:2] + cuts[2:]


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs at increasing cut-offs on actualizado, one of them stopped before
    its commit and redone, one repeated; returns the resulting fact."""
    src = Source(spark, source_dir)
    load = incremental.SalesLoad(spark, new_work_dir(spark, "sales-load"))
    plan = _run_plan(src.pedido, "actualizado")
    for i, cut in enumerate(plan):
        if i == 3:
            load.run(src, cut, stop_before_commit=True)
        load.run(src, cut)
    return load.fact()


def incremental_payment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs at increasing cut-offs on recibido, one stopped before its commit
    and redone, one repeated; returns the payments fact they build."""
    src = Source(spark, source_dir)
    load = incremental.PaymentLoad(spark, new_work_dir(spark, "payment-load"))
    plan = _run_plan(src.pago, "recibido")
    for i, cut in enumerate(plan):
        if i == 3:
            load.run(src, cut, stop_before_commit=True)
        load.run(src, cut)
    return load.fact()


def upsert_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order rows in batches cut by actualizado, newest batch
    first, then re-apply one batch; returns the current-orders table."""
    pedido = Source(spark, source_dir).pedido
    cuts = incremental.cutoffs(pedido, "actualizado", 3)
    bounds = [None] + cuts[:-1] + [None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        b = pedido
        if lo is not None:
            b = b.where(F.col("actualizado") > wall_clock(lo))
        if hi is not None:
            b = b.where(F.col("actualizado") <= wall_clock(hi))
        batches.append(b)
    table = incremental.current_orders_table(spark, new_work_dir(spark, "current-orders"))
    for b in list(reversed(batches)) + batches[:1]:
        table.merge(b)
    return table.current()
