"""Incremental loads of the facts and the current-orders table.

Each run carries a cut-off.  The last committed cut-off is stored in the run
log's manifest, so a run whose cut-off is not beyond it does nothing, and a
run that stopped before committing is redone in the same run folder.

* Sales: a run takes the orders whose latest version (as of the cut-off)
  changed after the previous cut-off and writes all their lines built from
  that version, plus a marker row per order; the fact view keeps, per order,
  only the rows of its most recent run.  Lines naming no order at all are
  loaded by the first run.
* Payments: a run appends the transactions that arrived in
  (previous cut-off, cut-off] and are not yet loaded, each from its earliest
  arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vivero.functions.calendar import wall_clock
from vivero.functions.money import line_total
from vivero.functions.text import norm_code
from vivero.operators.latest import earliest_by, latest_by
from vivero.operators.skew import among, broadcast_if_small
from vivero.operators.upsert import LatestTable, RunLog
from vivero.plans.facts import LATEST_ORDERS_SQL, PAYMENTS_SQL, SALES_LINES_SQL
from vivero.session import stored
from vivero.sources.extracts import Source

SALES_TYPES = {"codigo_pedido": "bigint", "numero_linea": "int", "codigo_producto": "string",
               "cantidad": "int", "precio_unidad": "decimal(15,2)", "total_linea": "decimal(18,2)",
               "codigo_cliente": "bigint", "fecha_pedido": "date"}
SALES_COLUMNS = list(SALES_TYPES)
PAYMENT_COLUMNS = ["id_transaccion", "codigo_cliente", "fecha_pago", "total", "recibido"]


def _iso(t: dt.datetime | None) -> str | None:
    return None if t is None else t.isoformat()


def _parse(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


class SalesLoad:
    """fact_ventas kept up to date run by run from changed orders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = RunLog(spark, root)

    def cutoff(self) -> dt.datetime | None:
        return _parse(self.log.state()[1].get("cutoff"))

    def run_rows(self, src: Source, cutoff: dt.datetime) -> DataFrame | None:
        prev = self.cutoff()
        if prev is not None and cutoff <= prev:
            return None
        seen = src.pedido.where(F.col("actualizado") <= wall_clock(cutoff))
        latest = latest_by(seen.select("codigo_pedido", "codigo_cliente", "fecha_pedido", "actualizado"),
                           "codigo_pedido", "actualizado")
        changed = latest if prev is None else latest.where(F.col("actualizado") > wall_clock(prev))
        changed = stored(changed.drop("actualizado"), "changed-orders")
        lines = src.detalle_pedido.select(
            "codigo_pedido", "numero_linea", norm_code("codigo_producto").alias("codigo_producto"),
            "cantidad", "precio_unidad", line_total().alias("total_linea"))
        # Only the lines of changed orders are shuffled.
        rows = among(lines, changed, "codigo_pedido").join(changed, "codigo_pedido", "inner").select(*SALES_COLUMNS)
        if prev is None:
            orphans = among(lines, src.pedido, "codigo_pedido", found=False)
            rows = rows.unionByName(orphans.select(
                *lines.columns, F.lit(None).cast("bigint").alias("codigo_cliente"),
                F.lit(None).cast("date").alias("fecha_pedido")).select(*SALES_COLUMNS))
        markers = changed.select(*[F.col(c) if c == "codigo_pedido" else F.lit(None).cast(t).alias(c)
                                   for c, t in SALES_TYPES.items()])
        return (rows.withColumn("_marker", F.lit(False))
                .unionByName(markers.withColumn("_marker", F.lit(True))))

    def run(self, src: Source, cutoff: dt.datetime, stop_before_commit: bool = False) -> bool:
        rows = self.run_rows(src, cutoff)
        if rows is None:
            return False
        runs, state = self.log.state()
        path = self.log.next_run_dir()
        rows.write.mode("overwrite").parquet(path)
        if stop_before_commit:
            return False
        self.log.commit(runs + [path], {**state, "cutoff": _iso(cutoff)})
        return True

    def fact(self) -> DataFrame:
        rows = self.log.read()
        if rows is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in SALES_TYPES.items()))
        # The rows of one order (at most its lines plus a marker per run) share a partition.
        newest = F.max("run").over(Window.partitionBy("codigo_pedido"))
        return (rows.withColumn("_newest", newest).where((F.col("run") == F.col("_newest")) & ~F.col("_marker"))
                .select(*SALES_COLUMNS))


class PaymentLoad:
    """fact_pagos appended run by run from newly arrived payments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = RunLog(spark, root)

    def cutoff(self) -> dt.datetime | None:
        return _parse(self.log.state()[1].get("cutoff"))

    def run(self, src: Source, cutoff: dt.datetime, stop_before_commit: bool = False) -> bool:
        prev = self.cutoff()
        if prev is not None and cutoff <= prev:
            return False
        batch = src.pago.where(F.col("recibido") <= wall_clock(cutoff))
        if prev is not None:
            batch = batch.where(F.col("recibido") > wall_clock(prev))
        first = earliest_by(batch, "id_transaccion", "recibido",
                            ["codigo_cliente", "fecha_pago", "total"]).select(*PAYMENT_COLUMNS)
        loaded = self.log.read()
        if loaded is not None:
            ids = broadcast_if_small(first.select("id_transaccion"))
            already = loaded.select("id_transaccion").join(ids, "id_transaccion", "left_semi")
            first = first.join(already, "id_transaccion", "left_anti")
        runs, state = self.log.state()
        path = self.log.next_run_dir()
        first.write.mode("overwrite").parquet(path)
        if stop_before_commit:
            return False
        self.log.commit(runs + [path], {**state, "cutoff": _iso(cutoff)})
        return True

    def fact(self) -> DataFrame:
        rows = self.log.read()
        return rows.select(*PAYMENT_COLUMNS)


def current_orders_table(spark: SparkSession, root: str) -> LatestTable:
    return LatestTable(spark, root, "codigo_pedido", "actualizado")


def cutoffs(df: DataFrame, col: str, parts: int = 4) -> list[dt.datetime]:
    """Increasing cut-offs that split ``col`` into about ``parts`` runs; the
    last one is the greatest value, so the final run catches up fully."""
    probs = [i / parts for i in range(1, parts)]
    qs = df.selectExpr(f"percentile_approx({col}, array({','.join(map(str, probs))}), 1000) AS q",
                       f"max({col}) AS hi").first()
    points = sorted(set([q for q in (qs.q or []) if q is not None] + ([qs.hi] if qs.hi else [])))
    return points


# Reference SQL (DuckDB): after the last run the loads equal full builds.
INCREMENTAL_SALES_LOAD_SQL = f"SELECT {', '.join(SALES_COLUMNS)} FROM ({SALES_LINES_SQL})"
INCREMENTAL_PAYMENT_LOAD_SQL = f"SELECT {', '.join(PAYMENT_COLUMNS)} FROM ({PAYMENTS_SQL})"
UPSERT_CURRENT_ORDERS_SQL = f"""SELECT codigo_pedido, codigo_cliente, fecha_pedido, fecha_esperada, fecha_entrega,
  estado, comentarios, actualizado FROM ({LATEST_ORDERS_SQL})"""
