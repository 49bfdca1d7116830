"""Streaming jobs over the payment feed.

* intake: every transaction written once, from its first arrival
* daily totals: per payment day, updated again when late payments arrive
* lateness monitor: per arrival day, rows, late rows and the worst delay
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivero.functions.money import money_sum
from vivero.operators.latest import earliest_by
from vivero.operators.skew import broadcast_if_small
from vivero.streaming.feeds import (latest_per_key, read_batches, read_feed, write_batch)

INTAKE_COLUMNS = ["id_transaccion", "codigo_cliente", "fecha_pago", "total", "recibido"]


def _not_seen(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose transaction id is in no earlier batch.  The
    stored ids are first cut down to the ids of this batch (a broadcast of
    the batch's ids when their number is checked to be small), so the full
    history of ids is scanned but never shuffled."""
    if earlier is None:
        return batch
    ids = broadcast_if_small(batch.select("id_transaccion"))
    seen = earlier.select("id_transaccion").join(ids, "id_transaccion", "left_semi")
    return batch.join(seen, "id_transaccion", "left_anti")


def start_payment_intake(spark: SparkSession, feed_dir: str, table_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Append each new transaction id to ``table_dir``; later redeliveries
    are dropped by an anti join against the batches already written."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = earliest_by(batch, "id_transaccion", "recibido",
                            ["codigo_cliente", "fecha_pago", "total"]).select(*INTAKE_COLUMNS)
        first = _not_seen(first, read_batches(spark, table_dir, before=batch_id))
        write_batch(first, table_dir, batch_id)

    return (read_feed(spark, feed_dir, "pago", files_per_batch).writeStream
            .foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_payment_intake(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir).select(*INTAKE_COLUMNS)


def start_daily_payment_totals(spark: SparkSession, feed_dir: str, table_dir: str,
                               checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Per payment day: distinct payments and their total.

    Each micro-batch keeps, per transaction id, its earliest arrival, drops
    ids already counted (the ids table is the state, one folder per batch),
    and adds the new payments to the totals of the days they belong to, so a
    late payment updates its own day.  Updated day rows are logged per batch;
    the table's view is the newest row per day.
    """
    ids_dir, days_dir = f"{table_dir}/ids", f"{table_dir}/days"

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = earliest_by(batch, "id_transaccion", "recibido", ["fecha_pago", "total"])
        first = _not_seen(first, read_batches(spark, ids_dir, before=batch_id))
        write_batch(first.select("id_transaccion", "fecha_pago", "total"), ids_dir, batch_id)
        new = read_batches(spark, ids_dir).where(F.col("batch_id") == batch_id)
        inc = new.groupBy("fecha_pago").agg(F.count(F.lit(1)).alias("_n"), money_sum("total").alias("_s"))
        prev = read_batches(spark, days_dir, before=batch_id)
        if prev is not None:
            prev = latest_per_key(prev, ["fecha_pago"]).select(
                F.col("fecha_pago").alias("_day"), "num_pagos", "pagos")
            inc = inc.join(prev, inc["fecha_pago"].eqNullSafe(prev["_day"]), "left").drop("_day")
        else:
            inc = inc.select("*", F.lit(0).cast("bigint").alias("num_pagos"),
                             F.lit(None).cast("decimal(38,2)").alias("pagos"))
        both_null = F.col("_s").isNull() & F.col("pagos").isNull()
        total = F.when(~both_null, F.coalesce("_s", F.lit(0)) + F.coalesce("pagos", F.lit(0)))
        write_batch(inc.select("fecha_pago",
                               (F.col("_n") + F.coalesce("num_pagos", F.lit(0))).cast("bigint").alias("num_pagos"),
                               total.cast("decimal(38,2)").alias("pagos")), days_dir, batch_id)

    return (read_feed(spark, feed_dir, "pago", files_per_batch).writeStream
            .foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_daily_payment_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{table_dir}/days"), ["fecha_pago"]).select(
        "fecha_pago", "num_pagos", "pagos")


def start_payment_lateness(spark: SparkSession, feed_dir: str, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Per arrival day: rows, rows more than two days late, worst delay and
    rows without a payment date.  Rows count in whatever order they arrive;
    the state holds one row per day."""
    stream = read_feed(spark, feed_dir, "pago", files_per_batch)
    retraso = F.datediff(F.to_date("recibido"), F.col("fecha_pago"))
    per_day = stream.groupBy(F.to_date("recibido").alias("dia_recepcion")).agg(
        F.count(F.lit(1)).alias("recibidos"),
        F.count(F.when(retraso > 2, 1)).alias("tardios"),
        F.max(retraso).cast("int").alias("retraso_maximo"),
        F.count(F.when(F.col("fecha_pago").isNull(), 1)).alias("sin_fecha"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("dia_recepcion", "recibidos", "tardios",
                                 "retraso_maximo", "sin_fecha"), table_dir, batch_id)

    return (per_day.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_payment_lateness(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, table_dir), ["dia_recepcion"]).select(
        "dia_recepcion", "recibidos", "tardios", "retraso_maximo", "sin_fecha")
