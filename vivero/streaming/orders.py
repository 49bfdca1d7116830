"""Streaming jobs over the order, order-line and customer-change feeds.

* order upserts: the current-orders table merged batch by batch
* customer history: late changes are placed at their effective date and the
  versions of the customers they touch are recomputed
* daily sales per category from order lines, with fixed lookups
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivero.functions.money import line_total, money_sum
from vivero.functions.text import norm_code
from vivero.operators.history import build_versions, key_versions, rekey_versions
from vivero.operators.skew import broadcast_if_small
from vivero.operators.upsert import LatestTable, RunLog
from vivero.plans.dimensions import HISTORY_START
from vivero.plans.facts import latest_orders
from vivero.plans.history import HISTORY_COLUMNS, TRACKED, clean_changes, first_versions
from vivero.session import stored
from vivero.sources.schemas import EXTRACT_SCHEMAS
from vivero.streaming.feeds import read_batches, read_feed, write_batch

#: Categories of products are broadcast up to this count (some 60 bytes each).
BROADCAST_PRODUCTS = 1_000_000


def start_order_upserts(spark: SparkSession, feed_dir: str, table_root: str,
                        checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Merge each micro-batch of the order feed into the current-orders
    table; a stored order is replaced only by a row with a greater
    ``actualizado``, so late older versions change nothing."""
    table = LatestTable(spark, table_root, "codigo_pedido", "actualizado")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, {"batch_id": batch_id})

    return (read_feed(spark, feed_dir, "pedido", files_per_batch).writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_current_orders(spark: SparkSession, table_root: str) -> DataFrame:
    return LatestTable(spark, table_root, "codigo_pedido", "actualizado").current()


class HistoryStream:
    """Customer history maintained from the change feed.

    ``cliente`` gives the first versions.  Each micro-batch stores its
    changes (one folder per batch id), recomputes the versions of the
    customers it touches from all their changes so far, keeps the keys of
    versions that did not change and gives new versions fresh keys, and
    appends only those customers' versions as a new committed run.  The
    history is, per customer, the rows of its newest run; the log is
    compacted into one run every ``compact_every`` runs.
    """

    def __init__(self, spark: SparkSession, cliente: DataFrame, root: str, compact_every: int = 16):
        self.spark = spark
        self.cliente = cliente
        self.changes_dir = f"{root}/changes"
        self.history = RunLog(spark, f"{root}/history")
        self.compact_every = compact_every

    def current(self) -> DataFrame:
        rows = self.history.read()
        if rows is None:
            first = build_versions(first_versions(self.cliente), self._no_changes(),
                                   "codigo_cliente", TRACKED, HISTORY_START)
            self.history.append(key_versions(first, "codigo_cliente", HISTORY_START)
                                .select(*HISTORY_COLUMNS), {"batch_id": -1})
            rows = self.history.read()
        # One customer's rows across runs: its versions times the runs that touched it.
        newest = F.max("run").over(Window.partitionBy("codigo_cliente"))
        return rows.withColumn("_newest", newest).where(F.col("run") == F.col("_newest")) \
                   .select(*HISTORY_COLUMNS)

    def _no_changes(self) -> DataFrame:
        return self.spark.createDataFrame([], clean_changes(self._empty_feed()).schema)

    def _empty_feed(self) -> DataFrame:
        return self.spark.createDataFrame([], EXTRACT_SCHEMAS["cliente_cambio"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        old = self.current()
        write_batch(batch, self.changes_dir, batch_id)
        changes = read_batches(self.spark, self.changes_dir).where(F.col("batch_id") <= batch_id) \
            .drop("batch_id")
        touched = batch.select("codigo_cliente").distinct()
        mine = clean_changes(changes.join(touched, "codigo_cliente", "left_semi"))
        initial = first_versions(self.cliente).join(touched, "codigo_cliente", "left_semi")
        new = build_versions(initial, mine, "codigo_cliente", TRACKED, HISTORY_START)
        old_touched = old.join(touched, "codigo_cliente", "left_semi")
        rekeyed = rekey_versions(new, old_touched, "codigo_cliente", TRACKED, all_old=old)
        runs, _ = self.history.state()
        self.history.append(rekeyed.select(*HISTORY_COLUMNS), {"batch_id": batch_id})
        if len(runs) + 1 >= self.compact_every:
            self.history.append(self.current(), {"batch_id": batch_id}, replace=True)


def start_customer_history(spark: SparkSession, cliente: DataFrame, feed_dir: str, root: str,
                           checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    hs = HistoryStream(spark, cliente, root)
    hs.current()
    return (read_feed(spark, feed_dir, "cliente_cambio", files_per_batch).writeStream
            .foreachBatch(hs.apply).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_customer_history(spark: SparkSession, cliente: DataFrame, root: str) -> DataFrame:
    return HistoryStream(spark, cliente, root).current()


def start_sales_by_day_category(spark: SparkSession, feed_dir: str, pedido: DataFrame,
                                dim_producto: DataFrame, table_dir: str, checkpoint_dir: str,
                                files_per_batch: int = 1) -> StreamingQuery:
    """Daily sales per category from the order-line feed.  The latest order
    versions and the product categories are fixed lookups.  Each micro-batch
    logs what it adds to a day and category; only the orders between its least
    and greatest order number are joined."""
    orders = stored(latest_orders(pedido, ["fecha_pedido"]).drop("actualizado"), "order-dates")
    cats = broadcast_if_small(dim_producto.select("codigo_producto", "categoria"), BROADCAST_PRODUCTS)
    lines = read_feed(spark, feed_dir, "detalle_pedido", files_per_batch).select(
        "codigo_pedido", "codigo_producto", "cantidad", "precio_unidad")

    def sink(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("codigo_pedido"), F.max("codigo_pedido")).first()
        sold = batch.select("codigo_pedido", norm_code("codigo_producto").alias("codigo_producto"), "cantidad",
                            line_total().alias("total_linea"))
        enriched = sold.join(cats, "codigo_producto", "left").select("codigo_pedido", "categoria", "cantidad", "total_linea").join(
            orders.where(F.col("codigo_pedido").between(low, high)), "codigo_pedido", "left")
        write_batch(enriched.groupBy("fecha_pedido", "categoria").agg(
            F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").cast("bigint").alias("unidades"),
            money_sum("total_linea").alias("ventas")), table_dir, batch_id)

    return (lines.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_sales_by_day_category(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir).groupBy("fecha_pedido", "categoria").agg(
        F.sum("lineas").alias("lineas"), F.sum("unidades").alias("unidades"), money_sum("ventas").alias("ventas"))
