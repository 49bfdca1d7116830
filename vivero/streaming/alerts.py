"""Alerts for orders that are still unpaid when their payment term ends.

Orders and payments are read as streams.  Each micro-batch is stored first;
then the alerts are worked out again for the customers that it may concern:
those with a new order or payment, those who lose one because a later version
names another customer, and those with an order whose term has ended since the
last micro-batch, even if nothing of theirs arrived.  Alerts of a customer
replace the earlier ones, so late payments and corrected orders withdraw them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivero.operators.latest import earliest_by, latest_by
from vivero.operators.skew import broadcast_if_small
from vivero.plans.credit import order_amounts, unpaid_orders
from vivero.plans.dimensions import HISTORY_START
from vivero.session import stored
from vivero.streaming.feeds import read_batches, read_feed, write_batch

#: What is kept of each feed: its id, when the row was made, and the values that count.
ORDERS = ("codigo_pedido", "actualizado", ["codigo_cliente", "fecha_pedido", "estado"])
PAYMENTS = ("id_transaccion", "recibido", ["codigo_cliente", "fecha_pago", "total"])


class UnpaidOrderAlerts:
    """The alerts kept under ``table_dir``; ``lines`` is the table of order lines.

    ``hoy`` is the day as of which terms have ended, by default that of the
    latest arrival of a payment.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, table_dir: str, dias: int = 30, hoy: dt.date | None = None):
        self.spark, self.lines, self.dias, self.hoy = spark, lines, dias, hoy
        self.orders_dir, self.payments_dir, self.customers_dir, self.alerts_dir = (
            f"{table_dir}/{name}" for name in ("orders", "payments", "customers", "alerts"))

    def _today(self, batch_id: int) -> dt.date:
        """The day up to which terms were checked after the batches before ``batch_id``."""
        earlier = read_batches(self.spark, self.payments_dir, before=batch_id)
        if self.hoy is not None and batch_id > 0:
            return self.hoy
        return earlier.agg(F.max(F.to_date("recibido"))).first()[0] or HISTORY_START

    def _concerned(self, rows: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Customers of all stored rows that share an id with a row of this batch."""
        ids = broadcast_if_small(rows.where(F.col("batch_id") == batch_id).select(key).distinct())
        return rows.join(ids, key, "left_semi").select("codigo_cliente")

    def _of_customers(self, rows: DataFrame, feed: tuple, pick, customers: DataFrame) -> DataFrame:
        """The row that counts of each id, for ids that count for one of ``customers``."""
        key, moment, values = feed
        ids = rows.join(customers, "codigo_cliente", "left_semi").select(key).distinct()
        return pick(rows.join(broadcast_if_small(ids), key, "left_semi"), key, moment, values).join(customers, "codigo_cliente", "left_semi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; a replay of it writes the same again."""
        for (key, moment, values), path in ((ORDERS, self.orders_dir), (PAYMENTS, self.payments_dir)):
            write_batch(batch.where(F.col(key).isNotNull()).select(key, F.col("momento").alias(moment), *values), path, batch_id)
        orders, payments = (read_batches(self.spark, path, before=batch_id + 1) for path in (self.orders_dir, self.payments_dir))
        before, today = self._today(batch_id), self._today(batch_id + 1)
        ends = F.date_add("fecha_pedido", self.dias)
        ended = orders.where((ends >= F.lit(before)) & (ends < F.lit(today)))
        customers = self._concerned(orders, "codigo_pedido", batch_id).union(
            self._concerned(payments, "id_transaccion", batch_id)).union(ended.select("codigo_cliente"))
        write_batch(customers.where("codigo_cliente is not null").distinct(), self.customers_dir, batch_id)
        customers = broadcast_if_small(read_batches(self.spark, self.customers_dir).where(F.col("batch_id") == batch_id).select("codigo_cliente"))
        # Written once, as sums and size checks read them several times.
        current = stored(self._of_customers(orders, ORDERS, latest_by, customers), "orders-of-customers")
        paid = stored(self._of_customers(payments, PAYMENTS, earliest_by, customers), "payments-of-customers")
        lines = self.lines.join(broadcast_if_small(current.select("codigo_pedido")), "codigo_pedido", "left_semi")
        amounts = stored(order_amounts(current, lines), "order-amounts")
        write_batch(unpaid_orders(amounts, paid, today, self.dias), self.alerts_dir, batch_id)

    def start(self, orders_feed: str, payments_feed: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
        """Work through what both feeds hold; a later start goes on from there."""
        feeds = [read_feed(self.spark, path, table, files_per_batch).select(key, F.col(moment).alias("momento"), *values)
                 for path, table, (key, moment, values) in ((orders_feed, "pedido", ORDERS), (payments_feed, "pago", PAYMENTS))]
        return (feeds[0].unionByName(feeds[1], allowMissingColumns=True).writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())

    def current(self) -> DataFrame:
        """The alerts that stand now: of each customer, those of the last batch that concerned them."""
        last = read_batches(self.spark, self.customers_dir).groupBy("codigo_cliente").agg(F.max("batch_id").alias("batch_id"))
        return read_batches(self.spark, self.alerts_dir).join(last, ["codigo_cliente", "batch_id"], "left_semi").select(
            "codigo_pedido", "codigo_cliente", "fecha_pedido", "vence", "importe", "pendiente")
