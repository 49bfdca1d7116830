"""Shuffles get more partitions as the tables grow."""

from __future__ import annotations

from decimal import Decimal

from vivero import session
from vivero.plans.quality import repeated_order_lines
from vivero.sources.extracts import Source
from vivero.sources.schemas import EXTRACT_SCHEMAS


def test_reading_a_large_extract_raises_the_number_of_shuffle_partitions(spark, tmp_path, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    rows = [(i, 1, "A1", 2, Decimal("3.00")) for i in range(400)]
    spark.createDataFrame(rows, EXTRACT_SCHEMAS["detalle_pedido"]).write.parquet(f"{tmp_path}/detalle_pedido.parquet")
    try:
        Source(spark, str(tmp_path)).detalle_pedido
        assert spark.conf.get(name, None) == before
        monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
        lines = Source(spark, str(tmp_path)).detalle_pedido
        plan = repeated_order_lines(lines)._jdf.queryExecution().executedPlan().toString()
        assert spark.conf.get(name) == "40" and ", 40)" in plan
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def test_tasks_read_less_of_a_large_extract_unless_the_session_says_otherwise(spark, monkeypatch):
    names = (*session.TASK_SIZES, "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    before = {n: spark.conf.get(n, None) for n in names}
    files, shuffles = session.TASK_SIZES
    try:
        for n in names:
            spark.conf.unset(n)
        spark.conf.set(shuffles, "20m")
        monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
        session.fit_shuffles(spark.range(400))
        assert (spark.conf.get(files), spark.conf.get(shuffles)) == (session.TASK_SIZE, "20m")
    finally:
        for n, value in before.items():
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)
