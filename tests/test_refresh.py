"""Keys that outlive a refresh, and many value ranges."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import duck, rows_of_spark, rows_of_sql
from tables import hand_fixture
from vivero.operators.keys import assign_surrogate_keys, count_smaller
from vivero.operators.report import CheckFailed
from vivero.operators.skew import salted_join
from vivero.plans import mart, refresh
from vivero.plans.history import apply_customer_changes
from vivero.session import new_work_dir, stored
from vivero.sources.extracts import Source, Tables
from vivero.sources.schemas import EXTRACTS


def _part(src: Source, **conditions: str) -> Tables:
    return Tables(src.spark, {n: src[n].where(conditions.get(n, "true")) for n in EXTRACTS})


def test_later_changes_leave_the_keys_of_existing_versions(spark, small_dir):
    src = Source(spark, small_dir)
    old = stored(apply_customer_changes(_part(src, cliente_cambio="id_cambio % 3 = 0", cliente="codigo_cliente % 7 > 0")), "old")
    new = stored(apply_customer_changes(src, old), "new")
    before = {(r.codigo_cliente, r.fecha_ini): r.cliente_sk for r in old.collect()}
    after = {(r.codigo_cliente, r.fecha_ini): r.cliente_sk for r in new.collect()}
    assert len(set(after.values())) == len(after) == new.count() > len(before)
    assert all(after[k] == before[k] for k in before.keys() & after.keys())
    assert Counter(map(tuple, apply_customer_changes(src, new).collect())) == Counter(map(tuple, new.collect()))


def test_refresh_keeps_keys_and_ties_facts_to_the_version_of_their_date(spark, small_dir):
    src, root = Source(spark, small_dir), new_work_dir(spark, "test-refresh")
    _, tables = refresh.refresh_mart(_part(src, producto="length(codigo_producto) > 0 and cantidad_en_stock % 2 = 0",
                                           categoria="categoria > 'C'", cliente="codigo_cliente % 2 = 0",
                                           pedido="codigo_pedido % 3 = 0"), root)
    first = mart.published_mart(tables)
    _, tables = refresh.refresh_mart(src, root)
    second = mart.published_mart(tables)
    for name, key, sk in (("dim_producto", "codigo_producto", "producto_sk"), ("dim_categoria", "categoria", "categoria_sk")):
        old, new = ({r[0]: r[1] for r in x[name].select(key, sk).collect()} for x in (first, second))
        assert len(new) > len(old) > 0 and len(set(new.values())) == len(new)
        assert {k: new[k] for k in old} == old
    got = rows_of_spark(refresh.sales_by_customer_version(second).drop("cliente_sk"))
    assert got == rows_of_sql(duck(small_dir), refresh.SALES_BY_CUSTOMER_VERSION_SQL)


def test_refresh_with_wrong_totals_publishes_nothing(spark, monkeypatch):
    src, root = hand_fixture(spark), new_work_dir(spark, "test-refresh-wrong")
    _, tables = refresh.refresh_mart(src, root)
    full = refresh.HistoryModel.fact_pagos
    monkeypatch.setattr(refresh.HistoryModel, "fact_pagos", lambda self: full(self).where("id_transaccion != 'P2'"))
    with pytest.raises(CheckFailed):
        refresh.refresh_mart(src, root)
    assert tables.version() == 1


def test_thousands_of_ranges_number_rows_without_gaps(spark):
    df = spark.range(4000).select((F.col("id") * 7919 % 4001).alias("k"))
    rows = assign_surrogate_keys(df, "k", "sk", rows_per_range=2).orderBy("k").collect()
    assert [r.sk for r in rows] == list(range(1, 4001))
    ties = count_smaller(df.select((F.col("k") % 10).alias("k")), "k", "s", rows_per_range=500)
    want = Counter(r.k % 10 for r in rows)
    assert {r.k: r.s for r in ties.distinct().collect()} == {k: sum(want[i] for i in range(k)) for k in range(10)}


def test_rows_without_a_key_are_spread_over_tasks(spark):
    left = spark.range(9000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("k"))
    right = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are put together
    try:
        joined = salted_join(left, right.hint("merge"), "k", "left", seed_cols=["id"]).select("id", "k", "v")
        assert rows_of_spark(joined) == rows_of_spark(left.join(right, "k", "left").select("id", "k", "v"))
        by_task = joined.withColumn("task", F.spark_partition_id()).where("k is null").groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in by_task) < 1500
