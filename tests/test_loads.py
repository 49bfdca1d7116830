"""Builds, checks and incremental loads over the hand fixture and small tables."""

from __future__ import annotations

from collections import Counter

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tables import hand_fixture
from vivero.operators.report import CheckFailed
from vivero.operators.upsert import LatestTable
from vivero.plans import checks, incremental, mart, quarantine
from vivero.plans.facts import SalesModel
from vivero.session import new_work_dir
from vivero.sources.extracts import Source, Tables


def test_strict_build_fails_on_unresolved_keys_and_publishes_nothing(spark):
    src = hand_fixture(spark)
    root = new_work_dir(spark, "test-mart")
    with pytest.raises(CheckFailed):
        mart.build_star_mart(src, root, strict=True)
    from vivero.sources.storage import TableSet
    assert TableSet(spark, root).version() is None
    report, tables = mart.build_star_mart(src, root, strict=False)
    failed = {r.check_name for r in report.where("NOT ok").collect()}
    assert failed == {"unresolved_product_keys"}
    assert tables.version() == 1


def test_checks_catch_dropped_doubled_and_altered_rows(spark):
    src = hand_fixture(spark)
    m = SalesModel(src)
    fv = m.fact_ventas()
    good = {"fact_ventas": fv, "fact_pagos": m.fact_pagos(), "dim_cliente": m.dim_cliente(),
            "dim_producto": m.dim_producto(), "dim_categoria": m.dim_categoria(), "dim_tiempo": m.dim_tiempo()}
    base = {r.check_name: r.ok for r in checks.check_total_parity(src, good).collect()}
    assert all(base.values())
    for broken in (fv.limit(4), fv.union(fv.limit(1)),
                   fv.withColumn("total_linea", F.col("total_linea") + F.lit(1)),):
        got = {r.check_name: r.ok for r in checks.check_total_parity(src, {**good, "fact_ventas": broken}).collect()}
        assert not got["sales"]
    doubled = {**good, "dim_cliente": good["dim_cliente"].union(good["dim_cliente"].limit(1))}
    keys = {r.check_name: r.actual for r in checks.check_keys(doubled).collect()}
    assert keys["dup_dim_cliente"] == 2
    assert keys["ventas_null_producto_sk"] == 1


def test_interrupted_build_is_not_published_and_restart_is_whole(spark, small_dir):
    src = Source(spark, small_dir)
    root = new_work_dir(spark, "test-rebuild")
    with pytest.raises(mart.BuildInterrupted):
        mart.build_star_mart(src, root, strict=False, stop_after=2)
    from vivero.sources.storage import TableSet
    assert TableSet(spark, root).version() is None
    _, tables = mart.build_star_mart(src, root, strict=False)
    first = Counter(map(tuple, mart.mart_summary(mart.published_mart(tables)).collect()))
    _, tables = mart.build_star_mart(src, root, strict=False)
    assert Counter(map(tuple, mart.mart_summary(mart.published_mart(tables)).collect())) == first


def test_incremental_loads_equal_full_build_whatever_the_cutoffs(spark, small_dir):
    src = Source(spark, small_dir)
    full = Counter(map(tuple, SalesModel(src).lines().select(*incremental.SALES_COLUMNS).collect()))
    for parts in (2, 5):
        load = incremental.SalesLoad(spark, new_work_dir(spark, "test-sales"))
        cuts = incremental.cutoffs(src.pedido, "actualizado", parts)
        for cut in cuts:
            load.run(src, cut)
            load.run(src, cut)          # a rerun changes nothing
        assert Counter(map(tuple, load.fact().collect())) == full
    pay = incremental.PaymentLoad(spark, new_work_dir(spark, "test-pay"))
    for cut in incremental.cutoffs(src.pago, "recibido", 3):
        pay.run(src, cut, stop_before_commit=True)
        pay.run(src, cut)
    want = Counter(map(tuple, SalesModel(src).payments().select(*incremental.PAYMENT_COLUMNS).collect()))
    assert Counter(map(tuple, pay.fact().collect())) == want


def test_upserts_ignore_batch_order_and_repeats(spark, small_dir):
    pedido = Source(spark, small_dir).pedido
    a, b = pedido.where("codigo_pedido % 2 = 0"), pedido.where("codigo_pedido % 2 = 1")
    newer, older = pedido.where(F.col("actualizado") > F.lit(dt.datetime(2020, 1, 1))), \
        pedido.where(F.col("actualizado") <= F.lit(dt.datetime(2020, 1, 1)))
    results = []
    for batches in ([a, b], [newer, older, newer], [b, a, a, b]):
        t = LatestTable(spark, new_work_dir(spark, f"test-upsert-{uuid.uuid4().hex[:6]}"),
                        "codigo_pedido", "actualizado", compact_every=2)
        for batch in batches:
            t.merge(batch)
        results.append(Counter(map(tuple, t.current().collect())))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == pedido.select("codigo_pedido").distinct().count()


def test_tables_wrapper_reads_given_frames(spark):
    src = hand_fixture(spark)
    assert isinstance(src, Tables)
    assert src.cliente.count() == 3


def test_run_etl_publishes_and_strict_run_raises(spark, small_dir):
    from vivero.jobs.mart import run_etl
    target = new_work_dir(spark, "test-etl")
    tables, report = run_etl(spark, small_dir, target, strict=False)
    assert tables.version() == 1
    assert {r.check_name for r in report.collect()} >= {"lines_count", "sales_total", "payments_total"}
    with pytest.raises(CheckFailed):
        run_etl(spark, small_dir, new_work_dir(spark, "test-etl-strict"), strict=True)


def test_unresolved_fact_rows_are_held_back_with_reasons(spark):
    src, root = hand_fixture(spark), new_work_dir(spark, "test-resolved")
    for _ in range(2):                  # a rerun replaces the tables
        report, published = quarantine.load_resolved_mart(src, root)
        assert [tuple(map(str, r)) for r in report.orderBy("table_name").collect()] == [
            ("fact_pagos", "3", "3", "0", "48.00", "48.00", "0.00"),
            ("fact_ventas", "5", "4", "1", "92.00", "83.00", "9.00")]
        tables = mart.published_mart(published)
        assert tables["fact_ventas"].count() == 4
        assert [(r.codigo_pedido, r.motivos) for r in tables["fact_ventas_cuarentena"].collect()] == [
            (102, ["producto_sk is missing"])]


def test_facts_that_do_not_add_up_are_not_published(spark, monkeypatch):
    src, root = hand_fixture(spark), new_work_dir(spark, "test-resolved-wrong")
    full = quarantine.ResolvedModel.fact_pagos
    monkeypatch.setattr(quarantine.ResolvedModel, "fact_pagos", lambda self: full(self).where("id_transaccion != 'P2'"))
    with pytest.raises(CheckFailed):
        quarantine.load_resolved_mart(src, root)
    from vivero.sources.storage import TableSet
    assert TableSet(spark, root).version() is None


def test_staging_again_replaces_the_tables_and_deletes_nothing(spark, small_dir, tmp_path):
    from vivero.sources.staging import stage_extracts
    from vivero.sources.storage import TableSet
    root = str(tmp_path / "staging")
    _, first = stage_extracts(spark, small_dir, root, ["categoria"])
    before = TableSet(spark, root).manifest()[0]
    stage_extracts(spark, small_dir, root, ["categoria"])
    assert TableSet(spark, root).manifest()[0]["categoria"] != before["categoria"]
    assert TableSet(spark, root).read("categoria").count() == first.categoria.count() == 12
