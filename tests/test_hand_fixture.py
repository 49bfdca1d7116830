"""The mart built over a small hand-made fixture with known answers."""

from __future__ import annotations

from collections import Counter

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import D, hand_fixture
from vivero.plans import cleaning, history, payments, sales
from vivero.plans.facts import SalesModel


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(hand_fixture(spark))


def test_cleaning_trims_composes_and_corrects(model):
    rows = {r.codigo_cliente: r for r in cleaning.clean_customers(model.src.cliente).collect()}
    assert rows[1].nombre_cliente == "Vivero Sol"
    assert rows[2].ciudad is None
    assert rows[3].nombre_cliente == "Jardín Río"
    assert [rows[i].limite_credito for i in (1, 2, 3)] == [Decimal("3000.00"), None, Decimal("0.00")]
    twice = cleaning.clean_customers(cleaning.clean_customers(model.src.cliente))
    once = cleaning.clean_customers(model.src.cliente)
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))


def test_products_match_categories_ignoring_case(model):
    rows = {r.codigo_producto: r for r in model.dim_producto().collect()}
    assert set(rows) == {"FR-1", "HE-1"}
    assert rows["FR-1"].categoria == "Frutales" and rows["FR-1"].categoria_sk is not None
    assert rows["HE-1"].proveedor is None


def test_fact_ventas_keeps_every_line(model):
    f = model.fact_ventas()
    agg = f.agg(F.count(F.lit(1)), F.sum("cantidad"), F.sum("total_linea")).first()
    assert tuple(agg) == (5, 12, Decimal("92.00"))
    first = f.where("codigo_pedido = 100 AND numero_linea = 1").first()
    assert first.total_linea == Decimal("28.50")
    assert f.where("producto_sk IS NULL").count() == 1
    # Order 101's latest version belongs to customer 1 and is dated 2009-01-15.
    assert {(r.codigo_cliente, r.fecha_pedido) for r in f.where("codigo_pedido = 101").collect()} == \
        {(1, D("2009-01-15"))}


def test_fact_pagos_counts_redelivered_payment_once(model):
    p = model.fact_pagos()
    assert p.count() == 3
    assert p.agg(F.sum("total")).first()[0] == Decimal("48.00")
    assert model.fact_pagos_daily().count() == 2


def test_sales_against_payments(model):
    rows = {r.codigo_cliente: (r.ventas, r.pagos, r.diferencia)
            for r in payments.sales_vs_payments(model).collect()}
    assert rows[1] == (Decimal("83.00"), Decimal("43.00"), Decimal("40.00"))
    assert rows[2] == (Decimal("9.00"), Decimal("0.00"), Decimal("9.00"))
    assert rows[3] == (Decimal("0.00"), Decimal("5.00"), Decimal("-5.00"))


def test_rollup_totals_equal_fact_totals(model):
    r = sales.sales_by_time_rollup(model)
    grand = r.where("nivel = 4").first()
    assert (grand.lineas, grand.unidades, grand.ventas) == (5, 12, Decimal("92.00"))
    years = r.where("nivel = 3").agg(F.sum("lineas"), F.sum("ventas")).first()
    assert tuple(years) == (5, Decimal("92.00"))


def test_history_and_version_lookup(model):
    hist = history.apply_customer_changes(model.src)
    assert hist.count() == 4
    assert hist.where("vigente").count() == 3
    one = {r.fecha_ini: r for r in hist.where("codigo_cliente = 1").collect()}
    assert one[D("1900-01-01")].fecha_fin == D("2009-01-15")
    assert one[D("2009-01-15")].ciudad == "Sevilla"
    keys = [r.cliente_sk for r in hist.collect()]
    assert len(set(keys)) == len(keys)
    lines = history.customer_version_as_of(model, hist)
    by_order = {r.codigo_pedido: r.ciudad for r in lines.collect()}
    assert by_order[100] == "Madrid"
    assert by_order[101] == "Sevilla"   # on the boundary the new version applies


def test_reapplying_the_feed_changes_nothing(model, spark):
    once = history.apply_customer_changes(model.src)
    from vivero.sources.extracts import Tables
    doubled = Tables(spark, {**model.src._tables,
                             "cliente_cambio": model.src.cliente_cambio.union(model.src.cliente_cambio)})
    again = history.apply_customer_changes(doubled)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, again.collect()))


def test_snapshot_closes_changed_versions_and_adds_customers(model, spark):
    from vivero.operators.history import apply_snapshot
    from vivero.plans.dimensions import HISTORY_START
    # Histories are stored tables in use; checkpoints cut the lineage the same way.
    dim = model.dim_cliente().checkpoint()
    snap_rows = [(1, "Vivero Sol", "Sevilla", "Spain", Decimal("3000.00")),
                 (2, "Flores Ana", None, "Spain", None),
                 (4, "Huerto Nuevo", "Bilbao", "Spain", Decimal("500.00"))]
    snapshot = spark.createDataFrame(
        snap_rows, "codigo_cliente long, nombre_cliente string, ciudad string, pais string, "
                   "limite_credito decimal(15,2)")
    tracked = ["nombre_cliente", "ciudad", "pais", "limite_credito"]
    after = apply_snapshot(dim, snapshot, "codigo_cliente", tracked, D("2009-01-15"), HISTORY_START).checkpoint()
    rows = after.collect()
    assert len(rows) == 5 and sum(r.vigente for r in rows) == 4
    keys = {(r.codigo_cliente, r.fecha_ini): r.cliente_sk for r in rows}
    assert keys[(1, D("1900-01-01"))] == 1 and keys[(2, D("1900-01-01"))] == 2
    assert {keys[(1, D("2009-01-15"))], keys[(4, D("1900-01-01"))]} == {4, 5}
    again = apply_snapshot(after, snapshot, "codigo_cliente", tracked, D("2009-01-15"), HISTORY_START)
    assert Counter(map(tuple, again.select(*after.columns).collect())) == Counter(map(tuple, rows))
    lines = history.customer_version_as_of(model, after)
    by_order = {r.codigo_pedido: r.cliente_sk for r in lines.collect()}
    assert by_order[100] == 1 and by_order[101] == keys[(1, D("2009-01-15"))]
