"""Rows chosen by a set of numbers, and daily sales added up over micro-batches."""

from __future__ import annotations

import pytest

from tables import D, M, linea, pedido
from vivero.operators import skew
from vivero.sources.schemas import EXTRACT_SCHEMAS
from vivero.streaming.feeds import run_to_end
from vivero.streaming.orders import read_sales_by_day_category, start_sales_by_day_category


@pytest.mark.parametrize("words", [skew.BROADCAST_WORDS, 0])
def test_among(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "BROADCAST_WORDS", words)
    values = [None, -65, -64, -1, 0, 1, 63, 64, 127, 128, 5_000_000_000]
    rows = spark.createDataFrame([(v, str(v)) for v in values * 2], "n long, name string")
    numbers = spark.createDataFrame([(v,) for v in (None, -64, -1, 63, 63, 128, 5_000_000_000, 7)], "n long")
    held = [-64, -1, 63, 128, 5_000_000_000]
    found = skew.among(rows, numbers, "n")
    assert sorted(r.n for r in found.collect()) == sorted(held * 2)
    if words:
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    rest = [r.name for r in skew.among(rows, numbers, "n", found=False).collect()]
    assert sorted(rest) == sorted(str(v) for v in values * 2 if v not in held)


def test_a_day_gets_sales_from_several_batches(spark, tmp_path):
    orders = spark.createDataFrame([pedido(1, 1, "2020-01-01", "2020-01-01 10:00:00"), pedido(2, 1, "2020-01-01", "2020-01-01 11:00:00"),
                                    pedido(3, 1, "2020-01-02", "2020-01-02 10:00:00")], EXTRACT_SCHEMAS["pedido"])
    products = spark.createDataFrame([("A1", "Flores"), ("B1", None)], "codigo_producto string, categoria string")
    for lines in ([linea(1, 1, "a1", 2, "3.00"), linea(9, 1, "A1", 1, "1.00")],
                  [linea(2, 1, "A1", 1, "3.00"), linea(2, 2, "B1", 1, None), linea(3, 1, "A1", 4, "0.50")]):
        spark.createDataFrame(lines, EXTRACT_SCHEMAS["detalle_pedido"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        run_to_end(start_sales_by_day_category(spark, f"{tmp_path}/feed", orders, products, f"{tmp_path}/daily", f"{tmp_path}/state"))
    got = {(r.fecha_pedido, r.categoria): (r.lineas, r.unidades, r.ventas) for r in read_sales_by_day_category(spark, f"{tmp_path}/daily").collect()}
    assert got == {(D("2020-01-01"), "Flores"): (2, 3, M("9.00")), (D("2020-01-01"), None): (1, 1, None),
                   (D("2020-01-02"), "Flores"): (1, 4, M("2.00")), (None, "Flores"): (1, 1, M("1.00"))}
