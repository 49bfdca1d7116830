"""Approximate summaries against exact values, customer segments and forecasts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from oracle import duck
from vivero.functions.sql_text import code_sql
from vivero.jobs import mining
from vivero.plans.facts import DIM_PRODUCTO_SQL
from vivero.plans.mining import forecaster


def test_distinct_customers_are_within_five_percent(spark, small_dir):
    exact = {r[:2]: r[2] for r in duck(small_dir).execute("""SELECT year(fecha_pedido), month(fecha_pedido),
      count(DISTINCT codigo_cliente) FROM pedido
      WHERE codigo_cliente IS NOT NULL AND fecha_pedido IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.anio, r.mes): r.clientes for r in mining.approx_distinct_customers_by_month(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_within_one_percent(spark, small_dir):
    exact = {r[0]: r[1:] for r in duck(small_dir).execute(f"""SELECT p.categoria, count(*), quantile_disc(v, 0.5),
      quantile_disc(v, 0.9), quantile_disc(v, 0.99)
      FROM (SELECT {code_sql('codigo_producto')} AS c, CAST(cantidad * precio_unidad AS DOUBLE) AS v FROM detalle_pedido) d
      LEFT JOIN ({DIM_PRODUCTO_SQL}) p ON p.codigo_producto = d.c WHERE v IS NOT NULL GROUP BY 1""").fetchall()}
    got = {r.categoria: r[1:] for r in mining.approx_line_amount_quantiles(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for category, (lines, *quantiles) in exact.items():
        assert got[category][0] == lines
        assert all(math.isclose(a, b, rel_tol=0.01) for a, b in zip(got[category][1:], quantiles))


def test_top_products_are_those_on_one_percent_of_lines(spark, small_dir):
    exact = dict(duck(small_dir).execute(f"""SELECT {code_sql('codigo_producto')}, count(*) FROM detalle_pedido
      WHERE codigo_producto IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    got = {r.codigo_producto: r.lineas for r in mining.approx_top_products(spark, small_dir).collect()}
    assert {c for c, n in exact.items() if n >= 0.011 * total} <= got.keys()
    assert all(exact[c] >= 0.009 * total and abs(n - exact[c]) <= 0.001 * total for c, n in got.items())


def test_segments_go_from_the_most_to_the_least_valuable(spark, small_dir):
    rows = mining.customer_segments(spark, small_dir).toPandas()
    assert rows["codigo_cliente"].is_unique and set(rows["segmento"]) == {1, 2, 3, 4}
    value = np.log1p(rows["monetario"].astype(float).clip(lower=0)).groupby(rows["segmento"]).mean()
    assert value.is_monotonic_decreasing


def _history(months, sales, end):
    return pd.DataFrame({"categoria": "Frutales", "_m": months, "ventas": sales, "_end": end})


def test_forecast_follows_trend_and_season():
    sales = lambda m: 1000 + 5 * (m - 24000) + 300 * (m % 12 == 3)
    months, future = np.arange(24000, 24120), np.arange(24120, 24132)
    got = forecaster(12)(_history(months, sales(months), 24119))
    assert list(got["anio"] * 12 + got["mes"] - 1) == list(future)
    assert np.allclose(got["ventas_prevista"], sales(future), rtol=0.05)


@pytest.mark.parametrize("n", [1, 2, 23, 24])
def test_forecast_of_a_short_history_stays_near_its_level(n):
    got = forecaster(12)(_history(np.arange(24000, 24000 + n), np.full(n, 50.0), 23999 + n))
    assert np.allclose(got["ventas_prevista"], 50.0)


def test_forecast_of_a_category_no_longer_sold_starts_after_all_sales():
    got = forecaster(12)(_history(np.arange(24000, 24012), np.full(12, 100.0), 24059))
    assert got["anio"].iloc[0] * 12 + got["mes"].iloc[0] - 1 == 24060
    assert got["ventas_prevista"].max() < 50


def test_forecast_covers_the_year_after_the_last_sale(spark, small_dir):
    last = duck(small_dir).execute("""SELECT max(year(fecha_pedido) * 12 + month(fecha_pedido) - 1)
      FROM pedido JOIN detalle_pedido USING (codigo_pedido)""").fetchone()[0]
    rows = mining.monthly_sales_forecast(spark, small_dir).toPandas()
    for _, months in (rows["anio"] * 12 + rows["mes"] - 1).groupby(rows["categoria"]):
        assert sorted(months) == list(range(last + 1, last + 13))
