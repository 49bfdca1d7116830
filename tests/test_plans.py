"""Physical plan shape: no row-at-a-time Python, pruned scans, bounded windows."""

from __future__ import annotations

import re

import pytest

from vivero.jobs import analysis, loads, mart, mining


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [analysis.sales_by_time_rollup, analysis.sales_by_category_quarter, analysis.sales_by_product,
        analysis.sales_by_geography_rollup, analysis.customer_credit_exposure, analysis.receivables_aging,
        analysis.customer_running_balance, analysis.top_products_per_category, analysis.payment_method_mix,
        loads.repeated_order_lines, loads.unknown_references, mining.approx_line_amount_quantiles,
        mart.join_lines_to_orders, mart.resolve_product_keys]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, small_dir, job):
    assert "BatchEvalPython" not in _plan(job(spark, small_dir))


def test_order_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(analysis.sales_by_category_quarter(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"struct<(codigo_pedido[^>]*)>", plan)
    pedido = [s for s in schemas if "actualizado" in s]
    assert pedido and all("comentarios" not in s and "estado" not in s for s in pedido)


def test_top_k_limits_each_group_before_the_shuffle(spark, small_dir):
    df = analysis.top_products_per_category(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "WindowGroupLimit" in text
