"""Jobs for approximate summaries, basket affinity, segments and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivero.jobs.mart import model
from vivero.plans import mining


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog, well within 5 %)."""
    return mining.approx_distinct_customers_by_month(model(spark, source_dir))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category, each within 1 % of the exact value."""
    return mining.approx_line_amount_quantiles(model(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines, with their line counts and share."""
    return mining.approx_top_products(model(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str, minimo: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``minimo`` orders, with support, confidence and lift."""
    return mining.product_pair_affinity(model(spark, source_dir), minimo)


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Customers grouped by k-means on recency, frequency and value; segment 1 is the most valuable."""
    return mining.customer_segments(model(spark, source_dir), k)


def monthly_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Forecast of the next ``horizon`` months of sales per category from the monthly history."""
    return mining.monthly_sales_forecast(model(spark, source_dir), horizon)
