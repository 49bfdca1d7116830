"""Analysis jobs over sales and payments, each taking ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vivero.jobs.mart import model
from vivero.plans import closing, credit, customers, payments, purchasing, sales


def sales_by_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales (lines, units, amount) by year, quarter, month and day of the order date, with a subtotal at every level and a grand total; ``nivel`` 0 is a day, 4 the grand total."""
    return sales.sales_by_time_rollup(model(spark, source_dir))


def sales_by_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and sales per year, calendar quarter and product category; unknown products, categories and dates form their own groups."""
    return sales.sales_by_category_quarter(model(spark, source_dir))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product code: name, category, lines, units, sales and distinct orders."""
    return sales.sales_by_product(model(spark, source_dir))


def sales_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier (case-insensitive): distinct products sold, lines, units and sales."""
    return sales.sales_by_supplier(model(spark, source_dir))


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: cleaned name, orders, lines, units and sales; lines without a customer form one group."""
    return sales.sales_by_customer(model(spark, source_dir))


def sales_by_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer's current country and city (upper-cased), with a subtotal per country and a grand total."""
    return sales.sales_by_geography_rollup(model(spark, source_dir))


def category_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of a country's sales per year."""
    return sales.category_mix_by_country(model(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category in each year, by sales amount."""
    return sales.top_products_per_category(model(spark, source_dir))


def top_customers_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty known customers with the highest sales and their share of all sales."""
    return sales.top_customers_by_sales(model(spark, source_dir))


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with the change against the previous month and the same month a year earlier."""
    return sales.monthly_sales_growth(model(spark, source_dir))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, orders without lines and their sales per year and current status."""
    return sales.order_status_summary(model(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of lines, with their average amount."""
    return sales.basket_size_distribution(model(spark, source_dir))


def discount_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: lines sold below list price, the amount given away and the average discount rate."""
    return sales.discount_report(model(spark, source_dir))


def product_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per year and category: sales against quantity times the supplier cost."""
    return sales.product_margin_by_category(model(spark, source_dir))


def payments_by_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments (count and total) by year, quarter and month, with subtotals and a grand total."""
    return payments.payments_by_time_rollup(model(spark, source_dir))


def payments_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paying customer: payments, total, refunds and first and last payment dates."""
    return payments.payments_by_customer(model(spark, source_dir))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of payments by normalised payment method within each year."""
    return payments.payment_method_mix(model(spark, source_dir))


def sales_vs_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: total sales, total payments and the amount still owed."""
    return payments.sales_vs_payments(model(spark, source_dir))


def payment_matching(spark: SparkSession, source_dir: str, dias: int = 90) -> DataFrame:
    """Per order: the payments that belong to it and the days until the first and last of them."""
    return closing.payment_matching(model(spark, source_dir), dias)


def month_end_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales and payments as known when it ended, against what is known now."""
    return closing.month_end_restatement(model(spark, source_dir))


def customer_credit_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: amount owed on non-rejected orders less payments, against the credit limit, flagging customers over it."""
    return customers.customer_credit_exposure(model(spark, source_dir))


def receivables_aging(spark: SparkSession, source_dir: str,
                      corte: dt.date | None = None) -> DataFrame:
    """Open amount per order after each customer's payments settle the oldest orders first, with days outstanding and aging bucket on a cut-off date."""
    return customers.receivables_aging(model(spark, source_dir), corte)


def customer_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-by-day sales, payments and cumulative amount owed per customer."""
    return customers.customer_running_balance(model(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 scores by rank."""
    return customers.customer_rfm_scores(model(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered again in each later month."""
    return customers.customer_cohort_retention(model(spark, source_dir))


def order_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: delivered orders, on time, late, impossible dates and average delay."""
    return customers.order_delivery_performance(model(spark, source_dir))


def dormant_customers(spark: SparkSession, source_dir: str, corte: dt.date | None = None,
                      dias: int = 365) -> DataFrame:
    """Customers who ordered before but not in the ``dias`` days up to a cut-off date."""
    return customers.dormant_customers(model(spark, source_dir), corte, dias)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in the master data who never placed an order."""
    return customers.customers_without_orders(model(spark, source_dir))


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products that appear on no order line, with their stock."""
    return customers.products_never_sold(model(spark, source_dir))


def orders_over_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that left a customer owing more than the credit limit valid on the order date."""
    return credit.orders_over_credit_limit(model(spark, source_dir))


def reorder_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stock won't last for the coming weeks at their recent rate of sale, and how many to order."""
    return purchasing.reorder_proposal(model(spark, source_dir))


def price_sensitivity_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly the quantity ordered of each product reacts to its price."""
    return purchasing.price_sensitivity_by_product(model(spark, source_dir))
