"""Repeat-purchase reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.definitions import REPEAT_WINDOW_DAYS
from lanewise.operators import first_orders, retention
from lanewise.sources.marketplace import Marketplace


def monthly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative repeat rate among each month's active customers."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.monthly_repeat_rate(tables.orders)


def city_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, orders, customers and cumulative repeat rate by month and customer city."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.city_month_scorecard(tables.orders, tables.customers, tables.items)


def repeat_customer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with at least two delivered orders across their full history."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.repeat_customer_flag(tables.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-order cohort."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.cohort_retention(tables.orders)


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customers and GMV into new, retained, reactivated and lapsed."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.customer_growth_accounting(tables.orders, tables.items)


def next_order_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's next order after each completed delivery."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return retention.next_order_after_delivery(tables.orders, tables.shipments)


def first_order_delay_repeat(
    spark: SparkSession, data_dir: str, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Compare repeat rates within ``days`` after on-time and late first orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.first_order_delay_repeat(
        tables.orders, tables.shipments, days=days
    )


def repeat_by_delay_severity(
    spark: SparkSession, data_dir: str, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Return the repeat rate within ``days`` by first-order delay severity."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.repeat_by_delay_severity(
        tables.orders, tables.shipments, days=days
    )


def repeat_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-order delay effect over horizons from a month to a year."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.repeat_by_horizon(tables.orders, tables.shipments)


def repeat_gap_by_city_segment(
    spark: SparkSession, data_dir: str, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Return the first-order delay effect and its standard error by city and segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.repeat_gap_by_city_segment(
        tables.orders, tables.shipments, tables.customers, days=days
    )


def time_to_repeat_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-to-repeat-purchase curve for on-time and late first orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.time_to_repeat_curve(tables.orders, tables.shipments)


def repeat_gap_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-order delay effect and its standard error by first-order category."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return first_orders.repeat_gap_by_first_category(
        tables.orders, tables.shipments, tables.items, tables.products
    )
