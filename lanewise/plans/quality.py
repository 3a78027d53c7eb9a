"""Data-quality checks over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import quality
from lanewise.sources.marketplace import Marketplace


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share of orders for each status."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.order_status_mix(tables.orders)


def gmv_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total GMV and platform fees in billions, formatted as strings."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.gmv_fee_totals(tables.items)


def shipments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of shipment rows per order to show join fan-out."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.shipments_per_order(tables.shipments)


def unshipped_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders without a shipment by order status."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.unshipped_by_status(tables.orders, tables.shipments)


def delivery_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed delivery status and how often its delivery timestamp is null."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.delivery_status_profile(tables.shipments)


def delay_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the status-based and date-based delay rates."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.delay_definition_gap(tables.orders, tables.shipments)


def promise_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by promised lead time and fast-delivery flag."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.promise_tiers(tables.orders)


def delivery_vs_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries before, on and after the promised date to reconcile the two delay rates."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.delivery_vs_promise(tables.orders, tables.shipments)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphan rows that inner joins would drop, for each table relationship."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.orphan_audit(tables.base_tables())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and label variants for every column."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.column_profile(tables.base_tables())


def assumption_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that violate an assumption of the delay and GMV analyses."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.assumption_violations(tables.orders, tables.shipments)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt cities, categories, carriers and statuses to their canonical spelling."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.label_variants(tables.base_tables())
