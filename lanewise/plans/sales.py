"""GMV and demand reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import baskets, sales
from lanewise.sources.catalog import register_order_gmv, register_views
from lanewise.sources.marketplace import Marketplace

# GMV includes cancelled and returned orders. This query breaks it down by order status.
VALUE_BY_STATUS_SQL = """
SELECT status, count(*) AS orders, count(line_items) AS orders_with_lines,
       CAST(sum(gmv) AS DECIMAL(33, 2)) AS gmv, sum(platform_revenue) AS platform_revenue
FROM market_orders LEFT JOIN v_order_gmv USING (order_id)
GROUP BY status
"""


def monthly_gmv_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV by order month, customer city and product category."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.monthly_gmv_city_category(
        tables.items, tables.orders, tables.customers, tables.products
    )


def category_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category's GMV and its share of total GMV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.category_gmv_share(tables.items, tables.products)


def monthly_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and distinct active customers per month."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.monthly_orders_customers(tables.orders)


def order_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``v_order_gmv`` view: GMV, fee revenue and line count per order."""
    return register_order_gmv(Marketplace.from_parquet(spark, data_dir).items)


def sql_view(
    spark: SparkSession, data_dir: str, query: str = VALUE_BY_STATUS_SQL
) -> DataFrame:
    """Run a Spark SQL query against the six base tables and ``v_order_gmv``."""
    register_views(Marketplace.from_parquet(spark, data_dir))
    return spark.sql(query)


def order_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's main product category."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return baskets.order_main_category(tables.items, tables.products)


def take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform fee revenue as a share of GMV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.take_rate(tables.items)


def monthly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run rate and range of monthly orders, active customers and GMV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.monthly_run_rate(tables.orders, tables.items)


def category_gmv_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year GMV growth by category."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.category_gmv_growth(tables.items, tables.orders, tables.products)


def seller_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by GMV and compute their cumulative share."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.seller_gmv_concentration(tables.items, tables.sellers)


def category_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category GMV under line-level and order-level attribution."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sales.category_attribution_gap(tables.items, tables.products)
