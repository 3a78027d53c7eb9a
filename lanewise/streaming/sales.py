"""Incrementally update monthly GMV and fee revenue from the stream of order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lanewise.functions.dates import month_label
from lanewise.functions.definitions import FEE, MONEY, line_fee, line_gmv
from lanewise.functions.relational import build_key_filter, lookup
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import (
    Batch,
    merge_increments,
    cached,
    read_stream,
    run_stream,
)

MONTHLY_GMV = "monthly_gmv"
UNMATCHED_LINES = "unmatched_order_items"

_GROUP_COLUMNS = ("month", "city", "category")


def _prune_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Prefilter a static table by the join keys in ``facts``, so a small batch avoids shuffling it."""
    return build_key_filter(facts, join_key, exact=False)(
        dimension.select(join_key, *columns)
    )


def _enrich_order_lines(
    lines: DataFrame, orders: DataFrame, tables: Marketplace
) -> DataFrame:
    """Add month, city and category to the lines. ``missing`` names the first failed lookup."""
    customers = _prune_dimension(orders, tables.customers, "customer_id", "city")
    products = _prune_dimension(lines, tables.products, "product_id", "category")
    missing_reference = (
        when(col("month").isNull(), "order")
        .when(col("has_customer").isNull(), "customer")
        .when(col("has_product").isNull(), "product")
    )
    orders_with_city = lookup(
        orders.withColumn("month", month_label("created_at")),
        customers.withColumn("has_customer", lit(True)),
        "customer_id",
        "left",
    )
    return (
        lookup(
            lines, products.withColumn("has_product", lit(True)), "product_id", "left"
        )
        .transform(lookup, orders_with_city, "order_id", "left")
        .select(*lines.columns, *_GROUP_COLUMNS, missing_reference.alias("missing"))
    )


def add_order_lines(tables: Marketplace, batch: Batch) -> None:
    """Add a batch to the totals, and store lines with no order, customer or product as unmatched."""
    totals_table = batch.warehouse.table(MONTHLY_GMV)
    orders = _prune_dimension(
        batch.rows, tables.orders, "order_id", "customer_id", "created_at"
    )
    with cached(orders), cached(
        _enrich_order_lines(batch.rows, orders, tables)
    ) as lines:
        unmatched = lines.filter(col("missing").isNotNull()).drop(*_GROUP_COLUMNS)
        increments = (
            lines.filter(col("missing").isNull())
            .groupBy(*_GROUP_COLUMNS)
            .agg(
                count("*").alias("line_items"),
                F.sum(line_gmv()).cast(MONEY).alias("gmv"),
                F.sum(line_fee()).cast(FEE).alias("platform_revenue"),
            )
        )
        batch.append(batch.warehouse.table(UNMATCHED_LINES), unmatched)
        batch.replace(
            totals_table, merge_increments(totals_table, increments, _GROUP_COLUMNS)
        )


def stream_monthly_gmv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream order lines into totals by month, customer city and category and return the result."""
    warehouse = Warehouse(spark, output_dir)
    handler = partial(add_order_lines, Marketplace.from_parquet(spark, data_dir))
    run_stream(
        MONTHLY_GMV,
        read_stream(spark, data_dir, "order_items"),
        handler,
        warehouse,
        every,
    )
    return warehouse.read(MONTHLY_GMV)
