"""Order-level aggregations of line items: GMV, fee revenue and main category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from lanewise.functions.definitions import FEE, MONEY, line_fee, line_gmv, money_or_zero
from lanewise.functions.relational import lookup


def order_gmv(items: DataFrame) -> DataFrame:
    """Compute exact GMV, fee revenue and line count for each order that has line items."""
    return items.groupBy("order_id").agg(
        F.sum(line_gmv()).cast(MONEY).alias("gmv"),
        F.sum(line_fee()).cast(FEE).alias("platform_revenue"),
        count("*").alias("line_items"),
    )


def with_gmv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``gmv`` to each order; it is null for orders with no priced line items."""
    return orders.join(order_gmv(items).select("order_id", "gmv"), "order_id", "left")


def with_category(
    items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the product ``category`` to each line item. An inner join drops unknown products."""
    return lookup(items, products.select("product_id", "category"), "product_id", how)


def category_subtotals(items: DataFrame) -> DataFrame:
    """Sum ``gmv`` by order and category over :func:`with_category` output; unpriced items add 0."""
    return items.groupBy("order_id", "category").agg(
        money_or_zero(F.sum(line_gmv())).alias("gmv")
    )


def summarise_baskets(subtotals: DataFrame) -> DataFrame:
    """Aggregate :func:`category_subtotals` into each order's total ``gmv`` and main ``category``.

    The main category is the non-null one with the highest subtotal. Ties are broken alphabetically.
    """
    sort_key = struct((-col("gmv")).alias("negated_gmv"), "category")
    top_category = F.min(when(col("category").isNotNull(), sort_key))
    return subtotals.groupBy("order_id").agg(
        F.sum("gmv").cast(MONEY).alias("gmv"),
        top_category["category"].alias("category"),
    )


def order_main_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the main category of each order that has a line item with a known category."""
    categorised_items = with_category(
        items, products.filter(col("category").isNotNull()), "inner"
    )
    return summarise_baskets(category_subtotals(categorised_items)).select(
        "order_id", "category"
    )
