"""GMV and demand by month, city, category and seller.

All orders are included, even cancelled ones, and line items are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit, zeroifnull

from lanewise.functions.dates import month_label, month_number, month_start
from lanewise.functions.definitions import (
    FEE,
    MONEY,
    line_fee,
    line_gmv,
    money_or_zero,
    fill_unknown,
)
from lanewise.functions.relational import over_all_rows, lookup, union_all
from lanewise.functions.rounding import percent, ratio, share, round_to_integer
from lanewise.operators.baskets import (
    summarise_baskets,
    category_subtotals,
    with_category,
    with_gmv,
)
from lanewise.operators.running import with_running_sum


def attributed_lines(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add month, city and category to line items with a matching order, customer and product."""
    order_months = orders.select(
        "order_id", "customer_id", month_start("created_at").alias("month")
    )
    orders_with_city = lookup(
        order_months, customers.select("customer_id", "city"), "customer_id"
    )
    return lookup(with_category(items, products, "inner"), orders_with_city, "order_id")


def monthly_gmv_city_category(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute GMV per order month, customer city and line item category, rounded to an integer."""
    return (
        attributed_lines(items, orders, customers, products)
        .groupBy("month", "city", "category")
        .agg(round_to_integer(F.sum(line_gmv())).alias("gmv"))
        .withColumn("month", month_label("month"))
        .orderBy("month", "city", "category")
    )


def category_gmv_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's GMV and percentage of total GMV, in descending order.

    Line items with no matching product are excluded from the output but included in the total, so
    the percentages can sum to less than 100.
    """
    catalogue = products.select("product_id", "category", lit(True).alias("is_listed"))
    return (
        items.groupBy("product_id")
        .agg(F.sum(line_gmv()).alias("amount"))
        .join(catalogue, "product_id", "left")
        .groupBy("is_listed", "category")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("total", over_all_rows(F.sum("amount")))
        .filter("is_listed")
        .select(
            "category",
            round_to_integer("amount").alias("gmv"),
            percent("amount", "total").alias("pct_of_gmv"),
        )
        .orderBy(desc("gmv"), "category")
    )


def monthly_orders_customers(orders: DataFrame) -> DataFrame:
    """Count orders and exact distinct customers for each month that has orders."""
    return (
        orders.groupBy(month_start("created_at").alias("month"))
        .agg(
            count("*").alias("number_of_orders"),
            count_distinct("customer_id").alias("unique_active_customers"),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def take_rate(items: DataFrame) -> DataFrame:
    """Return one row with GMV, fee revenue and the fee as a percentage of GMV."""
    return items.agg(
        F.sum(line_gmv()).alias("gmv"), F.sum(line_fee()).alias("fee")
    ).select(
        col("gmv").cast(MONEY),
        F.round("fee", 2).cast(MONEY).alias("platform_fee"),
        percent("fee", "gmv").alias("take_rate_pct"),
    )


def monthly_run_rate(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the minimum, mean and maximum of monthly orders, active customers and GMV."""
    return run_rate_from_orders(with_gmv(orders, items))


def run_rate_from_orders(orders: DataFrame) -> DataFrame:
    """Compute :func:`monthly_run_rate` from orders that already have a ``gmv`` column."""
    metrics = {
        "orders": count("*"),
        "active_customers": count_distinct("customer_id"),
        "gmv": F.sum("gmv"),
    }
    return (
        orders.groupBy(month_start("created_at").alias("month"))
        .agg(*[money_or_zero(expr).alias(name) for name, expr in metrics.items()])
        .unpivot("month", list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            count("*").alias("months"),
            F.min("value").cast("double").alias("min_value"),
            ratio(F.sum("value"), count("*"), 2).alias("mean_value"),
            F.max("value").cast("double").alias("max_value"),
        )
    )


def category_gmv_growth(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's monthly GMV, share, and month-over-month and year-over-year ratios.

    A ratio is null if the category has no row exactly one, or twelve, calendar months earlier.
    """
    window = Window.partitionBy("category").orderBy(month_number("month"))

    def growth_ratio(months_back: int) -> Column:
        return share(
            "gmv", F.sum("gmv").over(window.rangeBetween(-months_back, -months_back))
        )

    order_months = orders.select("order_id", month_start("created_at").alias("month"))
    return (
        lookup(with_category(items, products), order_months, "order_id")
        .groupBy(fill_unknown("category").alias("category"), "month")
        .agg(money_or_zero(F.sum(line_gmv())).alias("gmv"))
        .withColumns(
            {
                "share": share("gmv", F.sum("gmv").over(Window.partitionBy("month"))),
                "vs_previous_month": growth_ratio(1),
                "vs_previous_year": growth_ratio(12),
            }
        )
        .withColumn("month", month_label("month"))
    )


def seller_gmv_concentration(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank all sellers by GMV and compute the cumulative share of total GMV at each rank."""
    totals = items.groupBy("seller_id").agg(
        count_distinct("order_id").alias("orders"),
        money_or_zero(F.sum(line_gmv())).alias("gmv"),
        zeroifnull(F.sum(line_fee())).cast(FEE).alias("platform_revenue"),
    )
    totals_with_name = totals.join(
        sellers.select("seller_id", "seller_name"), "seller_id", "left"
    )
    ranked = with_running_sum(
        totals_with_name,
        [desc("gmv"), asc("seller_id")],
        rank=lit(1),
        gmv_so_far=col("gmv"),
    )
    total_gmv = ranked.agg(F.sum("gmv")).scalar()
    return ranked.select(
        "seller_id",
        "seller_name",
        "orders",
        "gmv",
        "platform_revenue",
        "rank",
        share("gmv_so_far", total_gmv).alias("cumulative_share"),
    )


def category_attribution_gap(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compare category GMV under line-level and order-level attribution.

    Reports attribute each line item to its own category, while the dashboard attributes the whole
    order to one category. The differences sum to 0.
    """
    subtotals = category_subtotals(with_category(items, products))
    by_line = subtotals.select("category", col("gmv").alias("line_gmv"))
    by_order = summarise_baskets(subtotals).select(
        "category", col("gmv").alias("order_gmv")
    )
    return (
        union_all([by_line, by_order])
        .groupBy(fill_unknown("category").alias("category"))
        .agg(
            *[
                money_or_zero(F.sum(name)).alias(name)
                for name in ("line_gmv", "order_gmv")
            ]
        )
        .withColumn("difference", (col("order_gmv") - col("line_gmv")).cast(MONEY))
    )
