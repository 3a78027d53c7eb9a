"""Delivery performance by seller and lane.

The grain is the *seller-order*: one seller's line items in an order, paired with one distinct
delivery of that order (its lane, status and time). Line items and deliveries are pre-aggregated per
order before the join, which avoids a many-to-many fan-out for orders with many of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from lanewise.functions.dates import day_number
from lanewise.functions.definitions import LANE, in_late_bucket, line_gmv
from lanewise.functions.relational import find_skewed_keys, salted_join
from lanewise.functions.rounding import ratio, round_to_integer
from lanewise.operators.shipments import filter_completed

MIN_SELLER_LANE_ORDERS = 25
THRESHOLDS = (1, 5, 10, 25, 50, 100)


def _order_lanes(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate distinct deliveries, shipment row counts and days late per order and lane."""
    is_late = in_late_bucket()
    promised_day_sum = col("late_deliveries") * day_number("promised_delivery_date")
    return (
        filter_completed(shipments)
        .groupBy("order_id", *LANE, "delivery_status", "delivered_at")
        .agg(count("*").alias("rows"))
        .groupBy("order_id", *LANE)
        .agg(
            count("*").alias("deliveries"),
            count_if(is_late).alias("late_deliveries"),
            F.sum("rows").alias("rows"),
            F.sum(when(is_late, col("rows"))).alias("late_rows"),
            F.sum(when(is_late, day_number("delivered_at"))).alias("late_day_numbers"),
        )
        .join(orders.select("order_id", "promised_delivery_date"), "order_id")
        .withColumn("delay_days", col("late_day_numbers") - promised_day_sum)
    )


def sellers_by_lane(items: DataFrame, order_lanes: DataFrame) -> DataFrame:
    """Join ``gmv`` per order and seller to ``order_lanes``, salting skewed join keys."""
    seller_gmv = items.groupBy("order_id", "seller_id").agg(
        F.sum(line_gmv()).alias("gmv")
    )
    skewed_keys = find_skewed_keys(seller_gmv, "order_id", "seller_id")
    return salted_join(seller_gmv, order_lanes, "order_id", "seller_id", skewed_keys)


def seller_lane_totals(
    items: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute unrounded totals per seller and lane. Duplicate shipment rows each add to GMV."""
    # A seller-order that is not late contributes 0 to late GMV, even if its price is null.
    zero_if_not_late = when(col("deliveries") > col("late_deliveries"), 0)
    measured_delays = when(col("delay_days").isNotNull(), col("late_deliveries"))
    return (
        sellers_by_lane(items, _order_lanes(orders, shipments))
        .groupBy("seller_id", *LANE)
        .agg(
            F.sum("deliveries").alias("delivered_orders"),
            F.sum("late_deliveries").alias("delayed_orders"),
            F.sum(col("gmv") * col("rows")).alias("gmv"),
            F.sum(coalesce(col("gmv") * col("late_rows"), zero_if_not_late)).alias(
                "late_gmv"
            ),
            F.sum("delay_days").alias("delay_days"),
            F.sum(measured_delays).alias("timed_delays"),
        )
    )


def seller_lane_performance(
    items: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    min_orders: int = MIN_SELLER_LANE_ORDERS,
) -> DataFrame:
    """Compute volume, GMV, late rate and mean delay per seller and lane meeting ``min_orders``.

    The mean delay covers late orders only, including those that arrived on the promised day.
    """
    return (
        seller_lane_totals(items, orders, shipments)
        .filter(col("delivered_orders") >= min_orders)
        .select(
            "seller_id",
            *LANE,
            "delivered_orders",
            round_to_integer("gmv").alias("total_gmv"),
            round_to_integer("late_gmv").alias("delayed_gmv"),
            ratio("delayed_orders", "delivered_orders", 4).alias("delayed_order_rate"),
            ratio("delay_days", "timed_delays", 2).alias("avg_delay_days"),
        )
        .orderBy(desc("delayed_order_rate"), desc("delayed_gmv"), "seller_id", *LANE)
    )


def seller_lane_threshold_sweep(
    items: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Summarise the groups :func:`seller_lane_performance` retains at each ``min_orders`` value."""

    def summarise_threshold(min_orders: int) -> Column:
        max_group_size = when(col("largest") >= min_orders, col("largest"))
        return struct(
            lit(min_orders).alias("min_orders"),
            zeroifnull(F.sum(f"lanes_{min_orders}")).alias("seller_lanes"),
            count(max_group_size).alias("sellers"),
            zeroifnull(F.sum(f"orders_{min_orders}")).alias("delivered_orders"),
            zeroifnull(F.max(max_group_size)).alias("largest_group"),
        )

    group_size = col("delivered_orders")
    eligible_sizes = {
        cutoff: when(group_size >= cutoff, group_size) for cutoff in thresholds
    }
    return (
        seller_lane_totals(items, orders, shipments)
        .groupBy("seller_id")
        .agg(
            F.max(group_size).alias("largest"),
            *[
                count(eligible_sizes[cutoff]).alias(f"lanes_{cutoff}")
                for cutoff in eligible_sizes
            ],
            *[
                F.sum(eligible_sizes[cutoff]).alias(f"orders_{cutoff}")
                for cutoff in eligible_sizes
            ],
        )
        .agg(
            array(*[summarise_threshold(cutoff) for cutoff in eligible_sizes]).alias(
                "sweep"
            )
        )
        .select(inline("sweep"))
    )
