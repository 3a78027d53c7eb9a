"""Delivery lead times and open shipment backlog, computed over deduplicated shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)

from lanewise.functions.dates import SECONDS_PER_HOUR, seconds_between
from lanewise.functions.definitions import LANE, promise_days
from lanewise.operators.shipments import (
    deliveries,
    delivery_counts,
    deduplicate_shipments,
    with_order,
)


def promise_tier_delay(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute late counts (by status and date) and days taken per carrier and promised lead time.

    The median and 90th percentile are exact. They are computed from a histogram of whole days, so
    no task has to hold all of a tier's shipments in memory.
    """
    promised_orders = orders.filter(col("promised_delivery_date").isNotNull())
    histogram = (
        with_order(deliveries(shipments, "order_id", "delivered_at"), promised_orders)
        .groupBy(
            "carrier",
            promise_days().alias("promise_days"),
            datediff("delivered_at", "created_at").alias("days_taken"),
        )
        .agg(*delivery_counts())
    )

    def percentile(pct: int) -> Column:
        reaches_percentile = col("at_most") * 100 >= col("tier_size") * pct
        return F.min(when(reaches_percentile, col("days_taken")))

    tier_window = Window.partitionBy("carrier", "promise_days")
    late_count = when(col("days_taken") > col("promise_days"), col("delivered_orders"))
    return (
        histogram.withColumn(
            "at_most", F.sum("delivered_orders").over(tier_window.orderBy("days_taken"))
        )
        .withColumn("tier_size", F.sum("delivered_orders").over(tier_window))
        .groupBy("carrier", "promise_days")
        .agg(
            F.sum("delivered_orders").alias("delivered_orders"),
            F.sum("delayed_orders").alias("late_by_status"),
            F.sum(late_count.otherwise(0)).alias("late_by_date"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def approx_lane_delivery_percentiles(
    orders: DataFrame, shipments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery hours per lane.

    The relative rank error is at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    hours = seconds_between(col("created_at"), col("delivered_at")) / SECONDS_PER_HOUR
    quantiles = percentile_approx(hours, [pct / 100 for pct in percentiles], accuracy)
    return (
        with_order(deliveries(shipments, "order_id", "delivered_at"), orders)
        .groupBy(*LANE)
        .agg(count("*").alias("delivered_orders"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{pct}_hours": col("quantiles")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def daily_overdue_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count end-of-day open and overdue shipments per carrier, up to the last order date.

    Each shipment emits deltas only on the days it enters and leaves each count. Running sums per
    carrier then give the backlog, regardless of how long a shipment stays open.
    """
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    last_day = orders.agg(to_date(F.max("created_at"))).scalar()
    backlog = _backlog_changes(orders, shipments).select(
        "carrier",
        "day",
        least(date_sub(lead("day").over(carrier_window), 1), last_day).alias("through"),
        F.sum("open").over(carrier_window).alias("open_shipments"),
        F.sum("overdue").over(carrier_window).alias("overdue_shipments"),
    )
    date_range = when(col("day") <= col("through"), sequence("day", "through"))
    return backlog.filter(col("open_shipments") > 0).select(
        "carrier",
        explode(date_range).alias("backlog_date"),
        "open_shipments",
        "overdue_shipments",
    )


def _backlog_changes(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the net change in the ``open`` and ``overdue`` counts per carrier and day."""
    order_date = to_date("created_at")
    delivery_date = to_date("delivered_at")
    promised_date = col("promised_delivery_date")
    due_date = when(promised_date.isNotNull(), greatest(order_date, promised_date))

    def build_deltas(start: Column, is_open: int, is_overdue: int) -> list[Column]:
        is_valid_interval = start.isNotNull() & (
            delivery_date.isNull() | (delivery_date > start)
        )
        return [
            struct(
                when(is_valid_interval, day).alias("day"),
                lit(sign * is_open).alias("open"),
                lit(sign * is_overdue).alias("overdue"),
            )
            for day, sign in ((start, 1), (delivery_date, -1))
        ]

    return (
        with_order(
            deduplicate_shipments(shipments, "order_id", "carrier", "delivered_at"),
            orders,
        )
        .select(
            "carrier",
            inline(
                array(*build_deltas(order_date, 1, 0), *build_deltas(due_date, 0, 1))
            ),
        )
        .filter(col("day").isNotNull())
        .groupBy("carrier", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
