"""Impact of a delayed first delivery on customer repeat rate.

A customer's *first order* is their earliest delivered order with a shipment whose status is on
time or a late bucket. Any strictly later order counts as a *repeat*, even if it was cancelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    min_by,
    product,
    sqrt,
    struct,
    when,
)

from lanewise.functions.dates import SECONDS_PER_DAY, add_days, seconds_between
from lanewise.functions.definitions import (
    DELAYED,
    LATE_BUCKETS,
    ON_TIME,
    REPEAT_WINDOW_DAYS,
    is_delivered,
    is_not_on_time,
    fill_unknown,
)
from lanewise.functions.relational import lookup
from lanewise.functions.rounding import ratio, share
from lanewise.operators.baskets import order_main_category

DELAY_STATUS_COLUMN = "first_order_delay_status"
DELAY_SEVERITIES = [ON_TIME, *LATE_BUCKETS]
HORIZON_DAYS = (30, 60, 90, 180, 365)


def first_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the id, timestamp, delivery status and delay status of each customer's first order.

    Ties are broken by lowest order id, then lowest shipment id.
    """
    classified = shipments.filter(col("delivery_status").isin(DELAY_SEVERITIES))
    return first_orders_from_severity(
        orders.join(
            classified.groupBy("order_id").agg(first_shipment_severity()), "order_id"
        )
    )


def first_shipment_severity() -> Column:
    """Return the ``grade`` aggregate: the severity of an order's first classified shipment.

    Severity is the 1-based position of the delivery status in :data:`DELAY_SEVERITIES`.
    """
    # A fixed-width integer lets Spark use hash aggregation instead of sort aggregation.
    severity = array_position(lit(DELAY_SEVERITIES), col("delivery_status")).cast("int")
    return min_by(severity, when(severity > 0, col("shipment_id"))).alias("grade")


def first_orders_from_severity(orders: DataFrame) -> DataFrame:
    """Compute :func:`first_orders` from orders with precomputed :func:`first_shipment_severity`."""
    return (
        orders.filter(is_delivered() & (col("grade") > 0))
        .groupBy("customer_id")
        .agg(F.min(struct("created_at", "order_id", "grade")).alias("first"))
        .select(
            "customer_id",
            col("first.order_id").alias("first_order_id"),
            col("first.created_at").alias("first_at"),
            element_at(lit(DELAY_SEVERITIES), col("first.grade")).alias(
                "delivery_status"
            ),
        )
        .withColumn(
            DELAY_STATUS_COLUMN, when(is_not_on_time(), DELAYED).otherwise(ON_TIME)
        )
    )


def with_order_history_aggregates(
    orders: DataFrame, first_orders_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over each customer's orders to the output of :func:`first_orders`."""
    return (
        lookup(orders, first_orders_df, "customer_id")
        .groupBy(*first_orders_df.columns)
        .agg(*aggregates)
    )


def is_after_first() -> Column:
    """Return whether the order was placed strictly after the customer's first order."""
    return col("created_at") > col("first_at")


def first_and_next_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return :func:`first_orders` with ``next_at``, the customer's next order time, if any."""
    return with_order_history_aggregates(
        orders, first_orders(orders, shipments), next_order_time()
    )


def next_order_time() -> Column:
    """Return the ``next_at`` aggregate for :func:`with_order_history_aggregates`."""
    return F.min(when(is_after_first(), col("created_at"))).alias("next_at")


def repeats_within(days: Column | int) -> Column:
    """Return whether the next order is within ``days`` 24-hour days of the first; null if none."""
    return col("next_at") <= add_days("first_at", days)


def _repeat_counts(days: Column | int) -> list[Column]:
    return [
        count("*").alias("customers"),
        count_if(repeats_within(days)).alias("repeated_customers"),
    ]


def _repeat_rate_by(
    key: str, orders: DataFrame, shipments: DataFrame, days: int
) -> DataFrame:
    return (
        first_and_next_orders(orders, shipments)
        .groupBy(key)
        .agg(*_repeat_counts(days))
        .withColumn(f"repeat_rate_{days}d", ratio("repeated_customers", "customers", 4))
    )


def _observation_end(orders: DataFrame) -> Column:
    return orders.agg(F.max("created_at")).scalar()


def first_order_delay_repeat(
    orders: DataFrame, shipments: DataFrame, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Compute repeat rates for on-time and delayed first orders, including recent customers."""
    return _repeat_rate_by(DELAY_STATUS_COLUMN, orders, shipments, days).orderBy(
        DELAY_STATUS_COLUMN
    )


def repeat_by_delay_severity(
    orders: DataFrame, shipments: DataFrame, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Compute the repeat rate by the first order's delivery status."""
    return _repeat_rate_by("delivery_status", orders, shipments, days)


def repeat_by_horizon(
    orders: DataFrame, shipments: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute repeat rates by horizon and delay status.

    Only customers observed for the full horizon are included.
    """
    horizon = col("horizon_days")
    return (
        first_and_next_orders(orders, shipments)
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(add_days("first_at", horizon) <= _observation_end(orders))
        .groupBy("horizon_days", DELAY_STATUS_COLUMN)
        .agg(*_repeat_counts(horizon))
        .withColumn("repeat_rate", share("repeated_customers", "customers"))
    )


def repeat_gap(customers: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Compute on-time and delayed repeat rates, their gap and its standard error per group.

    ``customers`` must have the columns of :func:`first_and_next_orders`.
    """
    cohorts = {
        "ontime": col(DELAY_STATUS_COLUMN) == ON_TIME,
        "delayed": col(DELAY_STATUS_COLUMN) == DELAYED,
    }
    sizes = {name: count_if(in_cohort) for name, in_cohort in cohorts.items()}
    rates = {
        name: share(count_if(in_cohort & repeats_within(days)), sizes[name])
        for name, in_cohort in cohorts.items()
    }
    variance = sum(
        share(rates[name] * (1 - rates[name]), sizes[name]) for name in cohorts
    )
    return customers.groupBy(*keys).agg(
        *[size.alias(f"{name}_customers") for name, size in sizes.items()],
        *[rate.alias(f"{name}_rate") for name, rate in rates.items()],
        (rates["ontime"] - rates["delayed"]).alias("gap"),
        sqrt(variance).alias("std_error"),
    )


def repeat_gap_by_city_segment(
    orders: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    days: int = REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Compute the repeat rate gap (on-time minus delayed) by customer city and segment."""
    enriched = first_and_next_orders(orders, shipments).join(customers, "customer_id")
    return repeat_gap(enriched, ["city", "segment"], days)


def repeat_gap_by_first_category(
    orders: DataFrame,
    shipments: DataFrame,
    items: DataFrame,
    products: DataFrame,
    days: int = REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Compute the repeat rate gap (on-time minus delayed) by the first order's main category."""
    categories = order_main_category(items, products).withColumnRenamed(
        "order_id", "first_order_id"
    )
    customers = first_and_next_orders(orders, shipments).join(
        categories, "first_order_id", "left"
    )
    return repeat_gap(
        customers.withColumn("category", fill_unknown("category")), ["category"], days
    )


def time_to_repeat_curve(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier cumulative repeat probability by days since the first order.

    Customers with no repeat order are right-censored at the latest order time in the data.
    """
    end_time = coalesce("next_at", _observation_end(orders))
    wait_days = ceil(seconds_between(col("first_at"), end_time) / SECONDS_PER_DAY)
    cohort_window = Window.partitionBy(DELAY_STATUS_COLUMN)
    survival = product(1 - share("repeated", "at_risk")).over(
        cohort_window.orderBy("wait_days")
    )
    return (
        first_and_next_orders(orders, shipments)
        .withColumn("wait_days", wait_days.cast("int"))
        .groupBy(DELAY_STATUS_COLUMN, "wait_days")
        .agg(count("*").alias("customers"), count("next_at").alias("repeated"))
        .withColumn(
            "at_risk", F.sum("customers").over(cohort_window.orderBy(desc("wait_days")))
        )
        .filter(col("repeated") > 0)
        .withColumn("repeat_probability", 1 - survival)
        .select(
            DELAY_STATUS_COLUMN,
            "wait_days",
            "at_risk",
            "repeated",
            "repeat_probability",
        )
    )
