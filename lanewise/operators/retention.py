"""Monthly customer retention and repeat purchase analyses.

The monthly analyses first aggregate orders to one row per customer and month. Each window
partition then has at most one row per calendar month, regardless of the customer's order count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from lanewise.functions.dates import month_label, month_number, month_start
from lanewise.functions.definitions import (
    REPEAT_MIN_DELIVERED,
    flag,
    is_completed,
    is_delivered,
    is_late,
    money_or_zero,
)
from lanewise.functions.relational import over_all_rows
from lanewise.functions.rounding import ratio, share, round_to_integer
from lanewise.operators.baskets import with_gmv
from lanewise.operators.running import with_running_min
from lanewise.operators.shipments import get_latest_per_order


def _customer_months(orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return orders.groupBy("customer_id", month_start("created_at").alias("month")).agg(
        count("*").alias("orders"),
        count_if(is_delivered()).alias("delivered"),
        *extra_aggregates,
    )


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _has_repeated(min_delivered: int) -> Column:
    return F.sum("delivered").over(_customer_history_window()) >= min_delivered


def repeat_customer_flag(
    orders: DataFrame, min_delivered: int = REPEAT_MIN_DELIVERED
) -> DataFrame:
    """Flag whether each customer in ``orders`` has at least ``min_delivered`` delivered orders."""
    is_repeat = count_if(is_delivered()) >= min_delivered
    return orders.groupBy("customer_id").agg(
        flag(is_repeat).alias("is_repeat_customer")
    )


def monthly_repeat_rate(
    orders: DataFrame, min_delivered: int = REPEAT_MIN_DELIVERED
) -> DataFrame:
    """Compute the share of each month's active customers who are repeat customers.

    A repeat customer has at least ``min_delivered`` delivered orders by month end. The count is
    cumulative, so the rate rises as the customer base ages even if loyalty does not.
    """
    return (
        _customer_months(orders)
        .withColumn("has_repeated", _has_repeated(min_delivered))
        .groupBy("month")
        .agg(
            count("*").alias("active_customers"),
            count_if("has_repeated").alias("repeat_customers"),
        )
        .withColumn("month", month_label("month"))
        .withColumn(
            "repeat_purchase_rate", ratio("repeat_customers", "active_customers", 4)
        )
        .orderBy("month")
    )


def city_month_scorecard(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    min_delivered: int = REPEAT_MIN_DELIVERED,
) -> DataFrame:
    """Compute GMV, orders, customers and cumulative repeat rate per month and customer city."""
    return (
        _customer_months(with_gmv(orders, items), F.sum("gmv").alias("gmv"))
        .withColumn("has_repeated", _has_repeated(min_delivered))
        .join(customers.select("customer_id", "city"), "customer_id")
        .groupBy("month", "city")
        .agg(
            round_to_integer(F.sum("gmv")).alias("gmv"),
            F.sum("orders").alias("number_of_orders"),
            count("*").alias("unique_customers"),
            ratio(count_if("has_repeated"), count("*"), 4).alias(
                "repeat_purchase_rate"
            ),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month", "city")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-order cohort, including months with no orders."""
    cohort_activity = (
        _customer_months(orders)
        .withColumn("cohort", first("month").over(_customer_history_window()))
        .groupBy("cohort", month_number("month").alias("month"))
        .agg(count("*").alias("customers"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    fill_end = coalesce(lead("month").over(cohort_window) - 1, col("last_month"))
    active_customers = when(col("shown") == col("month"), col("customers")).otherwise(0)
    return (
        cohort_activity.withColumn("last_month", over_all_rows(F.max("month")))
        .withColumns(
            {"cohort_size": first("customers").over(cohort_window), "until": fill_end}
        )
        .withColumn("shown", explode(sequence("month", "until")))
        .select(
            month_label("cohort").alias("cohort_month"),
            (col("shown") - month_number("cohort")).alias("months_since"),
            "cohort_size",
            active_customers.alias("active_customers"),
            share(active_customers, "cohort_size").alias("retention_rate"),
        )
    )


def customer_growth_accounting(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Break down monthly customers and GMV into new, retained, reactivated and lapsed.

    Lapsed customers are assigned their previous month's GMV, which represents the GMV lost.
    """
    prev_active = lag("month").over(_customer_history_window())
    next_active = lead("month").over(_customer_history_window())
    next_month = add_months("month", 1)
    active_status = (
        when(prev_active.isNull(), "new")
        .when(prev_active == add_months("month", -1), "retained")
        .otherwise("reactivated")
    )
    lapsed_status = when(~next_active.eqNullSafe(next_month), "lapsed")
    movements = array(
        struct("month", active_status.alias("movement")),
        struct(next_month.alias("month"), lapsed_status.alias("movement")),
    )
    totals = (
        _customer_months(with_gmv(orders, items), F.sum("gmv").alias("gmv"))
        .select("gmv", movements.alias("movements"))
        .select("gmv", inline("movements"))
        .filter(col("movement").isNotNull())
        .groupBy("month", "movement")
        .agg(count("*").alias("customers"), money_or_zero(F.sum("gmv")).alias("gmv"))
    )
    # Exclude the month after the data ends, when every active customer would appear to lapse.
    return (
        totals.withColumn("unobserved_month", over_all_rows(F.max("month")))
        .filter(col("month") < col("unobserved_month"))
        .select(month_label("month").alias("month"), "movement", "customers", "gmv")
    )


def next_order_after_delivery(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find the customer's next order after each delivery, excluding the delivered order itself.

    Order and delivery events are sorted in reverse chronological order, so the running minimum
    gives the next order. This avoids joining each delivery to all of its customer's orders.
    """
    sort_order = [
        desc("customer_id"),
        desc("moment"),
        desc_nulls_first("beside_order"),
        asc("is_order"),
        asc("order_id"),
    ]
    order_event = when(col("is_order"), struct("customer_id", "moment", "order_id"))
    is_same_customer = col("next.customer_id") == col("customer_id")
    is_candidate = is_same_customer & (col("next.order_id") != col("order_id"))
    return (
        with_running_min(
            _order_timeline(orders, shipments), sort_order, next=order_event
        )
        .filter(~col("is_order"))
        .groupBy("order_id", "customer_id", "delivered_at", "is_delayed")
        .agg(F.min(when(is_candidate, col("next"))).alias("next"))
        .withColumn("next_order_id", col("next.order_id"))
        .withColumn("days_to_next", datediff("next.moment", "delivered_at"))
        .drop("next")
    )


def _order_timeline(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build a timeline with one event per order and one per delivery.

    A delivery timestamped before its own order could match that order as the next one. Such a
    delivery gets a second event immediately after the order, so it can match the following order.
    """

    def build_event(
        event_time: Column, anchor_order_id: Column, is_order: bool
    ) -> Column:
        return struct(
            event_time.alias("moment"),
            anchor_order_id.alias("beside_order"),
            lit(is_order).alias("is_order"),
        )

    created = col("created_at")
    order_id = col("order_id")
    events = array(
        build_event(created, order_id, is_order=True),
        build_event(col("delivered_at"), lit(None), is_order=False),
        build_event(
            when(col("delivered_at") < created, created), order_id, is_order=False
        ),
    )
    is_delayed = flag(is_completed() & is_late()).alias("is_delayed")
    return (
        orders.join(
            get_latest_per_order(shipments, "delivered_at", is_delayed),
            "order_id",
            "left",
        )
        .select("order_id", "customer_id", "delivered_at", "is_delayed", inline(events))
        .filter(col("moment").isNotNull())
    )
