"""The order mart: five tables denormalised to one row per order, so dashboards need no joins.

The mart stores 0/1 flags instead of rates, because rates must be computed after filtering. It
contains no nulls. Each step is a separate function, so a query can build only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from lanewise.functions.dates import month_label
from lanewise.functions.definitions import (
    REPEAT_MIN_DELIVERED,
    UNSHIPPED,
    flag,
    is_completed,
    is_delivered,
    is_late,
    money_or_zero,
    fill_unknown,
)
from lanewise.functions.relational import lookup
from lanewise.operators.baskets import (
    summarise_baskets,
    category_subtotals,
    with_category,
    with_gmv,
)
from lanewise.operators.retention import repeat_customer_flag
from lanewise.operators.shipments import get_latest_per_order
from lanewise.sources.schemas import ORDER_MART


def select_order_columns(orders: DataFrame) -> DataFrame:
    """Select the mart columns derived from the orders table alone."""
    delivered_flag = flag(is_delivered()).alias("is_delivered")
    return orders.select("order_id", "created_at", "customer_id", delivered_flag)


def with_basket(rows: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the order's total ``gmv`` and its main ``category``."""
    baskets = summarise_baskets(category_subtotals(with_category(items, products)))
    return rows.join(baskets, "order_id", "left").withColumns(
        {"gmv": money_or_zero("gmv"), "category": fill_unknown("category")}
    )


def with_shipment(
    rows: DataFrame, shipments: DataFrame, counted: bool = False
) -> DataFrame:
    """Add ``carrier``, ``has_outcome`` and ``is_delayed`` from the order's latest shipment."""
    latest_shipments = get_latest_per_order(
        shipments,
        "carrier",
        flag(is_completed()).alias("has_outcome"),
        flag(is_completed() & is_late()).alias("is_delayed"),
        counted=counted,
    )
    unshipped_defaults = {"carrier": UNSHIPPED, "has_outcome": 0, "is_delayed": 0}
    return rows.join(latest_shipments, "order_id", "left").fillna(unshipped_defaults)


def customer_cities(customers: DataFrame) -> DataFrame:
    """Return each customer's ``city``, filling missing values with the unknown label."""
    return customers.select("customer_id", fill_unknown("city").alias("city"))


def customer_profiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``city`` and ``is_repeat_customer`` of the customers whose whole history is ``orders``."""
    return repeat_customer_flag(orders).join(customer_cities(customers), "customer_id")


def with_customer(
    rows: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the columns of ``profiles``. An inner join drops orders with no matching profile."""
    return lookup(rows, profiles, "customer_id", how)


def denormalise_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Build the mart columns and ``shipment_rows`` for every order.

    ``city`` is null for orders with no matching customer.
    """
    return (
        select_order_columns(orders)
        .transform(with_basket, items, products)
        .transform(with_shipment, shipments, counted=True)
        .transform(with_customer, customer_profiles(customers, orders), "left")
        .withColumn("month", month_label("created_at"))
    )


def to_mart_rows(denormalised: DataFrame) -> DataFrame:
    """Select the mart columns from :func:`denormalise_orders`, dropping orders with no customer."""
    return denormalised.filter(col("city").isNotNull()).select(*ORDER_MART.names)


def order_mart(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Build the mart: one row per order with a known customer, regardless of order status."""
    return to_mart_rows(
        denormalise_orders(orders, customers, items, products, shipments)
    )


def build_aggregated_mart(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    shipments: DataFrame,
    *kept: str,
) -> DataFrame:
    """Build the mart aggregated by customer and ``kept`` (any of ``month`` and ``carrier``).

    The ``orders`` column holds each row's order count. The result gives the same dashboard metrics
    as the full mart and takes fewer shuffles to build.
    """
    delivered_count = F.sum("is_delivered").over(Window.partitionBy("customer_id"))
    measures = ("gmv", "is_delivered", "has_outcome", "is_delayed")
    return (
        with_gmv(select_order_columns(orders), items)
        .transform(with_shipment, shipments)
        .withColumn("month", month_label("created_at"))
        .groupBy("customer_id", *kept)
        .agg(
            count("*").alias("orders"), *[F.sum(name).alias(name) for name in measures]
        )
        .withColumn("is_repeat_customer", flag(delivered_count >= REPEAT_MIN_DELIVERED))
        .join(customer_cities(customers), "customer_id")
    )


def first_and_last_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's min and max ``created_at``, aggregating before the join."""
    bounds = array(F.min("created_at"), F.max("created_at")).alias("ends")
    matched = (
        orders.groupBy("customer_id")
        .agg(bounds)
        .join(customers, "customer_id", "left_semi")
    )
    return matched.select(explode("ends").alias("created_at"))


def mart_exceptions(denormalised: DataFrame) -> DataFrame:
    """Return one row per order and ``issue`` for orders that the mart drops or simplifies.

    Expects the output of :func:`denormalise_orders`.
    """
    issues = array(
        when(col("city").isNull(), "missing_customer"),
        when(col("shipment_rows") > 1, "several_shipments"),
    )
    return denormalised.select(
        "order_id", explode(array_compact(issues)).alias("issue")
    )
