"""Identify customers who may have churned after a late delivery on a hotspot lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, desc, lit, struct, to_json

from lanewise.functions.definitions import LANE, is_completed, is_late, money_or_zero
from lanewise.functions.relational import latest_per_key, lookup
from lanewise.operators.baskets import with_gmv
from lanewise.operators.delivery import MIN_LANE_ORDERS, lane_hotspots
from lanewise.operators.running import with_running_sum
from lanewise.operators.shipments import get_latest_per_order
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

WIN_BACK_LIST = "win_back_list"


def customers_to_win_back(
    orders: DataFrame,
    shipments: DataFrame,
    items: DataFrame,
    min_orders: int = MIN_LANE_ORDERS,
) -> DataFrame:
    """Return customers whose last delivery was late on a hotspot lane, with no orders since.

    An order's delivery is determined by its latest shipment. ``rank`` orders customers by lifetime
    GMV, highest first.
    """
    # Serialise the lane as JSON to get a null-safe join key, so that null destinations match.
    lane_key = to_json(struct(*LANE)).alias("lane")
    hotspots = (
        lane_hotspots(shipments, min_orders=min_orders)
        .filter("is_hotspot")
        .select(lane_key)
    )
    latest_shipments = get_latest_per_order(
        shipments, *LANE, "delivered_at", is_late().alias("is_late")
    )
    delivered = latest_shipments.filter(is_completed()).join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    last_per_customer = latest_per_key(
        delivered, ["customer_id"], ["delivered_at", "order_id"]
    )
    delivery = struct("order_id", *LANE, "delivered_at").alias("delivery")
    late_deliveries = last_per_customer.filter("is_late").select(
        "customer_id", delivery, lane_key
    )
    affected_customers = lookup(late_deliveries, hotspots, "lane", "left_semi")

    is_other_order = col("order_id") != col("delivery.order_id")
    has_reordered = bool_or(
        is_other_order & (col("created_at") > col("delivery.delivered_at"))
    )
    churned = (
        with_gmv(lookup(orders, affected_customers, "customer_id"), items)
        .groupBy("customer_id", "delivery")
        .agg(
            money_or_zero(F.sum("gmv")).alias("lifetime_gmv"),
            has_reordered.alias("came_back"),
        )
        .filter(~col("came_back"))
        .select("customer_id", "delivery.*", "lifetime_gmv")
    )
    return with_running_sum(
        churned, [desc("lifetime_gmv"), asc("customer_id")], rank=lit(1)
    )


def win_back_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_orders: int = MIN_LANE_ORDERS,
) -> DataFrame:
    """Publish and return the customers to win back after a late delivery, ranked by GMV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    customers = customers_to_win_back(
        tables.orders, tables.shipments, tables.items, min_orders
    )
    return Warehouse(spark, output_dir).publish(WIN_BACK_LIST, customers)
