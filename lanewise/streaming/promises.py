"""Detect orders that were not delivered by their promised delivery date.

Orders and shipments feed one streaming aggregation keyed by order, so either may arrive first and an
order with many shipments still has one state row. *Today* is the date of the latest order seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, to_date, when

from lanewise.functions.definitions import CANCELLED, is_completed, is_past_promise
from lanewise.functions.relational import build_key_filter, union_all
from lanewise.sources.warehouse import StoredTable, Warehouse
from lanewise.streaming.batches import (
    Batch,
    read_stream,
    run_stream,
    wrap_stateful_handler,
)

BREACHES = "promise_breaches"
OPEN_PROMISES = "state/open_promises"


def order_progress(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate events per order. The promised date is null if it is cancelled or not yet seen."""
    promised_date = when(col("status") != CANCELLED, col("promised_delivery_date"))
    events = [
        orders.select(
            "order_id",
            to_date("created_at").alias("day"),
            promised_date.alias("promise"),
        ),
        shipments.select("order_id", "delivered_at", lit(True).alias("is_shipped")),
    ]
    return (
        union_all(events)
        .groupBy("order_id")
        .agg(
            F.max("day").alias("ordered_on"),
            F.max("promise").alias("promised_delivery_date"),
            F.min("delivered_at").alias("delivered_at"),
            F.max("is_shipped").alias("is_shipped"),
        )
    )


def _breach_rows(breaches: DataFrame, today: Column) -> DataFrame:
    state = when(is_completed(), "delivered_late").when(
        col("is_shipped"), "undelivered"
    )
    end_date = coalesce(to_date("delivered_at"), today)
    return breaches.select(
        "order_id",
        "promised_delivery_date",
        "delivered_at",
        state.otherwise("unshipped").alias("state"),
        datediff(end_date, "promised_delivery_date").alias("days_overdue"),
    )


def check_promises(batch: Batch) -> None:
    """Check updated orders for breaches, and recheck all open orders when the date advances.

    A breach is retracted if an on-time delivery is reported later.
    """
    breaches_table = batch.warehouse.table(BREACHES)
    state_table = batch.warehouse.table(OPEN_PROMISES)
    previous_date = state_table.notes.get("today")
    latest_order_date = greatest(F.max("ordered_on"), lit(previous_date).cast("date"))
    as_of_date = batch.rows.agg(latest_order_date.cast("string")).first()[0]

    orders = updated_orders = batch.rows.filter(
        col("promised_delivery_date").isNotNull()
    )
    if state_table.exists and as_of_date != previous_date:
        orders = orders.unionByName(
            state_table.read().join(orders, "order_id", "left_anti")
        )

    today = lit(as_of_date).cast("date")
    is_due = col("promised_delivery_date") < today
    is_on_time = is_completed() & ~is_past_promise()
    is_closed = is_on_time | (is_completed() & is_due)
    breaches = _breach_rows(orders.filter(is_due & ~is_on_time), today)
    retracted = _filter_stored_orders(
        orders.filter(is_due & is_on_time), breaches_table
    )
    batch.upsert(breaches_table, breaches, "order_id", deleted=retracted)
    closed_orders = _filter_stored_orders(orders.filter(is_closed), state_table)
    open_orders = updated_orders.filter(~is_closed)
    batch.upsert(
        state_table, open_orders, "order_id", deleted=closed_orders, today=as_of_date
    )


def _filter_stored_orders(orders: DataFrame, table: StoredTable) -> DataFrame | None:
    """Return the table's rows matching ``orders``. Most were never stored and need no delete."""
    return build_key_filter(orders, "order_id")(table.read()) if table.exists else None


def stream_promise_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the order stream with the shipment stream, and return the current breaches."""
    warehouse = Warehouse(spark, output_dir)
    progress = order_progress(
        read_stream(spark, data_dir, "market_orders"),
        read_stream(spark, data_dir, "shipments"),
    )
    run_stream(
        BREACHES, progress, wrap_stateful_handler(check_promises), warehouse, every
    )
    return warehouse.read(BREACHES)
