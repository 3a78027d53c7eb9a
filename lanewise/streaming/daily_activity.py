"""Maintain daily order counts and exact customer counts, including orders that arrive weeks late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, to_date, when

from lanewise.functions.dates import month_start
from lanewise.functions.definitions import CANCELLED
from lanewise.functions.relational import build_key_filter, union_all
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import (
    Batch,
    merge_increments,
    cached,
    read_stream,
    run_stream,
)

DAILY_ACTIVITY = "daily_orders_customers"
CUSTOMER_DAYS = "state/customer_days"

_CUSTOMER_DAY_KEY = ("customer_id", "month", "order_date")


def _customer_days(orders: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return the customer-days for the batch's customers and month range, flagging new ones."""
    customer_days = orders.select(
        "customer_id",
        month_start("created_at").alias("month"),
        to_date("created_at").alias("order_date"),
        (col("status") == CANCELLED).alias("is_cancelled"),
        lit(True).alias("in_batch"),
    )
    if history is not None:
        min_month, max_month = customer_days.agg(F.min("month"), F.max("month")).first()
        existing = build_key_filter(customer_days, "customer_id")(
            history.filter(col("month").between(min_month, max_month))
        )
        customer_days = union_all(
            [customer_days, existing.withColumn("in_batch", lit(False))]
        )
    return customer_days.groupBy(*_CUSTOMER_DAY_KEY).agg(
        count_if("in_batch").alias("orders"),
        count_if("is_cancelled").alias("cancelled"),
        bool_and("in_batch").alias("is_new"),
    )


def _daily_increments(customer_days: DataFrame) -> DataFrame:
    """Compute the batch's increments to the daily counts.

    A customer enters the month-to-date count on their first order date of the month. A
    late-arriving order can move that date earlier, which decrements the previous first date.
    """
    order_date = col("order_date")
    customer_month_window = Window.partitionBy("customer_id", "month")
    first_day_flags = {
        "is_first": order_date == F.min(order_date).over(customer_month_window),
        "was_first": order_date
        == F.min(when(~col("is_new"), order_date)).over(customer_month_window),
    }
    return (
        customer_days.withColumns(first_day_flags)
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("number_of_orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            count_if("is_new").alias("unique_active_customers"),
            (count_if("is_first") - count_if("was_first")).alias("first_seen_in_month"),
        )
    )


def add_orders(batch: Batch) -> None:
    """Update the daily counts from a batch of orders and append new customer-days to the state."""
    daily_table = batch.warehouse.table(DAILY_ACTIVITY)
    state_table = batch.warehouse.table(CUSTOMER_DAYS)
    month_to_date_window = Window.partitionBy(month_start("order_date")).orderBy(
        "order_date"
    )
    with cached(
        _customer_days(batch.rows, state_table.read() if state_table.exists else None)
    ) as customer_days:
        counts = merge_increments(
            daily_table, _daily_increments(customer_days), ["order_date"]
        ).withColumn(
            "month_to_date_customers",
            F.sum("first_seen_in_month").over(month_to_date_window),
        )
        batch.replace(daily_table, counts)
        batch.append(
            state_table,
            customer_days.filter("is_new").select(*_CUSTOMER_DAY_KEY),
            partition_by=["month"],
        )


def stream_daily_orders_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the order stream into daily and month-to-date counts and return the result."""
    warehouse = Warehouse(spark, output_dir)
    orders = read_stream(spark, data_dir, "market_orders")
    run_stream(DAILY_ACTIVITY, orders, add_orders, warehouse, every)
    return warehouse.read(DAILY_ACTIVITY).drop("first_seen_in_month")
