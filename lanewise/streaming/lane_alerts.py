"""Monitor completed shipments and flag weeks in which a lane has a high late-delivery rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from lanewise.functions.dates import week_start
from lanewise.functions.definitions import LANE, flag, is_late
from lanewise.operators.shipments import filter_completed, delivery_counts
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import (
    Batch,
    merge_increments,
    read_stream,
    run_stream,
    wrap_stateful_handler,
)

LANE_WEEKS = "lane_delay_alerts"

# Alert when a lane's weekly delivery count and late share both reach these thresholds.
ALERT_MIN_DELIVERIES = 10
ALERT_LATE_SHARE = 0.5

_LANE_WEEK_KEY = ("week_start", *LANE)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation keeps
    the same state but combines duplicates before the shuffle. ``current_timestamp`` is fixed per
    batch, even on replay, so a row is new when its min and max timestamps are equal.
    """
    return (
        stream.withColumn("seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def add_deliveries(batch: Batch) -> None:
    """Add new deliveries to the weekly counts per lane and recompute the alert flag."""
    table = batch.warehouse.table(LANE_WEEKS)
    delivered = col("delivered_orders")
    delayed = col("delayed_orders")
    is_alert = (delivered >= ALERT_MIN_DELIVERIES) & (
        delayed >= delivered * ALERT_LATE_SHARE
    )
    increments = batch.rows.groupBy(*_LANE_WEEK_KEY).agg(*delivery_counts())
    batch.replace(
        table,
        merge_increments(table, increments, _LANE_WEEK_KEY).withColumn(
            "is_alert", is_alert
        ),
    )


def stream_lane_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the shipment stream into weekly counts and alerts per lane and return the result."""
    warehouse = Warehouse(spark, output_dir)
    deliveries = filter_completed(read_stream(spark, data_dir, "shipments")).select(
        "shipment_id",
        week_start("delivered_at").alias("week_start"),
        *LANE,
        flag(is_late()).alias("is_late"),
    )
    run_stream(
        LANE_WEEKS,
        deduplicate_stream(deliveries),
        wrap_stateful_handler(add_deliveries),
        warehouse,
        every,
    )
    return warehouse.read(LANE_WEEKS)
