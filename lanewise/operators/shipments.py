"""Shipment transformations shared by several analyses.

The table can contain duplicate rows, and an order can have multiple shipments. Each analysis states
whether it counts all rows, deduplicated shipments, or only the latest shipment per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from lanewise.functions.definitions import LANE, flag, is_completed, is_late
from lanewise.functions.relational import lookup


def filter_completed(shipments: DataFrame) -> DataFrame:
    """Return rows that have a delivery timestamp, including duplicates."""
    return shipments.filter(is_completed())


def deduplicate_shipments(shipments: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``shipment_id`` and ``columns``. Rows sharing an id are exact duplicates."""
    return shipments.select("shipment_id", *columns).distinct()


def deliveries(shipments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated completed shipments with their lane, ``is_late`` flag and ``columns``."""
    return deduplicate_shipments(
        filter_completed(shipments), *LANE, flag(is_late()).alias("is_late"), *columns
    )


def delivery_counts() -> list[Column]:
    """Return the ``delivered_orders`` and ``delayed_orders`` aggregates for :func:`deliveries`."""
    return [
        count("*").alias("delivered_orders"),
        F.sum("is_late").alias("delayed_orders"),
    ]


def get_latest_per_order(
    shipments: DataFrame, *columns: Column | str, counted: bool = False
) -> DataFrame:
    """Return ``order_id`` and ``columns`` from each order's shipment with the highest id.

    Rows sharing an id are exact duplicates, so each column can be aggregated independently. This
    lets Spark prune unused columns and use hash instead of sort aggregation if no string columns
    remain. If ``counted`` is true, add the order's row count as ``shipment_rows``.
    """
    projected = shipments.select("order_id", "shipment_id", *columns)
    latest_values = [
        max_by(name, "shipment_id").alias(name) for name in projected.columns[2:]
    ]
    counts = [count("*").alias("shipment_rows")] if counted else []
    return projected.groupBy("order_id").agg(*latest_values, *counts)


def with_order(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Join shipments to their orders, dropping shipments with no matching order."""
    return lookup(shipments, orders, "order_id")
