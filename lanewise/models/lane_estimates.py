"""Shared helpers for the two delivery models: a time-based split and lane estimates with fallbacks.

A model is a small table with lane-level, carrier-level and overall rows. It is trained by
aggregation and applied by joins. Unseen lanes fall back to the carrier or overall estimate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, grouping, lit, struct, when

from lanewise.functions.dates import midnight
from lanewise.functions.definitions import LANE

# Models train on data available before this date and score orders placed on or after it.
CUTOFF = dt.date(2024, 4, 1)

LANE_LEVEL = "lane"
CARRIER_LEVEL = "carrier"
OVERALL_LEVEL = "overall"


def split_by_cutoff(
    shipments: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Return shipments ordered and delivered before ``cutoff``, and those ordered on or after it."""
    ordered_before = col("created_at") < midnight(cutoff)
    delivered_before = col("delivered_at") < midnight(cutoff)
    return shipments.filter(ordered_before & delivered_before), shipments.filter(
        ~ordered_before
    )


def at_all_levels(rows: DataFrame, *keys: str, **counts: Column) -> DataFrame:
    """Aggregate ``counts`` by ``keys`` per lane, per carrier and overall, labelled by ``level``."""
    level = (
        when(grouping("carrier") == 1, OVERALL_LEVEL)
        .when(grouping("ship_to_city") == 1, CARRIER_LEVEL)
        .otherwise(LANE_LEVEL)
    )
    return (
        rows.groupBy(*LANE, *keys)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupingSets([(*LANE, *keys), ("carrier", *keys), keys], *LANE, *keys)
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in counts])
    )


def with_estimates(
    rows: DataFrame, model: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Add each column named in ``defaults``, from the most specific level that has a value."""
    estimates = struct(*defaults)

    def select_level(name: str) -> DataFrame:
        return model.filter(col("level") == name).withColumn(f"_{name}", estimates)

    # A struct join key is null-safe, so null destinations match each other.
    lane_key = struct(*LANE).alias("_lane_key")
    overall = select_level(OVERALL_LEVEL).agg(first(estimates)).scalar()
    resolved_estimates = [
        coalesce(
            f"_lane.{name}", f"_carrier.{name}", overall[name], lit(default)
        ).alias(name)
        for name, default in defaults.items()
    ]
    return (
        rows.select("*", lane_key)
        .join(select_level(LANE_LEVEL).select(lane_key, "_lane"), "_lane_key", "left")
        .join(
            select_level(CARRIER_LEVEL).select("carrier", "_carrier"), "carrier", "left"
        )
        .select(*rows.columns, *resolved_estimates)
    )
