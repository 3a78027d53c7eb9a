"""SCD Type 2 shipment history, for tracing a metric back to point-in-time data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, col, lit, struct

from lanewise.functions.relational import latest_per_key, lookup
from lanewise.operators.changes import with_null_version
from lanewise.operators.running import with_running_sum
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.schemas import SHIPMENTS
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

SHIPMENT_HISTORY = "shipment_history"

_VALUE_COLUMNS = SHIPMENTS.names[1:]


def _with_version_index(versions: DataFrame) -> DataFrame:
    """Add a global row number, ``place``, ordered by shipment and then by update time.

    Unlike a window partitioned by shipment, this lets a heavily updated shipment span many tasks.
    """
    sort_cols = [asc("shipment_id"), asc_nulls_first("updated_at")]
    return cut_lineage(
        with_running_sum(
            versions.select(*SHIPMENTS.names, "updated_at"), sort_cols, place=lit(1)
        )
    )


def _with_offset_value(indexed_df: DataFrame, offset: int, value: Column) -> DataFrame:
    """Add ``value`` from ``offset`` versions later in the same shipment, like ``lead``/``lag``."""
    shifted_df = indexed_df.select(
        "shipment_id", (col("place") - offset).alias("place"), value
    )
    return indexed_df.join(shifted_df, ["shipment_id", "place"], "left")


def build_shipment_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build versions with validity periods from the snapshot and updates, skipping no-op updates.

    Timestamp ties are resolved by the highest ``update_id``. An unbounded ``valid_from`` or
    ``valid_to`` is null.
    """
    snapshot = with_null_version(shipments)
    combined_df = snapshot.unionByName(updates.select(*snapshot.columns))
    versions = _with_version_index(
        latest_per_key(combined_df, ["shipment_id", "updated_at"], ["update_id"])
    )
    values = struct(*_VALUE_COLUMNS)
    lagged_df = _with_offset_value(versions, -1, values.alias("before"))
    changes = _with_version_index(lagged_df.filter(~values.eqNullSafe(col("before"))))
    first_index_df = changes.groupBy("shipment_id").agg(
        F.min("place").alias("first_place")
    )
    periods = _with_offset_value(changes, 1, col("updated_at").alias("valid_to"))
    return lookup(periods, first_index_df, "shipment_id").select(
        "shipment_id",
        (col("place") - col("first_place") + 1).cast("int").alias("version"),
        *_VALUE_COLUMNS,
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def shipments_as_of(history: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return the shipments table as of a timezone-naive timestamp, usable by any report."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(*SHIPMENTS.names)


def shipment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return every shipment version with its validity period."""
    tables = Marketplace.from_parquet(spark, data_dir)
    versions = build_shipment_history(tables.shipments, tables.shipment_updates)
    return Warehouse(spark, output_dir).publish(SHIPMENT_HISTORY, versions)
