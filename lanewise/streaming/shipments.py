"""Upsert the stream of carrier updates into the shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from lanewise.functions.relational import build_key_filter
from lanewise.operators.changes import VERSION_COLUMNS, with_null_version
from lanewise.sources.marketplace import CURRENT_SHIPMENTS, Marketplace
from lanewise.sources.schemas import SHIPMENTS
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import Batch, cached, read_stream, run_stream

APPLIED_UPDATES = "state/shipment_update_ids"


def _merge_shipment_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version and the version count for each updated shipment."""
    latest = F.max(struct(*VERSION_COLUMNS, *SHIPMENTS.names[1:]))
    return (
        updates.withColumn("versions", lit(1))
        .unionByName(existing)
        .groupBy("shipment_id")
        .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
        .select("shipment_id", "latest.*", "versions")
    )


def apply_updates(batch: Batch) -> None:
    """Upsert the updates that have not been applied yet and record their IDs.

    Any update supersedes the snapshot, so only previously updated shipments are read.
    """
    shipments_table = batch.warehouse.table(CURRENT_SHIPMENTS)
    state_table = batch.warehouse.table(APPLIED_UPDATES)
    new_updates = batch.rows.select(*SHIPMENTS.names, *VERSION_COLUMNS).distinct()
    if state_table.exists:
        applied_ids = build_key_filter(batch.rows, "update_id", exact=False)(
            state_table.read()
        )
        new_updates = new_updates.join(applied_ids, "update_id", "left_anti")
    with cached(new_updates):
        existing = build_key_filter(new_updates, "shipment_id")(
            shipments_table.upserted()
        )
        batch.upsert(
            shipments_table,
            _merge_shipment_updates(existing, new_updates),
            "shipment_id",
        )
        batch.append(state_table, new_updates.select("update_id"))


def stream_shipments_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream carrier updates into the shipments table, initializing it from the snapshot."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(CURRENT_SHIPMENTS)
    if not table.exists:
        snapshot = Marketplace.from_parquet(spark, data_dir).shipments.distinct()
        table.replace(
            with_null_version(snapshot).withColumn("versions", lit(0).cast("long"))
        )
    updates = read_stream(spark, data_dir, "shipment_updates")
    run_stream(CURRENT_SHIPMENTS, updates, apply_updates, warehouse, every)
    return warehouse.read(CURRENT_SHIPMENTS).drop("update_id")
