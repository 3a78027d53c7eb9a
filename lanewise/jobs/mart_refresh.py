"""Incrementally refresh the stored mart from the order and shipment change feeds.

Each order update contains the full order record, and no feed changes line items. The orders table
is therefore never read, and line items are read only for orders that are new to the mart.
Repeat-customer flags are recomputed from the mart's own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from lanewise.functions.dates import month_label
from lanewise.functions.definitions import REPEAT_MIN_DELIVERED, flag
from lanewise.functions.relational import (
    filter_by_any_key,
    filter_by_keys,
    build_key_filter,
    latest_per_key,
    lookup,
    union_all,
)
from lanewise.jobs.feeds import find_pending_days
from lanewise.jobs.mart import MART, publish_mart
from lanewise.operators.changes import VERSION_COLUMNS, apply_change_feed, row_changes
from lanewise.operators.mart import (
    customer_cities,
    select_order_columns,
    with_basket,
    with_customer,
    with_shipment,
)
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

MART_CHANGES = "order_mart_changes"


def compute_mart_changes(
    mart: DataFrame,
    tables: Marketplace,
    order_updates: DataFrame,
    shipment_updates: DataFrame,
) -> DataFrame:
    """Return the mart row changes needed to bring the updated orders and shipments up to date."""
    order_versions = build_key_filter(order_updates, "order_id")(tables.order_updates)
    orders = cut_lineage(
        select_order_columns(
            latest_per_key(order_versions, ["order_id"], VERSION_COLUMNS)
        )
    )
    shipment_versions = build_key_filter(shipment_updates, "shipment_id")(
        tables.shipment_updates
    )
    keys = cut_lineage(
        union_all(
            [
                orders.select("order_id", "customer_id"),
                shipment_versions.select("order_id", "shipment_id"),
            ]
        )
    )
    affected_shipments = _get_affected_rows(
        tables.shipments, keys, keys, "shipment_id", "order_id"
    )
    affected_keys = union_all([keys, affected_shipments.select("order_id")])
    before = _get_affected_rows(mart, affected_keys, orders, "order_id", "customer_id")

    other_rows = before.join(orders, "order_id", "left_anti")
    merged = cut_lineage(
        union_all([other_rows, _build_updated_rows(orders, before, tables)])
    )
    shipments = apply_change_feed(
        affected_shipments, tables.shipment_updates, "shipment_id"
    )
    affected_customers = union_all([orders, filter_by_keys(before, orders, "order_id")])
    after = _recompute_repeat_flag(
        _update_shipment_columns(merged, affected_keys, shipments),
        filter_by_keys(merged, affected_customers, "customer_id"),
    )
    return row_changes(before, after, "order_id")


def _get_affected_rows(
    df: DataFrame, keys: DataFrame, updates: DataFrame, row_key: str, parent_key: str
) -> DataFrame:
    """Return the rows that match ``keys`` on ``row_key`` or ``parent_key``.

    If ``updates`` reassigns a row to another parent, all rows of its previous parent are included
    too. A shipment is rarely reassigned to another order, or an order to another customer. Unless
    that happens, ``df`` is scanned only once.
    """
    matched = cut_lineage(filter_by_any_key(df, keys, row_key, parent_key))
    old_parents = (
        filter_by_keys(matched, updates, row_key).select(parent_key).distinct()
    )
    siblings = build_key_filter(
        old_parents.subtract(keys.select(parent_key).distinct()), parent_key
    )(df)
    return matched.unionByName(
        lookup(siblings, keys.select(row_key).distinct(), row_key, "left_anti")
    )


def _build_updated_rows(
    orders: DataFrame, before: DataFrame, tables: Marketplace
) -> DataFrame:
    """Build mart rows for the updated orders, without shipment columns or the repeat flag.

    Orders with no matching customer are dropped.
    """
    cities = customer_cities(build_key_filter(orders, "customer_id")(tables.customers))
    joined = (
        with_customer(orders, cities)
        .withColumn("month", month_label("created_at"))
        .join(before.select("order_id", "gmv", "category"), "order_id", "left")
    )
    # Materialise as a table to get accurate size statistics. Spark overestimates a checkpointed
    # join, and would scan the line items again to build a Bloom filter for it.
    staged = Warehouse(orders.sparkSession).publish("placed", joined)
    new_orders = staged.filter("gmv IS NULL").drop("gmv", "category")
    new_rows = with_basket(
        new_orders,
        build_key_filter(new_orders, "order_id")(tables.items),
        tables.products,
    )
    return staged.filter("gmv IS NOT NULL").unionByName(new_rows)


def _update_shipment_columns(
    df: DataFrame, affected_keys: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Update the shipment columns of the orders in ``affected_keys`` from current ``shipments``."""
    current = with_shipment(affected_keys.select("order_id").distinct(), shipments)
    columns = current.drop("order_id").columns
    joined = df.join(
        current.select("order_id", struct(*columns).alias("fresh")), "order_id", "left"
    )
    return joined.withColumns(
        {name: coalesce(f"fresh.{name}", name) for name in columns}
    )


def _recompute_repeat_flag(df: DataFrame, order_history: DataFrame) -> DataFrame:
    """Recompute ``is_repeat_customer`` for the customers in ``order_history``.

    ``order_history`` must contain every order of those customers.
    """
    repeat_flag = flag(F.sum("is_delivered") >= REPEAT_MIN_DELIVERED).alias("flag")
    flagged = lookup(
        df, order_history.groupBy("customer_id").agg(repeat_flag), "customer_id", "left"
    )
    return flagged.withColumn(
        "is_repeat_customer", coalesce("flag", "is_repeat_customer")
    )


def refresh_mart(tables: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Merge the feeds' pending days into the stored mart in one commit, and return the changes.

    The feeds must contain all updates since the snapshot, including those already applied. If none
    are pending, nothing is written and the changes from the last refresh are returned.
    """
    mart = warehouse.table(MART)
    pending_orders = find_pending_days(
        tables.order_updates, "order_updates", mart.notes
    )
    pending_shipments = find_pending_days(
        tables.shipment_updates, "shipment_updates", mart.notes
    )
    pending_metadata = pending_orders.notes | pending_shipments.notes
    if mart.notes and not pending_metadata:
        return warehouse.read(MART_CHANGES)
    diff = compute_mart_changes(
        mart.read(), tables, pending_orders.updates, pending_shipments.updates
    )
    changes = warehouse.publish(MART_CHANGES, diff)
    is_deleted = col("change_type") == "deleted"
    if pending_metadata:
        mart.upsert(
            changes.filter(~is_deleted),
            ["order_id"],
            changes.filter(is_deleted),
            pending_metadata,
        )
    return changes


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored mart and return it with each row's ``change_type`` from the last refresh.

    If the mart does not exist yet, it is first built from the snapshot.
    """
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table(MART).exists:
        publish_mart(tables, warehouse)
    changes = refresh_mart(tables, warehouse).select("order_id", "change_type")
    refreshed = warehouse.read(MART).join(changes, "order_id", "left")
    return refreshed.fillna({"change_type": "unchanged"})
