"""Merge daily batches of order changes into the stored orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.relational import build_key_filter
from lanewise.jobs.feeds import find_pending_days
from lanewise.operators.changes import get_newer_updates, with_null_version
from lanewise.sources.marketplace import CURRENT_ORDERS, Marketplace
from lanewise.sources.warehouse import StoredTable, Warehouse

# Maximum days of backlog per commit, which limits the work lost if the job is interrupted.
DAYS_PER_COMMIT = 60


def merge_order_updates(
    table: StoredTable, updates: DataFrame, days_per_commit: int = DAYS_PER_COMMIT
) -> None:
    """Upsert the pending days, oldest first, committing progress metadata together with the rows.

    Any update supersedes the snapshot, so only previously upserted rows are read for comparison,
    and only changes are written.
    """
    for batch in find_pending_days(updates, "order_updates", table.notes).in_steps(
        days_per_commit
    ):
        existing = build_key_filter(batch.updates, "order_id")(table.upserted())
        changes = get_newer_updates(existing, batch.updates, "order_id")
        table.upsert(changes, ["order_id"], notes=batch.notes)


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Upsert pending updates into the stored orders table and return it.

    If the table does not exist yet, it is initialised from the snapshot.
    """
    tables = Marketplace.from_parquet(spark, data_dir)
    table = Warehouse(spark, output_dir).table(CURRENT_ORDERS)
    if not table.exists:
        table.replace(with_null_version(tables.orders))
    merge_order_updates(table, tables.order_updates, days_per_commit)
    return table.read()
