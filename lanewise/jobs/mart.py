"""Build, store, export and reconcile the order mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from lanewise.operators import reconciliation
from lanewise.operators.mart import denormalise_orders, mart_exceptions, to_mart_rows
from lanewise.plans.dashboard import MART, whole_mart
from lanewise.session import run_concurrently
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.mart_csv import export_mart_csv, load_mart_csv
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

MART_CSV = "order_mart_csv"
MART_EXCEPTIONS = "order_mart_exceptions"
RECONCILIATION = "reconcile_totals"

logger = logging.getLogger(__name__)


class MartError(ValueError):
    """Raised when the mart would contain duplicate orders."""


def _require_one_row_per_order(mart: DataFrame) -> None:
    duplicate_count = mart.agg(count("*") - count_distinct("order_id")).first()[0]
    if duplicate_count:
        raise MartError(
            f"{duplicate_count} rows repeat an order; are order and customer ids unique?"
        )


def _write_by_month(mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    table = warehouse.table(MART)
    # Rebalance to write few files per month while still splitting a large month across tasks.
    rebalanced = mart.hint("rebalance", "month")
    table.replace(rebalanced, partition_by=["month"], verify=_require_one_row_per_order)
    return table.read()


def publish_mart(tables: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Write the mart partitioned by month and return the stored table.

    A mart with duplicate orders is never published.
    """
    return _write_by_month(whole_mart(tables), warehouse)


def publish_audited_mart(tables: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Like :func:`publish_mart`, but also write an audit table of dropped or simplified orders.

    Both outputs share one pass over the source tables, so the audit does not rescan or reshuffle
    them.
    """
    denormalised = cut_lineage(
        denormalise_orders(
            tables.orders,
            tables.customers,
            tables.items,
            tables.products,
            tables.shipments,
        )
    )
    writes = [
        lambda: _write_by_month(to_mart_rows(denormalised), warehouse),
        lambda: warehouse.publish(MART_EXCEPTIONS, mart_exceptions(denormalised)),
    ]
    return run_concurrently(warehouse.spark, writes)[0]


def read_mart(warehouse: Warehouse, cache: bool = False) -> DataFrame:
    """Read the stored mart, optionally caching it for repeated queries."""
    mart = warehouse.read(MART)
    return mart.cache() if cache else mart


def csv_export_dir(warehouse: Warehouse) -> str:
    """Return the warehouse directory for the mart's CSV exports."""
    return f"{warehouse.path}/{MART_CSV}"


def publish_reconciliation(
    tables: Marketplace, mart: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the seven reconciliation checks and log any failures without raising."""
    checks = reconciliation.reconcile_totals(
        tables.orders,
        tables.customers,
        tables.items,
        tables.products,
        tables.shipments,
        mart,
    )
    published = warehouse.publish(RECONCILIATION, checks)
    for name, expected, actual, _ in published.filter(~col("ok")).collect():
        logger.warning(
            "%s does not reconcile: expected %s, found %s", name, expected, actual
        )
    return published


def order_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the one-row-per-order mart and its exceptions, and return the stored mart."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return publish_audited_mart(tables, Warehouse(spark, output_dir))


def mart_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the mart, as Parquet partitioned by month, and return the stored table."""
    return publish_mart(
        Marketplace.from_parquet(spark, data_dir), Warehouse(spark, output_dir)
    )


def mart_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mart as CSV and read it back as a dashboard would."""
    export_dir = csv_export_dir(Warehouse(spark, output_dir))
    export_mart_csv(whole_mart(Marketplace.from_parquet(spark, data_dir)), export_dir)
    return load_mart_csv(spark, export_dir)


def reconcile_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile raw totals and rates against the analyses and the mart, and publish the result."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return publish_reconciliation(
        tables, whole_mart(tables), Warehouse(spark, output_dir)
    )
