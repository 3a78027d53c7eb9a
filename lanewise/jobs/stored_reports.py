"""Ingest the CSV exports once, then run reports by name against the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewise import catalogue
from lanewise.functions.relational import union_all
from lanewise.jobs.ingest import csv_ingest
from lanewise.session import run_concurrently
from lanewise.sources.schemas import BASE_TABLES
from lanewise.sources.warehouse import Warehouse

# Thresholds that suit a small marketplace.
DEFAULT_REPORTS = {
    "lane_hotspots": {"min_orders": 10},
    "seller_lane_performance": {"min_orders": 5},
    "first_order_delay_repeat": {"days": 180},
}

# Overview schema: (column name, data type, name prefixes of the candidate source columns).
_OVERVIEW_COLUMNS = (
    ("seller_id", "long", "seller_id"),
    ("carrier", "string", "carrier"),
    ("ship_to_city", "string", "ship_to_city"),
    ("first_order_delay_status", "string", "first_order_delay_status"),
    ("group_size", "long", ("delivered_orders", "customers")),
    ("figure", "double", ("delayed_pct", "delayed_order_rate", "repeat_rate")),
    ("delayed_gmv", "long", "delayed_gmv"),
    ("is_hotspot", "boolean", "is_hotspot"),
)


def _select_overview(name: str, report: DataFrame) -> DataFrame:
    columns = []
    for column, data_type, prefixes in _OVERVIEW_COLUMNS:
        sources = (
            report[source] for source in report.columns if source.startswith(prefixes)
        )
        columns.append(next(sources, lit(None)).try_cast(data_type).alias(column))
    return report.select(lit(name).alias("report"), *columns)


def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: Mapping[str, Mapping[str, Any]] = DEFAULT_REPORTS,
) -> DataFrame:
    """Run and publish each report with its options, and return an overview of their key metrics.

    The exports in ``data_dir`` are ingested only if ``output_dir`` is missing any of the six base
    tables.
    """
    registry = catalogue.reports()
    warehouse = Warehouse(spark, output_dir)
    if not reports or not reports.keys() <= registry.keys():
        raise ValueError(f"choose reports from {sorted(registry)}")
    if not all(warehouse.table(name).exists for name in BASE_TABLES):
        csv_ingest(spark, data_dir, warehouse.path)

    def run_report(name: str) -> DataFrame:
        report = registry[name](spark, warehouse.path, **reports[name])
        return _select_overview(name, warehouse.publish(name, report))

    return union_all(
        run_concurrently(spark, [partial(run_report, name) for name in reports])
    )
