"""Jobs that serve the dashboard from the data mart.

Each job builds the mart from the input tables, or reads the existing one in ``output_dir`` if
``reuse_mart`` is set. An incrementally refreshed mart is always reused, because a rebuild would
discard its updates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.mart import publish_mart, read_mart
from lanewise.operators import dashboard, saved_views
from lanewise.plans.dashboard import MART, whole_mart
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

# Filters applied when the caller does not pass any.
DEFAULT_FILTERS = {
    "date_range": (dt.date(2023, 3, 15), dt.date(2024, 2, 29)),
    "cities": ("Avrenhold", "Hírsavel", "Ixmere, Old Town"),
    "categories": ("Gadgets", "Home, Bath & Garden"),
    "carriers": ("InHouse", "Parcelwick", "Unshipped"),
}
DEFAULT_PANEL_FILTERS = {
    "date_range": (dt.date(2023, 7, 15), dt.date(2024, 5, 20)),
    "categories": ("Gadgets", "Apparel", "Home, Bath & Garden"),
    "carriers": ("InHouse", "Parcelwick", "Zephrail", "Unshipped"),
}


def _should_reuse_mart(warehouse: Warehouse, reuse: bool) -> bool:
    return reuse or bool(warehouse.table(MART).notes)


def _get_or_build_mart(
    tables: Marketplace, warehouse: Warehouse, reuse: bool, store: bool
) -> DataFrame:
    """Read or build the mart. Set ``store`` to materialise a new mart that is read repeatedly."""
    if _should_reuse_mart(warehouse, reuse):
        return read_mart(warehouse)
    return publish_mart(tables, warehouse) if store else whole_mart(tables)


def mart_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_mart: bool = False,
    filters: Mapping[str, Any] = DEFAULT_FILTERS,
) -> DataFrame:
    """Publish the mart and return the orders in it that match ``filters``."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return dashboard.mart_slice(
        _get_or_build_mart(tables, warehouse, reuse_mart, store=True), **filters
    )


def adhoc_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: Mapping[str, Any] = DEFAULT_PANEL_FILTERS,
    metric: str = "repeat_rate",
    breakdown: str = "city",
    panels: Sequence[str] = saved_views.PANELS,
) -> DataFrame:
    """Compute dashboard ``panels`` (all by default) for the given filters, metric and breakdown.

    Panels are computed solely from the mart in ``output_dir``, which is built only if missing.
    """
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart = _get_or_build_mart(
        tables, warehouse, reuse=warehouse.table(MART).exists, store=True
    )
    return saved_views.slice_panels(
        dashboard.mart_slice(mart, **filters), metric, breakdown, panels
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_mart: bool = False,
) -> DataFrame:
    """Publish the mart, then the KPIs, monthly series and breakdown for each saved view."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart = _get_or_build_mart(tables, warehouse, reuse_mart, store=True)
    return warehouse.publish(
        "dashboard_panels", saved_views.view_panels(mart, tables.views)
    )


def slice_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_mart: bool = False,
) -> DataFrame:
    """Publish the mart, then the insights for each saved view."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart = _get_or_build_mart(tables, warehouse, reuse_mart, store=True)
    return warehouse.publish(
        "dashboard_insights", saved_views.view_insights(mart, tables.views)
    )


def metric_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_mart: bool = False,
) -> DataFrame:
    """Publish a cube of the four metrics over month, city, category and carrier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart = _get_or_build_mart(tables, warehouse, reuse_mart, store=False)
    # Counting an unmaterialised mart would execute its joins, so count the source orders instead.
    orders = mart if _should_reuse_mart(warehouse, reuse_mart) else tables.orders
    return warehouse.publish("metric_cube", dashboard.metric_cube(mart, orders.count()))


def approx_view_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_mart: bool = False,
) -> DataFrame:
    """Publish customer sketches and estimate distinct customers per saved view from them alone."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mart = _get_or_build_mart(tables, warehouse, reuse_mart, store=False)
    sketches = warehouse.publish(
        "customer_sketches", saved_views.customer_sketches(mart)
    )
    return saved_views.approx_view_customers(sketches, tables.views)
