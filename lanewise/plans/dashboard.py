"""Queries for individual dashboard panels.

If the data directory contains a materialised mart, a panel reads only that table. Otherwise it
builds only the mart columns it needs from the source tables. ``filters`` are passed to
``dashboard.mart_slice``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import dashboard, mart
from lanewise.operators.metrics import ALL_METRICS
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse

MART = "order_mart"

Filters = Mapping[str, Any] | None


def whole_mart(tables: Marketplace) -> DataFrame:
    """Build the full order mart from the marketplace tables without materialising it."""
    return mart.order_mart(
        tables.orders, tables.customers, tables.items, tables.products, tables.shipments
    )


def _load_mart_slice(
    spark: SparkSession,
    data_dir: str,
    filters: Filters,
    build: Callable[[Marketplace], DataFrame],
) -> DataFrame:
    if (
        isinstance(data_dir, str)
        and (mart_table := Warehouse(spark, data_dir).table(MART)).exists
    ):
        mart_df = mart_table.read()
    else:
        mart_df = (whole_mart if filters else build)(
            Marketplace.from_parquet(spark, data_dir)
        )
    return dashboard.mart_slice(mart_df, **filters or {})


def _aggregated_mart(tables: Marketplace, kept: Sequence[str] = ()) -> DataFrame:
    return mart.build_aggregated_mart(
        tables.orders, tables.customers, tables.items, tables.shipments, *kept
    )


def _orders_with_city(tables: Marketplace) -> DataFrame:
    cities = mart.customer_cities(tables.customers)
    return mart.with_customer(mart.select_order_columns(tables.orders), cities)


def _order_times(tables: Marketplace) -> DataFrame:
    return mart.first_and_last_orders(tables.orders, tables.customers)


def _orders_with_basket(tables: Marketplace) -> DataFrame:
    return mart.with_basket(_orders_with_city(tables), tables.items, tables.products)


def _orders_with_shipment(tables: Marketplace) -> DataFrame:
    return mart.with_shipment(_orders_with_city(tables), tables.shipments)


def _orders_with_basket_and_shipment(tables: Marketplace) -> DataFrame:
    return mart.with_shipment(_orders_with_basket(tables), tables.shipments)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates for the date filter."""
    return dashboard.date_bounds(_load_mart_slice(spark, data_dir, None, _order_times))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, categories and carriers available as filter values."""
    return dashboard.filter_options(
        _load_mart_slice(spark, data_dir, None, _orders_with_basket_and_shipment)
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, filters: Filters = None
) -> DataFrame:
    """Return the four KPIs as raw and formatted values."""
    return dashboard.kpi_summary(
        _load_mart_slice(spark, data_dir, filters, _aggregated_mart)
    )


def metric_by_month(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Compute the selected metrics (all four by default) per order month."""
    mart_df = _load_mart_slice(
        spark, data_dir, filters, partial(_aggregated_mart, kept=["month"])
    )
    return dashboard.metric_by_month(mart_df, metrics)


def metric_breakdown(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = None,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Compute the selected metrics (all four by default) per customer city and per carrier."""
    mart_df = _load_mart_slice(
        spark, data_dir, filters, partial(_aggregated_mart, kept=["carrier"])
    )
    return dashboard.metric_breakdown(mart_df, metrics)


def delay_ranking(
    spark: SparkSession, data_dir: str, filters: Filters = None
) -> DataFrame:
    """Rank carriers and customer cities by late rate, highest first."""
    return dashboard.delay_ranking(
        _load_mart_slice(spark, data_dir, filters, _orders_with_shipment)
    )


def category_ranking(
    spark: SparkSession, data_dir: str, filters: Filters = None
) -> DataFrame:
    """Rank categories by GMV, attributing each order's full GMV to its main category."""
    return dashboard.category_ranking(
        _load_mart_slice(spark, data_dir, filters, _orders_with_basket)
    )
