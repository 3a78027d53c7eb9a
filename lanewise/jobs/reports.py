"""Jobs that publish the data quality, exploration and business reports.

Each job returns a row count and a control total per report. Both are computed from the written
table, so they reflect what consumers will read. A rerun overwrites the reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from lanewise.functions.relational import union_all
from lanewise.operators import (
    delivery,
    first_orders,
    quality,
    retention,
    sales,
    seller_lanes,
)
from lanewise.plans.delivery import MAIN_CARRIERS
from lanewise.session import run_concurrently
from lanewise.sources.catalog import register_order_gmv
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.warehouse import Warehouse


class Report(NamedTuple):
    """An operator bound to its inputs, and the aggregate expression for its control total.

    The report is stored under the operator's name.
    """

    build: partial[DataFrame]
    control_total: Column

    @property
    def name(self) -> str:
        return self.build.func.__name__


def _summarise_report(name: str, df: DataFrame, control_total: Column) -> DataFrame:
    return df.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        zeroifnull(control_total).cast("long").alias("control_total"),
    )


def publish_reports(reports: Sequence[Report], warehouse: Warehouse) -> DataFrame:
    """Publish the reports concurrently and return one summary row per report."""

    def publish(report: Report) -> DataFrame:
        published = warehouse.publish(report.name, report.build())
        return _summarise_report(report.name, published, report.control_total)

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(publish, report) for report in reports]
        )
    )


def publish_quality_reports(tables: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Publish the seven data quality checks that precede any analysis."""
    orders = tables.orders
    items = tables.items
    shipments = tables.shipments
    reports = [
        Report(partial(quality.order_status_mix, orders), F.sum("orders")),
        Report(partial(quality.gmv_fee_totals, items), lit(0)),
        Report(partial(quality.shipments_per_order, shipments), F.sum("num_orders")),
        Report(partial(quality.unshipped_by_status, orders, shipments), F.sum("n")),
        Report(
            partial(quality.delivery_status_profile, shipments),
            F.sum("missing_delivered_date"),
        ),
        Report(
            partial(quality.delay_definition_gap, orders, shipments),
            F.sum("delivered_orders"),
        ),
        Report(partial(quality.promise_tiers, orders), F.sum("n")),
    ]
    return publish_reports(reports, warehouse)


def publish_exploration_reports(
    tables: Marketplace, warehouse: Warehouse, carriers: Sequence[str] = MAIN_CARRIERS
) -> DataFrame:
    """Publish the seven reports on GMV, active customers, repeat rate and delays."""
    orders = tables.orders
    items = tables.items
    shipments = tables.shipments
    customers = tables.customers
    products = tables.products
    reports = [
        Report(
            partial(
                sales.monthly_gmv_city_category, items, orders, customers, products
            ),
            F.sum("gmv"),
        ),
        Report(partial(sales.category_gmv_share, items, products), F.sum("gmv")),
        Report(
            partial(sales.monthly_orders_customers, orders),
            F.sum("unique_active_customers"),
        ),
        Report(
            partial(retention.monthly_repeat_rate, orders), F.sum("repeat_customers")
        ),
        Report(partial(delivery.delay_by_carrier, shipments), F.sum("delayed_orders")),
        Report(partial(delivery.delay_by_city, shipments), F.sum("delivered_orders")),
        Report(
            partial(delivery.delay_city_carrier_pivot, shipments, carriers),
            F.sum(f"{carriers[0].lower()}_pct"),
        ),
    ]
    return publish_reports(reports, warehouse)


def publish_business_reports(tables: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Register ``v_order_gmv`` and publish city, first-order, seller and not-on-time reports."""
    orders = tables.orders
    items = tables.items
    shipments = tables.shipments
    customers = tables.customers
    view_summary = _summarise_report(
        "order_gmv", register_order_gmv(items), F.sum("line_items")
    )
    reports = [
        Report(
            partial(retention.city_month_scorecard, orders, customers, items),
            F.sum("gmv"),
        ),
        Report(
            partial(first_orders.first_order_delay_repeat, orders, shipments),
            F.sum("repeated_customers"),
        ),
        Report(
            partial(seller_lanes.seller_lane_performance, items, orders, shipments),
            F.sum("delayed_gmv"),
        ),
        Report(
            partial(delivery.not_on_time_orders, orders, customers, shipments),
            count("delivered_at"),
        ),
    ]
    return view_summary.unionByName(publish_reports(reports, warehouse))


def quality_overview_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input columns, then run and publish the data quality reports."""
    tables = Marketplace.checked(
        spark, data_dir, ["market_orders", "order_items", "shipments"]
    )
    return publish_quality_reports(tables, Warehouse(spark, output_dir))


def exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input columns, then run and publish the exploratory reports."""
    inputs = ["market_orders", "customers", "order_items", "products", "shipments"]
    tables = Marketplace.checked(spark, data_dir, inputs)
    return publish_exploration_reports(tables, Warehouse(spark, output_dir))


def business_questions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input columns, then run and publish the business reports."""
    inputs = ["market_orders", "customers", "order_items", "shipments"]
    tables = Marketplace.checked(spark, data_dir, inputs)
    return publish_business_reports(tables, Warehouse(spark, output_dir))
