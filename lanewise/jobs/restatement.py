"""Report how order and shipment updates restate previously published metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lanewise.functions.definitions import LANE
from lanewise.functions.relational import union_all
from lanewise.jobs.order_updates import orders_upsert
from lanewise.operators import delivery, first_orders, retention
from lanewise.session import run_concurrently
from lanewise.sources.marketplace import CURRENT_ORDERS, CURRENT_SHIPMENTS, Marketplace
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.shipments import stream_shipments_upsert

RESTATEMENT = "report_restatement"

# Reports to compare: name -> (build function, key columns, measure columns).
_REPORTS = {
    "city_month_scorecard": (
        lambda tables: retention.city_month_scorecard(
            tables.orders, tables.customers, tables.items
        ),
        ("month", "city"),
        ("gmv", "number_of_orders", "unique_customers", "repeat_purchase_rate"),
    ),
    "lane_hotspots": (
        lambda tables: delivery.lane_hotspots(tables.shipments),
        LANE,
        ("delivered_orders", "delayed_pct", "is_hotspot"),
    ),
    "first_order_delay_repeat": (
        lambda tables: first_orders.first_order_delay_repeat(
            tables.orders, tables.shipments
        ),
        (first_orders.DELAY_STATUS_COLUMN,),
        ("customers", "repeat_rate_90d"),
    ),
}


def restated(
    earlier: DataFrame,
    current: DataFrame,
    keys: tuple[str, ...],
    measures: tuple[str, ...],
) -> DataFrame:
    """Compare two versions of a report, returning one row per key and measure. Null keys match."""
    key_columns = [*map(col, keys), lit(None).cast("string")][:2]

    def unpivot_measures(report: DataFrame, version: str) -> DataFrame:
        selected = report.select(
            *key_columns, *[col(name).cast("double") for name in measures]
        )
        renamed = selected.toDF("key_1", "key_2", *measures)
        unpivoted = renamed.unpivot(
            ["key_1", "key_2"], list(measures), "measure", f"{version}_value"
        )
        return unpivoted.withColumn(version, lit(True))

    change_type = (
        when(count("earlier") == 0, "added")
        .when(count("current") == 0, "removed")
        .when(F.max("earlier_value").eqNullSafe(F.max("current_value")), "unchanged")
        .otherwise("restated")
    )
    values = [F.max(name).alias(name) for name in ("earlier_value", "current_value")]
    combined = union_all(
        [unpivot_measures(earlier, "earlier"), unpivot_measures(current, "current")]
    )
    return combined.groupBy("key_1", "key_2", "measure").agg(
        *values, change_type.alias("change_type")
    )


def report_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish three reports on current orders and shipments, and their diff against the snapshot.

    The current tables are read from ``output_dir``. Any table that has had no updates applied yet
    is brought up to date first.
    """
    snapshot = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    upsert_jobs = {
        CURRENT_ORDERS: orders_upsert,
        CURRENT_SHIPMENTS: stream_shipments_upsert,
    }
    for name, upsert in upsert_jobs.items():
        if not warehouse.table(name).notes:
            upsert(spark, data_dir, warehouse.path)
    # The current shipments have no duplicate rows. Deduplicate the snapshot too, so that removing
    # duplicates is not reported as a restatement.
    earlier = snapshot.replacing(shipments=snapshot.shipments.distinct())
    current = snapshot.replacing(
        market_orders=warehouse.read(CURRENT_ORDERS),
        shipments=warehouse.read(CURRENT_SHIPMENTS),
    )

    def compare(name: str) -> DataFrame:
        build_report, keys, measures = _REPORTS[name]
        published = warehouse.publish(f"current_reports/{name}", build_report(current))
        comparison = restated(build_report(earlier), published, keys, measures)
        return comparison.select(lit(name).alias("report"), "*")

    comparisons = run_concurrently(spark, [partial(compare, name) for name in _REPORTS])
    return warehouse.publish(RESTATEMENT, union_all(comparisons))
