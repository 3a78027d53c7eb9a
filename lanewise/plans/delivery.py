"""Delivery reports over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import delivery, lead_times, seller_lanes
from lanewise.sources.marketplace import Marketplace

# Default carrier columns for the pivot table.
MAIN_CARRIERS = ("InHouse", "Parcelwick", "Zephrail", "Quillhaul")


def delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate of completed shipments per carrier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.delay_by_carrier(tables.shipments)


def delay_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate of completed shipments per destination."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.delay_by_city(tables.shipments)


def delay_city_carrier_pivot(
    spark: SparkSession, data_dir: str, carriers: Sequence[str] = MAIN_CARRIERS
) -> DataFrame:
    """Compute the late percentage per destination, pivoted on ``carriers``."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.delay_city_carrier_pivot(tables.shipments, carriers)


def seller_lane_performance(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = seller_lanes.MIN_SELLER_LANE_ORDERS,
) -> DataFrame:
    """Compute volume, GMV, late rate and mean delay per seller and lane."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return seller_lanes.seller_lane_performance(
        tables.items, tables.orders, tables.shipments, min_orders=min_orders
    )


def seller_lane_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the seller and lane groups that meet each minimum-order threshold."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return seller_lanes.seller_lane_threshold_sweep(
        tables.items, tables.orders, tables.shipments
    )


def not_on_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped orders that are not on time, with the customer's city."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.not_on_time_orders(
        tables.orders, tables.customers, tables.shipments
    )


def lane_hotspots(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_LANE_ORDERS
) -> DataFrame:
    """Compare underperforming lanes with the baseline of the other third-party lanes."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.lane_hotspots(tables.shipments, min_orders=min_orders)


def own_fleet_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each third-party carrier's late rate as a multiple of the in-house fleet's."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.own_fleet_gap(tables.shipments)


def carrier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destinations that each carrier serves."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.carrier_coverage(tables.shipments)


def delayed_gmv_by_lane_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GMV delivered late per lane and category."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.delayed_gmv_by_lane_category(
        tables.items, tables.products, tables.shipments
    )


def lane_reassignment_gain(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_LANE_ORDERS
) -> DataFrame:
    """Estimate delays avoided if a lane matched its city's best carrier or the in-house fleet."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.lane_reassignment_gain(tables.shipments, min_orders=min_orders)


def lane_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's late rate over a trailing 28-day window."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.lane_rolling_delay(tables.shipments)


def promise_tier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per carrier and promised delivery tier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return lead_times.promise_tier_delay(tables.orders, tables.shipments)


def daily_overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue shipments per carrier and day."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return lead_times.daily_overdue_backlog(tables.orders, tables.shipments)


def approx_lane_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order-to-delivery hours per lane."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return lead_times.approx_lane_delivery_percentiles(tables.orders, tables.shipments)


def own_fleet_like_for_like(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_LANE_ORDERS
) -> DataFrame:
    """Compare each third-party carrier with the in-house fleet in destinations that both serve."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.own_fleet_like_for_like(tables.shipments, min_orders=min_orders)


def gmv_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-transit orders with the delayed GMV that expediting each could avoid."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery.gmv_at_risk(
        tables.orders, tables.items, tables.products, tables.shipments
    )
