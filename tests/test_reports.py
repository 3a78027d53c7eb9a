"""Test quality, sales, delivery and retention reports against hand-computed rows and ordering."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise import Marketplace
from lanewise.operators import (
    delivery,
    first_orders,
    quality,
    retention,
    sales,
    seller_lanes,
)
from lanewise.plans.dashboard import whole_mart
from lanewise.plans.delivery import MAIN_CARRIERS
from tests.comparing import rows


def test_status_mix_breaks_ties_by_name(shop):
    assert rows(quality.order_status_mix(shop.orders)) == [
        ("Delivered", 7, 63.6),
        ("Shipped", 2, 18.2),
        ("Cancelled", 1, 9.1),
        ("Returned", 1, 9.1),
    ]


def test_only_cancelled_order_is_unshipped(shop):
    assert rows(quality.unshipped_by_status(shop.orders, shop.shipments)) == [
        ("Cancelled", 1)
    ]


def test_profiles_are_sorted(shop):
    assert rows(quality.delivery_status_profile(shop.shipments))[:3] == [
        ("Late_1_2d", 3, 0),
        ("OnTime", 3, 0),
        ("InTransit", 1, 1),
    ]
    assert rows(quality.promise_tiers(shop.orders)) == [
        (2, 1, 2),
        (3, 0, 7),
        (4, 0, 1),
        (5, 0, 1),
    ]


def test_delivery_on_promised_day_is_late_by_status_only(shop):
    assert rows(quality.delay_definition_gap(shop.orders, shop.shipments)) == [
        (8, 62.5, 37.5)
    ]
    timings_df = quality.delivery_vs_promise(shop.orders, shop.shipments)
    assert sorted(rows(timings_df)) == [("after", 3, 3), ("before", 3, 0), ("on", 2, 2)]


def test_gmv_includes_cancelled_orders_and_groups_by_customer_city(shop):
    gmv_df = sales.monthly_gmv_city_category(
        shop.items, shop.orders, shop.customers, shop.products
    )
    assert rows(gmv_df) == [
        ("2025-01-01", "Alpha", "Books", 71),
        ("2025-01-01", "Alpha", "Gadgets", 150),
        ("2025-01-01", "Beta", "Gadgets", 800),
        ("2025-02-01", "Beta", "Books", 30),
        ("2025-04-01", "Alpha", "Books", 115),
        ("2025-04-01", "Alpha", "Gadgets", 200),
        ("2025-04-01", "Beta", "Gadgets", 140),
    ]


def test_total_gmv_includes_items_with_unmatched_products(shop):
    expected_shares = [("Gadgets", 1290, 85.7), ("Books", 216, 14.3)]
    assert rows(sales.category_gmv_share(shop.items, shop.products)) == expected_shares
    gadgets_df = shop.products.filter("category = 'Gadgets'")
    assert rows(sales.category_gmv_share(shop.items, gadgets_df)) == expected_shares[:1]


def test_take_rate_treats_fee_as_fraction(shop):
    assert rows(sales.take_rate(shop.items)) == [
        (Decimal("1505.50"), Decimal("139.78"), 9.3)
    ]


def test_delay_reports_are_sorted_by_delay_rate_descending(shop):
    assert rows(delivery.delay_by_carrier(shop.shipments)) == [
        ("Parcelwick", 4, 4, 100.0),
        ("Zephrail", 2, 1, 50.0),
        ("InHouse", 2, 0, 0.0),
    ]
    assert rows(delivery.delay_by_city(shop.shipments)) == [
        ("Beta", 5, 80.0),
        ("Alpha", 3, 33.3),
    ]


def test_lane_without_deliveries_is_null_in_pivot(shop):
    assert rows(delivery.delay_city_carrier_pivot(shop.shipments, MAIN_CARRIERS)) == [
        ("Alpha", 0, 100, None, None),
        ("Beta", None, 100, 50, None),
    ]


def test_lane_hotspot_threshold_is_inclusive(shop):
    lanes_df = delivery.lane_hotspots(shop.shipments, factor=1.6, min_orders=2)
    assert rows(lanes_df.filter("is_hotspot")) == [
        ("Parcelwick", "Beta", 3, 100.0, 66.7, True)
    ]


def test_undelivered_shipments_are_not_on_time(shop):
    not_on_time_df = delivery.not_on_time_orders(
        shop.orders, shop.customers, shop.shipments
    )
    assert sorted(row[0] for row in rows(not_on_time_df)) == [
        102,
        103,
        105,
        108,
        109,
        110,
        111,
    ]


def test_seller_lanes_count_distinct_orders_and_include_same_day_delays(shop):
    metrics_df = seller_lanes.seller_lane_performance(
        shop.items, shop.orders, shop.shipments, 2
    )
    assert rows(metrics_df) == [(1, "Parcelwick", "Beta", 3, 580, 580, 1.0, 3.0)]


def test_seller_lanes_are_sorted_by_late_rate_then_delayed_gmv(shop):
    metrics_df = seller_lanes.seller_lane_performance(
        shop.items, shop.orders, shop.shipments, 1
    )
    result = rows(metrics_df, "delayed_order_rate", "delayed_gmv")
    assert len(result) == 7 and result == sorted(result, reverse=True)


def test_repeat_rate_includes_current_month(shop):
    assert rows(retention.monthly_repeat_rate(shop.orders)) == [
        ("2025-01-01", 3, 0, 0.0),
        ("2025-02-01", 1, 1, 1.0),
        ("2025-04-01", 3, 2, 0.6667),
    ]


def test_scorecard_counts_orders_without_items(shop):
    assert rows(
        retention.city_month_scorecard(shop.orders, shop.customers, shop.items)
    ) == [
        ("2025-01-01", "Alpha", 221, 2, 2, 0.0),
        ("2025-01-01", "Beta", 800, 2, 1, 0.0),
        ("2025-02-01", "Beta", 30, 2, 1, 1.0),
        ("2025-04-01", "Alpha", 315, 3, 2, 1.0),
        ("2025-04-01", "Beta", 140, 2, 1, 0.0),
    ]


def test_90_day_repeat_window_excludes_start_and_includes_end(shop):
    customers_df = first_orders.first_and_next_orders(shop.orders, shop.shipments)
    repeats = dict(
        rows(customers_df.select("customer_id", first_orders.repeats_within(90)))
    )
    exactly_90_days = 1
    one_second_past_window = 2
    cancelled_order = 3
    same_timestamp = 4
    assert repeats[exactly_90_days] and repeats[cancelled_order]
    assert not repeats[one_second_past_window] and not repeats[same_timestamp]
    assert rows(first_orders.first_order_delay_repeat(shop.orders, shop.shipments)) == [
        ("Delayed", 2, 1, 0.5),
        ("OnTime", 2, 1, 0.5),
    ]


def test_report_totals_reconcile_across_grains(spark, messy_dir):
    def sum_column(df, column: str):
        return df.agg(F.sum(column)).first()[0]

    tables = Marketplace.from_parquet(spark, messy_dir)
    items = tables.items
    shipments = tables.shipments
    mart = whole_mart(tables)
    orders = tables.orders.join(tables.customers, "customer_id", "left_semi")
    by_city = retention.city_month_scorecard(orders, tables.customers, items)
    by_month = retention.monthly_repeat_rate(orders)
    by_cohort = first_orders.first_order_delay_repeat(orders, shipments)
    by_severity = first_orders.repeat_by_delay_severity(orders, shipments)

    assert sum_column(by_city, "unique_customers") == sum_column(
        by_month, "active_customers"
    )
    assert sum_column(by_city, "number_of_orders") == mart.count()
    assert sum_column(by_cohort, "repeated_customers") == sum_column(
        by_severity, "repeated_customers"
    )
    assert (
        sum_column(sales.category_attribution_gap(items, tables.products), "difference")
        == 0
    )
    assert mart.filter("is_delayed > has_outcome").isEmpty()


def test_reports_support_string_ids(shop):
    def cast_ids_to_string(df):
        id_cols = [name for name in df.columns if name.endswith("_id")]
        return df.withColumns({name: col(name).cast("string") for name in id_cols})

    def get_next_orders(tables):
        return retention.next_order_after_delivery(tables.orders, tables.shipments)

    def get_repeat_rates(tables):
        return first_orders.first_order_delay_repeat(tables.orders, tables.shipments)

    string_id_shop = Marketplace(lambda name: cast_ids_to_string(shop.table(name)))
    for report in (whole_mart, get_next_orders, get_repeat_rates):
        assert sorted(rows(report(string_id_shop))) == sorted(
            rows(cast_ids_to_string(report(shop)))
        )
