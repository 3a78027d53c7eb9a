"""Tests for the follow-up reports, using hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import col, lit

from lanewise import Marketplace
from lanewise.operators import (
    dashboard,
    delivery,
    findings,
    first_orders,
    lead_times,
    quality,
)
from lanewise.plans import retention
from lanewise.plans.dashboard import whole_mart
from tests.comparing import rows
from tests.marketplaces import (
    parse_timestamp,
    build_small_marketplace,
    day,
    write_tables,
)


def build_marketplace_with_rows(
    spark, data_dir, **extra_rows: list[tuple]
) -> Marketplace:
    tables = {
        name: records + extra_rows.get(name, [])
        for name, records in build_small_marketplace().items()
    }
    return Marketplace.from_parquet(spark, write_tables(data_dir, tables))


def test_cohort_retention_includes_inactive_months(spark, shop_dir):
    assert sorted(rows(retention.cohort_retention(spark, shop_dir))) == [
        *[
            ("2025-01-01", month_offset, 3, active, active / 3)
            for month_offset, active in enumerate([3, 0, 0, 3])
        ],
        *[
            ("2025-02-01", month_offset, 1, active, active)
            for month_offset, active in enumerate([1, 0, 0])
        ],
    ]


def test_growth_accounting_tracks_lapsed_spend_and_reactivations(spark, shop_dir):
    assert sorted(rows(retention.customer_growth_accounting(spark, shop_dir))) == [
        ("2025-01-01", "new", 3, Decimal("1020.50")),
        ("2025-02-01", "lapsed", 3, Decimal("1020.50")),
        ("2025-02-01", "new", 1, 30),
        ("2025-03-01", "lapsed", 1, 30),
        ("2025-04-01", "reactivated", 3, 455),
    ]


def test_repeat_curve_rounds_days_up_and_censors_short_histories(shop):
    assert sorted(
        rows(first_orders.time_to_repeat_curve(shop.orders, shop.shipments))
    ) == [
        ("Delayed", 17, 2, 1, 0.5),
        ("Delayed", 91, 1, 1, 1.0),
        ("OnTime", 90, 1, 1, 1.0),
    ]


def test_repeat_gap_groups_by_main_category_of_first_order(shop):
    gaps_df = first_orders.repeat_gap_by_first_category(
        shop.orders, shop.shipments, shop.items, shop.products
    )
    # Books and Gadgets tie in order 103, and its customer misses the repeat window by one second.
    assert sorted(rows(gaps_df)) == [
        ("Books", 1, 1, 0.0, 0.0, 0.0, 0.0),
        ("Gadgets", 1, 1, 1.0, 1.0, 0.0, 0.0),
    ]


def test_shipment_is_overdue_on_promised_date_and_leaves_backlog_on_delivery_date(shop):
    backlog_df = lead_times.daily_overdue_backlog(shop.orders, shop.shipments)
    assert sorted(rows(backlog_df.filter("carrier = 'Zephrail'").drop("carrier"))) == [
        (day("2025-02-10"), 2, 0),
        (day("2025-02-11"), 2, 0),
        (day("2025-02-12"), 1, 0),
        (day("2025-02-13"), 1, 1),
    ]


def test_lane_reassignment_gain_for_best_carrier_and_own_fleet(shop):
    assert sorted(
        rows(delivery.lane_reassignment_gain(shop.shipments, min_orders=1))
    ) == [
        ("InHouse", "Alpha", 2, 0, "InHouse", 0, 0),
        ("Parcelwick", "Alpha", 1, 1, "InHouse", 1, 1),
        ("Parcelwick", "Beta", 3, 3, "Zephrail", 1.5, 3),
        ("Zephrail", "Beta", 2, 1, "Zephrail", 0, 1),
    ]


def test_rolling_delay_rate_uses_28_day_window(shop):
    rolling_df = delivery.lane_rolling_delay(shop.shipments).filter(
        "ship_to_city = 'Beta'"
    )
    assert sorted(
        rows(rolling_df, "delivery_date", "delivered_28d", "delayed_rate_28d")
    ) == [
        (day("2025-01-23"), 1, 1.0),
        (day("2025-02-12"), 1, 0.0),
        (day("2025-02-14"), 2, 0.5),
        (day("2025-04-07"), 1, 1.0),
        (day("2025-04-23"), 2, 1.0),
    ]


def test_promise_tiers_report_both_delay_definitions_and_lead_times(shop):
    assert sorted(rows(lead_times.promise_tier_delay(shop.orders, shop.shipments))) == [
        ("InHouse", 2, 1, 0, 0, 1, 1),
        ("InHouse", 5, 1, 0, 0, 4, 4),
        ("Parcelwick", 2, 1, 1, 1, 8, 8),
        ("Parcelwick", 3, 3, 3, 1, 3, 6),
        ("Zephrail", 3, 2, 1, 1, 2, 4),
    ]


def test_cube_counts_distinct_customers_in_each_rollup(shop):
    cube = {row[:4]: row[4:] for row in rows(dashboard.metric_cube(whole_mart(shop)))}
    assert cube[None, None, None, None] == (Decimal("1505.50"), 11, 5 / 8, 3 / 4)
    assert cube[None, "Beta", None, None] == (970, 6, 3 / 4, 1 / 2)
    assert cube["2025-01-01", None, "Gadgets", None] == (
        Decimal("920.50"),
        3,
        1 / 2,
        1 / 2,
    )


def test_cube_partition_count_scales_with_order_count(shop, capsys):
    for order_count, num_partitions in ((10**9, 4_000), (10**10, 40_000)):
        dashboard.metric_cube(whole_mart(shop), order_count).explain()
        assert f", {num_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_expected_late_gmv_is_computed_only_for_open_orders(spark, tmp_path):
    in_transit = [
        (order_id, order_id, "Zephrail", "Beta", None, "InTransit")
        for order_id in (106, 111, 112, 999)
    ]
    duplicate_late_row = build_small_marketplace()["shipments"][6]
    order_without_items = (112, 1, parse_timestamp("2025-04-25"), "Placed", None, None)
    marketplace = build_marketplace_with_rows(
        spark,
        tmp_path,
        shipments=[*in_transit, duplicate_late_row],
        market_orders=[order_without_items],
    )
    at_risk_df = delivery.gmv_at_risk(
        marketplace.orders,
        marketplace.items,
        marketplace.products,
        marketplace.shipments,
    )
    actual = rows(
        at_risk_df, "order_id", "gmv", "state", "late_chance", "expected_late_gmv"
    )
    assert sorted(actual) == [
        (106, 500, "closed", None, None),
        (109, 80, "overdue", 1.0, None),
        (111, 25, "open", 0.5, 12.5),
        (112, 0, "open", 0.5, 0.0),
        (999, 0, "unknown", None, None),
    ]


def test_city_with_few_own_fleet_deliveries_is_included_and_flagged(shop):
    comparison_df = delivery.own_fleet_like_for_like(shop.shipments)
    assert rows(comparison_df) == [("Parcelwick", 1, 1, 1, 1, 0.0, None)]


def test_label_variants_include_seller_cities(spark, tmp_path):
    marketplace = build_marketplace_with_rows(
        spark, tmp_path, sellers=[(3, "Three", "Alpha"), (4, "Four", "ALPHA ")]
    )
    variants_df = quality.label_variants(marketplace.base_tables())
    assert rows(variants_df) == [("sellers", "city", "ALPHA ", 1, "Alpha")]


def get_findings_by_subject(marketplace: Marketplace, section: str) -> dict[str, str]:
    report_df = findings.findings_report(
        marketplace.orders,
        marketplace.customers,
        marketplace.items,
        marketplace.products,
        marketplace.shipments,
    )
    return dict(rows(report_df.filter(col("section") == section), "subject", "finding"))


def test_reports_no_broken_lanes_when_all_shipments_are_on_time(spark, tmp_path):
    marketplace = build_marketplace_with_rows(
        spark, tmp_path, shipments=build_small_marketplace()["shipments"] * 20
    )
    on_time_marketplace = marketplace.replacing(
        shipments=marketplace.shipments.withColumn("delivery_status", lit("OnTime"))
    )
    (overview,) = get_findings_by_subject(on_time_marketplace, "Broken lanes").values()
    assert overview.startswith("0 of 4 lanes")


def test_low_volume_carrier_is_reported_with_sample_size_caveat(spark, tmp_path):
    late_row = (20, 101, "InHouse", "Alpha", parse_timestamp("2025-01-09"), "Late_5p")
    assert get_findings_by_subject(
        build_marketplace_with_rows(spark, tmp_path, shipments=[late_row]), "Own fleet"
    )["Zephrail"] == (
        "Zephrail is late on 50.0% of deliveries, 1.50 times the own fleet's 33.3%. "
        "With a sample of only 2, that is uncertain."
    )
