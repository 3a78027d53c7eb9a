"""Tests for the order mart, mart slices and dashboard metrics."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from lanewise import Warehouse, cli
from lanewise.functions.literals import create_small_df
from lanewise.jobs.dashboard import approx_view_customers
from lanewise.jobs.mart import publish_mart, read_mart
from lanewise.operators import dashboard, saved_views
from lanewise.sources.schemas import DASHBOARD_VIEWS
from lanewise.sql_checks import check_sql
from tests.comparing import connect_duckdb, rows
from tests.marketplaces import day

JANUARY = (day("2025-01-01"), day("2025-01-31"))


@pytest.fixture(scope="module")
def store(spark, shop) -> Warehouse:
    warehouse = Warehouse(spark)
    publish_mart(shop, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def mart(store):
    return read_mart(store)


def order_ids(df) -> list[int]:
    return sorted(row[0] for row in rows(df, "order_id"))


def test_mart_fills_missing_labels_and_breaks_category_ties(mart):
    actual = {
        row[0]: row[1:] for row in rows(mart, "order_id", "category", "carrier", "gmv")
    }
    assert actual[103] == ("Books", "Parcelwick", 100)
    assert actual[106] == ("Gadgets", "Unshipped", 500)
    assert actual[108] == ("Unknown", "Zephrail", 0)


def test_slice_includes_end_date_and_preserves_lifetime_flags(mart):
    january_df = dashboard.mart_slice(mart, JANUARY)
    assert order_ids(january_df) == [101, 103, 105, 106]
    assert rows(dashboard.metric_by_month(january_df, ["repeat_rate"])) == [
        ("2025-01-01", 2 / 3)
    ]


@pytest.mark.parametrize(
    ("filters", "orders"),
    [
        ({}, 11),
        ({"date_range": JANUARY[:1]}, 11),
        ({"date_range": (None, JANUARY[1])}, 11),
        ({"date_range": JANUARY[::-1]}, 0),
        ({"cities": []}, 0),
        ({"cities": ["alpha"]}, 0),
        ({"cities": ["Alpha", "Alpha", None], "carriers": ["InHouse"]}, 2),
    ],
)
def test_omitted_filters_match_all_rows_and_empty_filters_match_none(
    mart, filters, orders
):
    assert dashboard.mart_slice(mart, **filters).count() == orders


def test_slice_uses_partition_pruning_and_predicate_pushdown(mart, capsys):
    dashboard.mart_slice(mart, JANUARY, cities=["Alpha", "Beta"]).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    plan = dict(line.split(": ", 1) for line in lines if ": " in line)
    assert ">= 2025-01-01" in plan["PartitionFilters"]
    assert (
        "In(city" in plan["PushedFilters"]
        and "LessThan(created_at" in plan["PushedFilters"]
    )


def test_kpi_summary(mart):
    assert rows(dashboard.kpi_summary(mart)) == [
        (Decimal("1505.50"), 11, 0.625, 0.75, "₹0.00 Cr", "11", "62.5%", "75.0%")
    ]


def test_carrier_without_outcomes_is_zero_in_breakdown_and_excluded_from_ranking(mart):
    breakdown_df = dashboard.metric_breakdown(mart, ["delayed_order_rate"], ["carrier"])
    assert rows(breakdown_df, "value", "delayed_order_rate") == [
        ("Parcelwick", 1.0),
        ("Zephrail", 0.5),
        ("InHouse", 0.0),
        ("Quillhaul", 0.0),
        ("Unshipped", 0.0),
    ]
    ranking_df = dashboard.delay_ranking(mart, ["carrier"])
    assert rows(ranking_df, "value", "rank") == [
        ("Parcelwick", 1),
        ("Zephrail", 2),
        ("InHouse", 3),
    ]


def test_category_ranking_uses_order_level_gmv(mart):
    assert rows(dashboard.category_ranking(mart), "category", "gmv") == [
        ("Gadgets", Decimal("1310.50")),
        ("Books", Decimal("195.00")),
        ("Unknown", 0),
    ]


def test_filter_options_are_sorted(mart):
    options = rows(dashboard.filter_options(mart))
    assert len(options) == 10 and options == sorted(options)


def test_rejects_unknown_metric(mart):
    with pytest.raises(ValueError, match="margin"):
        dashboard.metric_by_month(mart, ["margin"])


def test_view_insights_are_omitted_without_supporting_data(spark, mart):
    carrier_filters = {1: None, 2: ["Unshipped"], 3: []}
    views = [
        (n, None, None, None, None, carriers, "GMV", "city")
        for n, carriers in carrier_filters.items()
    ]
    insights_df = saved_views.view_insights(
        mart, create_small_df(spark, views, DASHBOARD_VIEWS.toDDL())
    )
    assert sorted(rows(insights_df, "view_id", "position", "text")) == [
        (1, 1, "GMV in this view is ₹0.00 Cr across 11 orders."),
        (1, 2, "Gadgets is the biggest category by GMV (87% here)."),
        (1, 3, "Worst carrier: Parcelwick at 100% delayed; best: InHouse at 0%."),
        (1, 4, "Worst city for delays: Beta (75% late)."),
        (1, 5, "Overall repeat rate here is 75.0%."),
        (2, 1, "GMV in this view is ₹0.00 Cr across 1 orders."),
        (2, 2, "Gadgets is the biggest category by GMV (100% here)."),
        (2, 5, "Overall repeat rate here is 0.0%."),
    ]


def test_slice_insights(mart):
    insights_df = saved_views.slice_insights(dashboard.mart_slice(mart, JANUARY))
    assert rows(insights_df)[-1] == (5, "repeat", "Overall repeat rate here is 66.7%.")
    assert saved_views.slice_insights(dashboard.mart_slice(mart, cities=[])).isEmpty()


def test_cli_slices_stored_mart_without_rebuilding(store, capsys):
    filters = '{"date_range": ["2025-01-01", "2025-01-31"], "cities": ["Beta"]}'
    cli.main(
        [
            "mart_slice",
            "no-such-folder",
            store.path,
            "--reuse-mart",
            "--filters",
            filters,
        ]
    )
    assert sorted(re.findall(r"^\|(\d+)", capsys.readouterr().out, re.MULTILINE)) == [
        "105",
        "106",
    ]


def test_slice_of_cached_mart_uses_in_memory_scan(store, capsys):
    cached_df = read_mart(store, cache=True)
    dashboard.mart_slice(cached_df, JANUARY).explain()
    cached_df.unpersist()
    assert "InMemoryTableScan" in capsys.readouterr().out


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_approx_view_customers_matches_exact_counts_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cursor = connect_duckdb(data_dir).execute(
        "SELECT view_id, orders, customers, round(customers * repeat_rate) FROM dashboard_views "
        f"LEFT JOIN (FROM ({check_sql('view_metrics')}) WHERE dimension = 'whole_view') "
        "USING (view_id)"
    )
    expected = {
        view_id: [count or 0 for count in counts]
        for view_id, *counts in cursor.fetchall()
    }
    estimates = rows(approx_view_customers(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(expected)
    for view_id, orders, customers, repeat_customers, repeat_rate in estimates:
        assert orders == expected[view_id][0]
        assert [customers, repeat_customers] == pytest.approx(
            expected[view_id][1:], rel=0.03, abs=1
        )
        assert repeat_customers <= customers and repeat_rate == repeat_customers / max(
            customers, 1
        )
