"""Test that jobs reuse stored outputs and that incremental updates skip unneeded inputs."""

from __future__ import annotations

from pathlib import Path

import pytest

from lanewise import Marketplace, cli
from lanewise.catalogue import commands
from lanewise.jobs import cleaning, history
from lanewise.jobs.dashboard import adhoc_dashboard, dashboard_refresh
from lanewise.jobs.mart import MART, publish_mart
from lanewise.jobs.mart_refresh import refresh_mart
from lanewise.jobs.order_updates import orders_upsert
from lanewise.jobs.stored_reports import warehouse_reports
from lanewise.jobs.win_back import customers_to_win_back
from lanewise.plans.dashboard import kpi_summary
from lanewise.sources.schemas import BASE_TABLES, SchemaError
from tests.comparing import rows
from tests.marketplaces import (
    parse_timestamp,
    build_small_marketplace,
    append_parquet_file,
    write_csv_files,
    write_tables,
)

JULY = parse_timestamp("2025-07-01")
CANCELLATION = (
    1,
    102,
    1,
    parse_timestamp("2025-04-01 10:00:00"),
    "Cancelled",
    None,
    0,
    JULY,
    JULY,
)
ARRIVAL = (
    1,
    7,
    109,
    "Quillhaul",
    "Beta",
    parse_timestamp("2025-06-30"),
    "Late_5p",
    JULY,
    JULY,
)


def corrupt_parquet_files(directory: Path, pattern: str) -> None:
    """Corrupt the Parquet files matching `pattern` so that reading them fails the test."""
    files = list(directory.glob(pattern))
    assert files
    for path in files:
        path.write_bytes(b"?" * path.stat().st_size)


@pytest.mark.parametrize(
    "name", ["own_fleet_gap", "order_mart", "stream_lane_delay_alerts"]
)
def test_renamed_column_raises_schema_error_instead_of_reading_nulls(
    spark, shop, tmp_path, name
):
    for table_name, df in shop.base_tables().items():
        renamed_df = df.withColumnRenamed("delivery_status", "grade")
        renamed_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    with pytest.raises(SchemaError, match="delivery_status"):
        commands()[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "feed", "update"),
    [
        ("orders_upsert", "order_updates", CANCELLATION),
        ("stream_shipments_upsert", "shipment_updates", ARRIVAL),
    ],
)
def test_upsert_does_not_read_snapshot(spark, tmp_path, warehouse, name, feed, update):
    data_dir = write_tables(
        tmp_path / "data", build_small_marketplace() | {feed: [update]}
    )
    commands()[name](spark, data_dir, warehouse.path)
    corrupt_parquet_files(Path(warehouse.path), "current_*/write=1-*/*.parquet")
    append_parquet_file(Path(data_dir), feed, [(2, *update[1:])])
    commands()[name](spark, data_dir, warehouse.path)
    (table_dir,) = Path(warehouse.path).glob("current_*")
    assert rows(warehouse.table(table_dir.name).upserted(), "update_id") == [(2,)]


def test_refresh_skips_order_and_item_scans_and_dashboards_preserve_it(
    spark, tmp_path, warehouse
):
    feeds = {"order_updates": [CANCELLATION], "shipment_updates": [ARRIVAL]}
    data_dir = write_tables(tmp_path / "data", build_small_marketplace() | feeds)
    tables = Marketplace.from_parquet(spark, data_dir)
    publish_mart(tables, warehouse)
    for name in ("market_orders", "order_items", "products"):
        corrupt_parquet_files(Path(data_dir), f"{name}.parquet/*.parquet")
    assert sorted(rows(refresh_mart(tables, warehouse), "order_id")) == [
        (101,),
        (102,),
        (109,),
    ]

    dashboard_refresh(spark, data_dir, warehouse.path)
    filters = {"carriers": ["Quillhaul", "Zephrail"]}
    panel_df = adhoc_dashboard(
        spark, data_dir, warehouse.path, filters, panels=["carrier_delay"]
    )
    assert sorted(rows(panel_df, "position", "label", "value")) == [
        (1, "Quillhaul", 1),
        (2, "Zephrail", 0.5),
    ]
    assert warehouse.table(MART).version == 2


@pytest.mark.parametrize(
    "filters", [None, {"cities": ["Avrenhold"], "carriers": ["InHouse"]}]
)
def test_stored_mart_kpis_match_source_table_kpis(spark, messy_dir, warehouse, filters):
    publish_mart(Marketplace.from_parquet(spark, messy_dir), warehouse)
    expected = rows(kpi_summary(spark, messy_dir, filters))
    assert (
        expected[0][1] > 0
        and rows(kpi_summary(spark, warehouse.path, filters)) == expected
    )


def test_reports_reuse_ingested_tables_and_accept_options(spark, tmp_path, warehouse):
    input_dir = write_csv_files(tmp_path / "exports", build_small_marketplace())
    overview_df = warehouse_reports(spark, input_dir, warehouse.path)
    assert set(
        rows(overview_df, "carrier", "first_order_delay_status", "group_size", "figure")
    ) == {
        ("InHouse", None, 2, 0),
        ("Parcelwick", None, 1, 100),
        ("Parcelwick", None, 3, 100),
        ("Zephrail", None, 2, 50),
        (None, "OnTime", 2, 0.5),
        (None, "Delayed", 2, 1.0),
    }
    report_options = {
        "sql_view": {"query": "SELECT count(*) AS customers FROM customers"}
    }
    rerun_df = warehouse_reports(
        spark, "no-such-folder", warehouse.path, report_options
    )
    assert rows(rerun_df, "report", "group_size") == [("sql_view", 5)]
    cli.main(
        ["seller_lane_performance", warehouse.path, warehouse.path, "--min-orders", "3"]
    )
    assert [row[:4] for row in rows(warehouse.read("seller_lane_performance"))] == [
        (1, "Parcelwick", "Beta", 3)
    ]
    assert {warehouse.table(name).version for name in BASE_TABLES} == {1}


def test_report_reads_upserted_orders_with_current_option(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", build_small_marketplace() | {"order_updates": [CANCELLATION]}
    )
    orders_upsert(spark, data_dir, warehouse.path)
    cli.main(
        ["order_status_mix", data_dir, warehouse.path, "--current", warehouse.path]
    )
    assert ("Cancelled", 2, 18.2) in rows(warehouse.read("order_status_mix"))


def test_shipment_history_supports_point_in_time_queries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, build_small_marketplace() | {"shipment_updates": [ARRIVAL]}
    )
    history_df = history.shipment_history(spark, data_dir)
    before = sorted(
        rows(
            history.shipments_as_of(history_df, parse_timestamp("2025-06-30 23:59:59"))
        )
    )
    assert before == build_small_marketplace()["shipments"]
    assert set(rows(history.shipments_as_of(history_df, JULY))) ^ set(before) == {
        before[7],
        ARRIVAL[1:7],
    }


def test_cleaning_logs_removed_rows_and_is_idempotent(spark, messy_dir, warehouse):
    log_df = cleaning.clean_tables_job(spark, messy_dir, warehouse.path)
    removed_df = warehouse.read(f"{cleaning.REMOVED}/shipments")
    assert sorted(rows(removed_df, "shipment_id", "reason")) == sorted(
        rows(
            log_df.filter("table_name = 'shipments' AND removed_rows > 0"),
            "record_id",
            "action",
        )
    )
    assert not rows(
        cleaning.clean_tables_job(spark, f"{warehouse.path}/{cleaning.CLEANED}")
    )


def test_win_back_selects_only_customers_who_churned_after_hotspot_delay(
    spark, tmp_path
):
    tables = build_small_marketplace()
    tables["shipments"] += tables["shipments"][:1] * 2
    tables["market_orders"].append(
        (112, 1, parse_timestamp("2025-04-08"), "Placed", None, None)
    )
    shop = Marketplace.from_parquet(spark, write_tables(tmp_path, tables))
    result_df = customers_to_win_back(
        shop.orders, shop.shipments, shop.items, min_orders=2
    )
    assert rows(result_df) == [
        (3, 110, "Parcelwick", "Beta", parse_timestamp("2025-04-23 15:00"), 940, 1)
    ]
