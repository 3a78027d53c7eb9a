"""Tests for batch job outputs, idempotent reruns and recovery from failures."""

from __future__ import annotations

from pathlib import Path

import pytest

from lanewise import Marketplace, cli
from lanewise.jobs import mart, refresh, reports
from lanewise.jobs.feeds import find_pending_days
from lanewise.jobs.findings import FINDINGS, findings_report
from lanewise.jobs.mart_refresh import MART_CHANGES, mart_incremental_refresh
from lanewise.jobs.order_updates import CURRENT_ORDERS, orders_upsert
from lanewise.plans.dashboard import whole_mart
from lanewise.sources.catalog import register_views
from lanewise.sources.schemas import SchemaError
from lanewise.sql_checks import check_sql
from tests.comparing import assert_matches_sql, connect_duckdb, rows
from tests.marketplaces import (
    parse_timestamp,
    build_small_marketplace,
    append_parquet_file,
    generate_messy_marketplace,
    write_csv_files,
    write_tables,
)
from tests.sessions import stopped_before_commit


@pytest.mark.parametrize(
    "job",
    [
        reports.quality_overview_job,
        reports.exploration_job,
        reports.business_questions_job,
    ],
)
def test_rerun_overwrites_all_stored_reports(
    spark, shop_dir, messy_dir, warehouse, job
):
    job(spark, shop_dir, warehouse.path)
    for name, *_ in rows(job(spark, messy_dir, warehouse.path)):
        stored_df = (
            spark.table("v_order_gmv") if name == "order_gmv" else warehouse.read(name)
        )
        assert_matches_sql(stored_df, name, messy_dir)


def test_invalid_input_schema_fails_before_any_write(spark, shop, tmp_path, warehouse):
    shop.orders.write.parquet(str(tmp_path / "market_orders.parquet"))
    shop.shipments.write.parquet(str(tmp_path / "shipments.parquet"))
    invalid_df = shop.items.drop("quantity").withColumn(
        "unit_price", shop.items.unit_price * 1.0
    )
    invalid_df.write.parquet(str(tmp_path / "order_items.parquet"))
    with pytest.raises(
        SchemaError, match="quantity should be int but is missing.*but is double"
    ):
        reports.quality_overview_job(spark, str(tmp_path), warehouse.path)
    assert not Path(warehouse.path).exists()


def test_from_catalog_reads_views_and_database_tables(spark, shop):
    register_views(shop)
    assert Marketplace.from_catalog(spark).orders.count() == 11
    spark.sql("CREATE DATABASE shop")
    shop.items.write.saveAsTable("shop.order_items")
    assert Marketplace.from_catalog(spark, "shop").items.count() == 14


def test_clean_tables_reconcile(spark, shop_dir):
    assert rows(mart.reconcile_totals(spark, shop_dir), "ok") == [(True,)] * 7


def test_data_quality_issues_are_reported_but_not_repaired(
    spark, tmp_path, warehouse, caplog
):
    tables = build_small_marketplace()
    tables["shipments"].append(tables["shipments"][0])
    tables["market_orders"].append(
        (112, 99, parse_timestamp("2025-05-01"), "Placed", None, None)
    )
    data_dir = write_tables(tmp_path / "data", tables)
    assert mart.order_mart(spark, data_dir, warehouse.path).count() == 11
    assert sorted(rows(warehouse.read(mart.MART_EXCEPTIONS))) == [
        (101, "several_shipments"),
        (112, "missing_customer"),
    ]
    failed_checks = rows(
        mart.reconcile_totals(spark, data_dir).filter("NOT ok"), "check_name"
    )
    assert sorted(failed_checks) == [
        ("mart_delayed_rate",),
        ("mart_orders",),
        ("mart_repeat_rate",),
    ]
    assert "mart_orders does not reconcile" in caplog.text


def test_mart_with_duplicate_orders_is_not_published(shop, warehouse):
    mart.publish_mart(shop, warehouse)
    tables = {**shop.base_tables(), "customers": shop.customers.union(shop.customers)}
    with pytest.raises(mart.MartError, match="11 rows"):
        mart.publish_mart(Marketplace(tables.get), warehouse)
    assert mart.read_mart(warehouse).count() == 11


def test_orders_upsert_resumes_after_failure_and_skips_applied_days(
    spark, messy_dir, warehouse
):
    updates_df = Marketplace.from_parquet(spark, messy_dir).order_updates
    with stopped_before_commit(CURRENT_ORDERS, after=3):
        orders_upsert(spark, messy_dir, warehouse.path, days_per_commit=1)
    pending = find_pending_days(
        updates_df, "order_updates", warehouse.table(CURRENT_ORDERS).notes
    )
    assert list(pending.notes) == [f"order_updates 2024-07-0{day}" for day in (3, 4, 5)]

    assert_matches_sql(
        orders_upsert(spark, messy_dir, warehouse.path), "orders_upsert", messy_dir
    )
    version = warehouse.table(CURRENT_ORDERS).version
    orders_upsert(spark, messy_dir, warehouse.path)
    assert warehouse.table(CURRENT_ORDERS).version == version


def test_orders_upsert_handles_out_of_order_updates_and_partial_days(
    spark, tmp_path, warehouse
):
    tables = generate_messy_marketplace(seed=1)
    updates_desc = sorted(
        tables.pop("order_updates"), key=lambda row: row[-1], reverse=True
    )
    data_dir = write_tables(tmp_path / "data", tables)
    for batch in (updates_desc[:40], updates_desc[30:100], updates_desc[100:]):
        append_parquet_file(Path(data_dir), "order_updates", batch)
        stored_df = orders_upsert(spark, data_dir, warehouse.path)
        assert_matches_sql(stored_df, "orders_upsert", data_dir)


def test_refresh_recomputes_repeat_flags_and_deletes_orphaned_orders(
    spark, tmp_path, warehouse
):
    tables = build_small_marketplace()
    update_ts = parse_timestamp("2025-07-01")
    tables["order_updates"] = [
        (
            1,
            109,
            3,
            parse_timestamp("2025-04-18 08:00:00"),
            "Delivered",
            None,
            0,
            update_ts,
            update_ts,
        ),
        (
            2,
            102,
            99,
            parse_timestamp("2025-04-01 10:00:00"),
            "Delivered",
            None,
            0,
            update_ts,
            update_ts,
        ),
    ]
    mart_incremental_refresh(
        spark, write_tables(tmp_path / "data", tables), warehouse.path
    )
    changes_df = warehouse.read(MART_CHANGES)
    assert sorted(
        rows(changes_df, "order_id", "is_repeat_customer", "change_type")
    ) == [
        (101, 0, "updated"),
        (102, None, "deleted"),
        *[(order_id, 1, "updated") for order_id in (105, 106, 109, 110)],
    ]


def test_refresh_handles_failure_appended_updates_and_replay(
    spark, tmp_path, warehouse
):
    tables = generate_messy_marketplace(seed=2)
    feeds = {
        name: sorted(tables[name], key=lambda row: row[-1])
        for name in ("order_updates", "shipment_updates")
    }
    initial_batches = {name: feed[:60] for name, feed in feeds.items()}
    data_dir = write_tables(tmp_path / "data", tables | initial_batches)
    with stopped_before_commit(mart.MART, after=1):
        mart_incremental_refresh(spark, data_dir, warehouse.path)
    assert_matches_sql(mart.read_mart(warehouse), "order_mart", data_dir)

    mart_incremental_refresh(spark, data_dir, warehouse.path)
    for name, feed in feeds.items():
        append_parquet_file(Path(data_dir), name, feed[60:])
    refreshed_rows = sorted(
        rows(mart_incremental_refresh(spark, data_dir, warehouse.path))
    )
    versions = [warehouse.table(name).version for name in (mart.MART, MART_CHANGES)]
    replayed_df = mart_incremental_refresh(spark, data_dir, warehouse.path)
    assert_matches_sql(replayed_df.drop("change_type"), "updated_mart", data_dir)
    assert sorted(rows(replayed_df)) == refreshed_rows and rows(
        warehouse.read(MART_CHANGES)
    )
    assert [
        warehouse.table(name).version for name in (mart.MART, MART_CHANGES)
    ] == versions

    mart.mart_export(spark, data_dir, warehouse.path)
    after_rebuild_df = mart_incremental_refresh(spark, data_dir, warehouse.path)
    assert_matches_sql(after_rebuild_df, "mart_incremental_refresh", data_dir)


def test_clean_csv_files_can_be_queried_in_place(spark, shop, tmp_path):
    csv_tables = Marketplace.from_csv(
        spark, write_csv_files(tmp_path, build_small_marketplace())
    )
    assert sorted(rows(whole_mart(csv_tables))) == sorted(rows(whole_mart(shop)))
    malformed = Marketplace.from_csv(
        spark, write_csv_files(tmp_path, {"sellers": [("one", "", "")]})
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rows(malformed.sellers)


def test_cli_full_refresh_resumes_from_failed_stage(spark, shop, tmp_path, warehouse):
    input_dir = write_csv_files(tmp_path / "exports", build_small_marketplace())
    with stopped_before_commit(mart.MART_CSV):
        cli.main(["full_refresh", input_dir, warehouse.path])
    with pytest.raises(FileNotFoundError):
        mart.load_mart_csv(spark, mart.csv_export_dir(warehouse))

    exported_df = refresh.full_refresh(spark, input_dir, warehouse.path)
    assert sorted(rows(exported_df)) == sorted(rows(whole_mart(shop)))
    assert rows(warehouse.read(mart.RECONCILIATION), "ok") == [(True,)] * 7
    written_once = [
        "customers",
        "promise_tiers",
        "delay_by_city",
        "not_on_time_orders",
        mart.MART,
    ]
    assert [warehouse.table(name).version for name in written_once] == [1] * 5


def test_stages_rerun_only_when_input_files_change(spark, tmp_path, warehouse):
    def run_pipeline(tables) -> list[str]:
        input_dir = write_csv_files(tmp_path / "exports", tables)
        stages = {"first": lambda: None, "second": lambda: None}
        return refresh.run_stages(
            stages, warehouse, refresh.input_digest(spark, input_dir)
        )

    assert run_pipeline(build_small_marketplace()) == ["first", "second"]
    assert run_pipeline({}) == []
    assert run_pipeline({"sellers": []}) == ["first", "second"]


def test_cli_stores_and_prints_query_result(shop_dir, warehouse, capsys):
    cli.main(
        ["delay_city_carrier_pivot", shop_dir, warehouse.path, "--carriers", "Zephrail"]
    )
    stored_df = warehouse.read("delay_city_carrier_pivot")
    assert sorted(rows(stored_df)) == [("Alpha", None), ("Beta", 50)]
    assert "zephrail_pct" in capsys.readouterr().out
    assert "stream_promise_breaches" in cli.build_parser().format_help()


def test_findings_match_reference_sql(spark, sample_dir, warehouse):
    def get_figures(section: str, unit: str) -> list[tuple]:
        return [
            (f.subject, f.figure)
            for f in findings
            if f.section == section and unit in f.unit
        ]

    def query_expected(columns: str, name: str, condition: str = "true") -> list[tuple]:
        query = f"SELECT {columns} FROM ({check_sql(name)}) WHERE {condition} ORDER BY 2 DESC, 1"
        return connect_duckdb(sample_dir).execute(query).fetchall()

    findings = findings_report(spark, sample_dir, warehouse.path).collect()
    lane_expr = "carrier || ' to ' || ship_to_city"
    lanes = query_expected(f"{lane_expr}, delayed_pct", "lane_hotspots", "is_hotspot")
    assert len(lanes) == 3 and get_figures("Broken lanes", "late") == lanes
    categories = query_expected("category, pct_of_gmv", "category_gmv_share")
    assert get_figures("Category concentration", "GMV") == categories[:1]
    ratios = get_figures("Own fleet", "times")
    assert ratios and set(ratios) <= set(
        query_expected("carrier, multiple", "own_fleet_gap")
    )
    rates = dict(
        query_expected(
            "first_order_delay_status, repeat_rate_90d", "first_order_delay_repeat"
        )
    )
    ((_, gap),) = get_figures("First-order effect", "points")
    assert gap == pytest.approx(100 * (rates["OnTime"] - rates["Delayed"]), abs=0.01)

    markdown = (Path(warehouse.path) / FINDINGS / "findings-1.md").read_text(
        encoding="utf-8"
    )
    assert markdown.count("\n## ") == 7 and all(f.finding in markdown for f in findings)


@pytest.mark.parametrize("tables", ["shop_dir", "messy_dir", "empty_dir"])
def test_findings_never_report_null_values(spark, request, tables):
    findings = rows(findings_report(spark, request.getfixturevalue(tables)), "finding")
    assert bool(findings) == (tables != "empty_dir")
    assert not any("null" in text for (text,) in findings)
