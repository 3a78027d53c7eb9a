"""Test that streaming results match batch results across arrival orders, batching and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lanewise.catalogue import commands
from lanewise.jobs.ingest import QUARANTINE
from lanewise.sql_checks import check_sql
from lanewise.streaming import (
    daily_activity,
    ingest,
    lane_alerts,
    promises,
    repeat_customers,
    sales,
    shipments,
)
from lanewise.streaming.batches import read_stream, run_stream
from tests.comparing import (
    LOADED_TABLE_SQL,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows,
)
from tests.marketplaces import (
    parse_timestamp,
    day,
    append_parquet_file,
    generate_messy_marketplace,
    write_tables,
)
from tests.sessions import settings, stopped_before_commit

# Stream name -> (streaming source tables, last table committed in each micro-batch).
STREAMS = {
    "stream_csv_ingest": (["export_lines"], ingest.ACCEPTED_LINES),
    "stream_daily_orders_customers": (["market_orders"], daily_activity.CUSTOMER_DAYS),
    "stream_lane_delay_alerts": (["shipments"], lane_alerts.LANE_WEEKS),
    "stream_monthly_gmv": (["order_items"], sales.MONTHLY_GMV),
    "stream_promise_breaches": (["market_orders", "shipments"], promises.OPEN_PROMISES),
    "stream_repeat_customers": (["market_orders"], repeat_customers.REPEAT_CUSTOMERS),
    "stream_shipments_upsert": (["shipment_updates"], shipments.APPLIED_UPDATES),
}


def remove_last_batch_commit(warehouse) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(warehouse.path).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def test_every_stream_is_covered():
    assert set(STREAMS) == set(commands("streaming"))


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_sql_after_crash_and_replay(
    spark, tmp_path, warehouse, name
):
    (source_tables, last_table), tables = STREAMS[name], generate_messy_marketplace(
        seed=3
    )
    source_records = {table: tables.pop(table) for table in source_tables}
    data_dir = write_tables(tmp_path / "data", tables)

    def append_and_run(part: int):
        for table, records in source_records.items():
            append_parquet_file(Path(data_dir), table, records[part::4])
        return commands()[name](spark, data_dir, warehouse.path)

    assert_matches_sql(append_and_run(3), name, data_dir)
    with stopped_before_commit(last_table):
        append_and_run(0)
    append_and_run(2)
    remove_last_batch_commit(warehouse)
    assert_matches_sql(append_and_run(1), name, data_dir)

    if name == "stream_csv_ingest":
        assert_tables_match_batch_load(warehouse, data_dir)
    if name == "stream_monthly_gmv":
        matched_count = sum(
            row[0] for row in rows(warehouse.read(sales.MONTHLY_GMV), "line_items")
        )
        unmatched = [
            row[0] for row in rows(warehouse.read(sales.UNMATCHED_LINES), "missing")
        ]
        assert matched_count + len(unmatched) == len(source_records["order_items"])
        assert set(unmatched) == {"order", "customer", "product"}


def assert_tables_match_batch_load(warehouse, data_dir: str) -> None:
    for table, sql in LOADED_TABLE_SQL.items():
        assert_matches_sql(warehouse.read(table).drop("line_id"), sql, data_dir)
    rejected_sql = f"SELECT line_id, outcome FROM ({check_sql('csv_ingest')}) WHERE outcome != 'loaded'"
    quarantined = rows(warehouse.read(QUARANTINE), "line_id", "reason")
    assert_same_rows(
        quarantined, connect_duckdb(data_dir).execute(rejected_sql).fetchall()
    )


def test_late_line_replaces_record_and_releases_its_copy_from_quarantine(
    spark, tmp_path, warehouse
):
    def make_line(line_id: int, carrier: str) -> tuple:
        return line_id, "shipments", "s.csv", line_id, f"7,1,{carrier},,,"

    for lines in (
        [make_line(3, "Zephrail"), make_line(4, "InHouse")],
        [make_line(2, "InHouse")],
    ):
        append_parquet_file(tmp_path, "export_lines", lines)
        ingest.stream_csv_ingest(spark, str(tmp_path), warehouse.path)
    loaded = rows(warehouse.read("shipments"), "line_id", "carrier")
    assert sorted(loaded) == [(2, "InHouse"), (4, "InHouse")]
    assert rows(warehouse.read(QUARANTINE), "line_id", "reason") == [
        (3, "duplicate_key")
    ]


def test_breach_is_reported_when_overdue_and_deleted_if_shipped_on_time(
    spark, tmp_path, warehouse
):
    def append_and_get_breaches(table: str, row: tuple) -> list[tuple]:
        append_parquet_file(tmp_path, table, [row])
        breaches_df = promises.stream_promise_breaches(
            spark, str(tmp_path), warehouse.path
        )
        return rows(breaches_df, "order_id", "state", "days_overdue")

    def make_order(order_id: int, created: str, promised: str) -> tuple:
        return order_id, 1, parse_timestamp(created), "Placed", day(promised), 0

    write_tables(
        tmp_path, {"market_orders": [make_order(1, "2024-01-01", "2024-01-03")]}
    )
    assert (
        append_and_get_breaches(
            "market_orders", make_order(2, "2024-01-03 23:59", "2024-02-01")
        )
        == []
    )
    later_order = make_order(3, "2024-01-05", "2024-02-01")
    assert append_and_get_breaches("market_orders", later_order) == [
        (1, "unshipped", 2)
    ]
    on_time_shipment = (
        1,
        1,
        "InHouse",
        "Alpha",
        parse_timestamp("2024-01-03 23:59"),
        "Late_1_2d",
    )
    append_parquet_file(
        tmp_path, "market_orders", [make_order(4, "2024-01-01", "2024-01-03")]
    )
    append_parquet_file(tmp_path, "shipments", [(2, 4, *on_time_shipment[2:])])
    assert append_and_get_breaches("shipments", on_time_shipment) == []
    raw_df = spark.read.parquet(
        f"{warehouse.path}/{promises.BREACHES}", mergeSchema=True
    )
    assert rows(raw_df.filter("is_deleted"), "order_id") == [(1,)]


def test_reads_file_with_old_modification_time(spark, tmp_path, warehouse):
    def run() -> None:
        stream_df = read_stream(spark, str(tmp_path), "customers", files_per_batch=1)
        run_stream(
            "seen",
            stream_df,
            lambda batch: batch_sizes.append(batch.rows.count()),
            warehouse,
        )

    batch_sizes = []
    for customer_id in range(2):
        append_parquet_file(tmp_path, "customers", [(customer_id, None, None)])
    run()
    append_parquet_file(tmp_path, "customers", [(2, None, None), (3, None, None)])
    os.utime(tmp_path / "customers.parquet" / "part-002.parquet", (1e9, 1e9))
    run()
    assert batch_sizes == [1, 1, 2]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, tmp_path, warehouse
):
    def make_order(order_id: int) -> tuple:
        return order_id, 1, parse_timestamp("2024-01-01"), "Delivered", None, None

    append_parquet_file(tmp_path, "market_orders", [make_order(2)])
    with ThreadPoolExecutor(1) as pool:
        stream_job = repeat_customers.stream_repeat_customers
        future = pool.submit(
            stream_job, spark, str(tmp_path), warehouse.path, every="1 second"
        )
        while not (
            future.done() or warehouse.table(repeat_customers.REPEAT_CUSTOMERS).exists
        ):
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            append_parquet_file(tmp_path, "market_orders", [make_order(1)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "first_order_id", "repeat_order_id") == [(1, 2)]


def test_bucketing_updates_fewer_state_rows_than_customers(spark, tmp_path):
    num_customers = 30_000
    orders = [
        (n, n * 10**9, parse_timestamp("2024-01-01"), "Delivered", None, None)
        for n in range(num_customers)
    ]
    append_parquet_file(tmp_path, "market_orders", orders)
    updates_df = repeat_customers.build_customer_updates(
        read_stream(spark, str(tmp_path), "market_orders")
    )
    query = updates_df.writeStream.trigger(availableNow=True).start(
        format="noop",
        outputMode="update",
        checkpointLocation=str(tmp_path / "checkpoint"),
    )
    query.awaitTermination()
    (progress,) = query.recentProgress
    assert progress.sink.numOutputRows == num_customers
    assert 0 < progress.stateOperators[0].numRowsUpdated < num_customers / 3


def test_customers_in_same_bucket_keep_separate_state_without_precision_loss(
    spark, tmp_path, warehouse, monkeypatch
):
    def append_and_get_customers(*orders: tuple) -> list[tuple]:
        append_parquet_file(
            tmp_path,
            "market_orders",
            [(*order, "Delivered", None, None) for order in orders],
        )
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
            customers_df = repeat_customers.stream_repeat_customers(
                spark, str(tmp_path), warehouse.path
            )
        return sorted(rows(customers_df))

    monkeypatch.setattr(repeat_customers, "STATE_BUCKETS", 1)
    max_long = 2**63 - 1
    early_ts = parse_timestamp("1969-12-31 23:59:59.999999")
    late_ts = parse_timestamp("9999-12-31 01:02:03.000001")
    # This timestamp falls in a daylight saving time gap in the session time zone.
    dst_gap_ts = parse_timestamp("2024-03-10 02:30")
    unchanged_rows = [
        (-3, 2, 8, early_ts, None, early_ts, 1),
        (-2, 1, 7, None, None, None, 0),
    ]
    assert append_and_get_customers(
        *[(order_id, 1, dst_gap_ts) for order_id in (4, 3, 2, 2)],
        (5, max_long, None),
        (6, None, early_ts),
        (7, -2, None),
        (None, -3, early_ts),
        (8, -3, early_ts),
    ) == [
        *unchanged_rows,
        (1, 4, 2, dst_gap_ts, 2, dst_gap_ts, 1),
        (max_long, 1, 5, None, None, None, 0),
    ]
    assert append_and_get_customers(
        (9, 1, early_ts), (max_long, max_long, late_ts)
    ) == [
        *unchanged_rows,
        (1, 5, 9, early_ts, 2, dst_gap_ts, 1),
        (max_long, 2, max_long, late_ts, 5, None, 1),
    ]
    upserted_df = warehouse.table(repeat_customers.REPEAT_CUSTOMERS).upserted()
    assert sorted(rows(upserted_df, "customer_id")) == [(1,), (max_long,)]
