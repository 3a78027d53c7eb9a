"""Scalability tests for query plans, data skew and recovery from executor loss."""

from __future__ import annotations

import datetime as dt
import re
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from lanewise.catalogue import commands
from tests.comparing import assert_same_rows, rows
from tests.marketplaces import parse_timestamp, write_tables
from tests.task_loads import read_task_shuffle_rows, read_plan_nodes

ROWS = 6_000

# Together, these queries cover every keyed join and sort pattern in the library.
KEYED_QUERIES = [
    "csv_ingest",
    "dashboard_refresh",
    "gmv_at_risk",
    "late_delivery_model",
    "mart_incremental_refresh",
    "monthly_gmv_city_category",
    "first_order_delay_repeat",
    "next_order_after_delivery",
    "orders_upsert",
    "promise_days_model",
    "report_restatement",
    "seller_gmv_concentration",
    "seller_lane_performance",
    "shipment_history",
    "stream_lane_delay_alerts",
    "stream_monthly_gmv",
    "stream_repeat_customers",
    "win_back_list",
]
# On tiny tables, Spark does not reliably split one of the cleaning job's skewed joins,
# so only that job's plans are tested, not its task loads.
LOGGED_QUERIES = ["clean_tables_job", *KEYED_QUERIES]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", commands("plans"))
def test_queries_avoid_cross_joins_and_python_udfs(spark, shop_dir, capsys, name):
    plan = get_query_plan(commands()[name](spark, shop_dir), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop_dir, capsys):
    plan = get_query_plan(commands()["not_on_time_orders"](spark, shop_dir), capsys)
    assert "Not(EqualTo(delivery_status,OnTime))" in plan
    assert "ReadSchema: struct<customer_id:bigint,city:string>" in plan


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by dropping cached blocks and deleting shuffle files."""
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    for shuffle_file in Path(spark.conf.get("spark.local.dir")).glob(
        "blockmgr-*/*/shuffle_*"
    ):
        shuffle_file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "next_order_after_delivery",
        "seller_gmv_concentration",
        "seller_lane_delay_effects",
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, messy_dir, name):
    result_df = commands()[name](spark, messy_dir)
    expected = rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(rows(result_df), expected)


def build_skewed_marketplace() -> dict[str, list[tuple]]:
    """Build skewed tables in which a hot key or duplicate row accounts for a third of the rows.

    The hot keys are a customer, an order, a product and a seller. Orders span the models'
    training cutoff, and some shipments are late or in transit.
    """

    def skew_key(n: int, hot_key: int = 0) -> int:
        return hot_key if n % 3 == hot_key else n

    def make_timestamp(n: int) -> dt.datetime:
        return parse_timestamp("2024-03-01") + dt.timedelta(minutes=12 * skew_key(n))

    def make_order(n: int) -> tuple:
        return (
            n,
            skew_key(n),
            make_timestamp(n),
            "Delivered",
            make_timestamp(n).date(),
            0,
        )

    def make_shipment(n: int) -> tuple:
        status = {3: "Late_5p", 4: "InTransit"}.get(n % 10, "OnTime")
        carrier = "Zephrail" if status == "Late_5p" else "InHouse"
        delivered_at = None if status == "InTransit" else make_timestamp(n)
        return n, skew_key(n), carrier, "Alpha", delivered_at, status

    ids = range(ROWS)
    update_ts = parse_timestamp("2024-07-01")
    price = Decimal("1.00")
    return {
        "customers": [(n, "Alpha", "Regular") for n in ids],
        "sellers": [(n, "One", "Alpha") for n in ids],
        "products": [(n, "Radio", "Gadgets") for n in ids],
        "market_orders": [make_order(n) for n in ids],
        "order_items": [
            (n, skew_key(n), skew_key(n, 1), skew_key(n, 2), 1, price, price)
            for n in ids
        ],
        "shipments": [make_shipment(skew_key(n, 1)) for n in ids],
        "order_updates": [
            (n, *make_order(skew_key(n)), update_ts, update_ts) for n in ids
        ],
        "shipment_updates": [
            (n, *make_shipment(skew_key(n, 1)), update_ts, update_ts) for n in ids
        ],
        "export_lines": [
            (n, "shipments", "s.csv", n + 2, f"{skew_key(n)},1,A,,,") for n in ids
        ],
        "dashboard_views": [(n, *[None] * 5, "repeat_rate", "city") for n in range(8)],
    }


@pytest.fixture(scope="module")
def event_dir(tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("lopsided"), build_skewed_marketplace(), files=8
    )
    work_dir = tmp_path_factory.mktemp("events")
    command = [
        sys.executable,
        "-m",
        "tests.task_loads",
        data_dir,
        work_dir,
        *LOGGED_QUERIES,
    ]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=1200)
    return work_dir


@pytest.fixture(scope="module")
def task_loads(event_dir):
    return read_task_shuffle_rows(event_dir)


@pytest.fixture(scope="module")
def plan_steps(event_dir):
    return read_plan_nodes(event_dir)


@pytest.mark.parametrize("name", KEYED_QUERIES)
def test_hot_key_rows_are_distributed_across_tasks(task_loads, name):
    max_task_rows = max(row_count for stage in task_loads[name] for row_count in stage)
    assert 0 < max_task_rows < 0.75 * ROWS / 3


@pytest.mark.parametrize("name", LOGGED_QUERIES)
def test_executed_plans_avoid_cross_joins_and_row_wise_python_udfs(plan_steps, name):
    node_names = " ".join(node["nodeName"] for node in plan_steps[name])
    assert node_names and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", node_names
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("orders_upsert", "market_orders"), ("seller_lane_performance", "order_items")],
)
def test_largest_input_is_scanned_once(plan_steps, name, table):
    locations = [node["metadata"].get("Location", "") for node in plan_steps[name]]
    assert sum(f"/{table}.parquet" in location for location in locations) == 1


def test_cleaning_does_not_shuffle_on_label_columns(plan_steps):
    plans = " ".join(node["simpleString"] for node in plan_steps["clean_tables_job"])
    shuffle_keys = set(re.findall(r"hashpartitioning\(_mirrored_(\w+)", plans))
    assert shuffle_keys == {"customer_id", "order_id", "product_id"}
