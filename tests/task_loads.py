"""Run queries with settings that simulate a large cluster, recording plans and task metrics.

Usage: ``python -m tests.task_loads DATA_DIR WORK_DIR NAME...``. This must run in a separate process
because Spark's event log can only be enabled at session startup.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from lanewise import build_session
from lanewise.catalogue import commands
from lanewise.functions import relational
from lanewise.session import run_concurrently
from tests.sessions import SMALL_DATA_SETTINGS

# Disable automatic broadcast joins and lower the AQE size and skew thresholds to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxPlanStringLength": "1000",
    "spark.sql.maxMetadataStringLength": "500",
    "spark.shuffle.compress": "false",
}


def build_session_with_event_log(
    work_dir: str, settings: dict[str, str]
) -> SparkSession:
    event_log_settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": work_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    return build_session(
        "local[8]", SMALL_DATA_SETTINGS | settings | event_log_settings
    )


def run(data_dir: str, work_dir: str, *query_names: str) -> None:
    spark = build_session_with_event_log(work_dir, LARGE_DATA_SETTINGS)
    relational.MAX_BROADCAST_KEYS = 0

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        commands()[name](spark, data_dir).write.format("noop").mode("overwrite").save()

    run_concurrently(spark, [partial(run_query, name) for name in query_names])
    spark.stop()


def read_task_shuffle_rows(work_dir: Path) -> dict[str, list[list[int]]]:
    """Return the number of shuffle records each task read, grouped by query and stage."""
    counts_by_stage = {}
    counts_by_query = defaultdict(list)
    for event in _read_events(work_dir):
        if event["Event"] == "SparkListenerStageSubmitted":
            stage_counts = counts_by_stage.setdefault(
                event["Stage Info"]["Stage ID"], []
            )
            counts_by_query[event["Properties"].get("query")].append(stage_counts)
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            counts_by_stage[event["Stage ID"]].append(records_read)
    return counts_by_query


def read_query_metrics(work_dir: Path) -> dict[str, Counter]:
    """Sum task metrics per query: rows ``scanned``, rows ``shuffled`` and peak ``memory``."""
    query_totals_by_stage = {}
    query_totals = defaultdict(Counter)
    for event in _read_events(work_dir):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_totals_by_stage[event["Stage Info"]["Stage ID"]] = query_totals[
                event["Properties"].get("query")
            ]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            query_totals_by_stage[event["Stage ID"]].update(
                scanned=event["Task Metrics"]["Input Metrics"]["Records Read"],
                shuffled=event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                memory=event["Task Metrics"]["Peak Execution Memory"],
            )
    return query_totals


def read_plan_nodes(work_dir: Path) -> dict[str, list[dict]]:
    """Return the final plan nodes of all actions, grouped by query. Reused exchanges count once."""
    query_by_execution = {}
    plans = {}
    nodes_by_query = defaultdict(list)
    for event in _read_events(work_dir):
        if "sparkPlanInfo" in event:
            plans[str(event["executionId"])] = event["sparkPlanInfo"]
        elif event["Event"] == "SparkListenerJobStart":
            properties = event["Properties"]
            query_by_execution[properties.get("spark.sql.execution.id")] = (
                properties.get("query")
            )
    for execution_id, plan in plans.items():
        nodes_by_query[query_by_execution.get(execution_id)].extend(
            _iter_plan_nodes(plan)
        )
    return nodes_by_query


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    if plan["nodeName"] != "ReusedExchange":
        for child in plan["children"]:
            yield from _iter_plan_nodes(child)


def _read_events(work_dir: Path) -> Iterator[dict]:
    (log_path,) = work_dir.glob("local-*")
    with log_path.open(encoding="utf-8") as lines:
        yield from map(json.loads, lines)


if __name__ == "__main__":
    run(*sys.argv[1:])
