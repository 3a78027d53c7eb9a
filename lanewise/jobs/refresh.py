"""End-to-end pipeline from raw CSV exports to the published reports and the mart export."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs import ingest, mart, reports
from lanewise.sources.exports import input_digest, read_export_lines
from lanewise.sources.files import CommitLog
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.mart_csv import export_mart_csv, load_mart_csv
from lanewise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


def build_refresh_stages(input_dir: str, warehouse: Warehouse) -> Stages:
    """Return the pipeline stages in execution order.

    Each stage depends on earlier stages only through their stored output, and is safe to rerun.
    """
    spark = warehouse.spark
    tables = Marketplace.from_warehouse(warehouse)

    def load_mart() -> DataFrame:
        return mart.read_mart(warehouse)

    return {
        "load": lambda: ingest.load_exports(
            read_export_lines(spark, input_dir), warehouse
        ),
        "quality": lambda: reports.publish_quality_reports(tables, warehouse),
        "exploration": lambda: reports.publish_exploration_reports(tables, warehouse),
        "business": lambda: reports.publish_business_reports(tables, warehouse),
        "mart": lambda: mart.publish_audited_mart(tables, warehouse),
        "export": lambda: export_mart_csv(load_mart(), mart.csv_export_dir(warehouse)),
        "reconciliation": lambda: mart.publish_reconciliation(
            tables, load_mart(), warehouse
        ),
    }


def run_stages(stages: Stages, warehouse: Warehouse, run_id: str) -> list[str]:
    """Run the pending stages of ``run_id``, saving progress after each, and return their names."""
    progress = CommitLog(warehouse.spark, f"{warehouse.path}/refresh_progress")
    if progress.record.get("run_id") != run_id:
        progress.commit(run_id=run_id, finished=[])
    pending = [name for name in stages if name not in progress.record["finished"]]
    for name in pending:
        logger.info("refresh %s: running stage %s", run_id, name)
        stages[name]()
        progress.commit(finished=[*progress.record["finished"], name])
    return pending


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the CSVs, publish all reports, export and reconcile the mart, and return the export.

    Restarting with the same ``run_id`` skips completed stages. The id defaults to a digest of the
    input files' names, sizes and timestamps, so new exports start a new run.
    """
    warehouse = Warehouse(spark, output_dir)
    stages = build_refresh_stages(data_dir, warehouse)
    run_stages(stages, warehouse, run_id or input_digest(spark, data_dir))
    return load_mart_csv(spark, mart.csv_export_dir(warehouse))
