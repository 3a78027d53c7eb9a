"""Run jobs sequentially with Spark event logging enabled, so their costs can be compared.

Usage: ``python -m tests.job_costs DATA_DIR WORK_DIR``.
"""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanewise import Marketplace, Warehouse
from lanewise.jobs.mart import publish_audited_mart, publish_mart
from lanewise.jobs.mart_refresh import refresh_mart
from lanewise.operators.dashboard import metric_cube
from lanewise.sources.exports import read_csv_files
from tests.task_loads import build_session_with_event_log

CSV_LINES = 50_000
CUBE_ORDERS = 200_000

_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.maxPartitionBytes": "128k",
}


def _build_high_cardinality_mart(spark: SparkSession) -> DataFrame:
    return spark.range(CUBE_ORDERS).selectExpr(
        "id DIV 2 AS customer_id",
        "concat('2024-0', 1 + id % 3, '-01') AS month",
        "concat('City ', id DIV 2 % 2) AS city",
        "concat('Category ', id % 5) AS category",
        "concat('Carrier ', id % 7) AS carrier",
        "CAST(id AS DECIMAL(33, 2)) AS gmv",
        "1 AS has_outcome",
        "id % 2 AS is_delayed",
        "1 AS is_repeat_customer",
    )


def run(data_dir: str, work_dir: str) -> None:
    exports_dir = Path(work_dir, "exports")
    exports_dir.mkdir()
    (exports_dir / "sellers.csv").write_text(
        "".join(f"{n},One,Alpha\n" for n in range(CSV_LINES))
    )

    spark = build_session_with_event_log(work_dir, _SETTINGS)
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark)
    jobs = {
        "audited_build": lambda: publish_audited_mart(tables, Warehouse(spark)),
        "build": lambda: publish_mart(tables, warehouse),
        "refresh": lambda: refresh_mart(tables, warehouse),
        "line_numbers": lambda: warehouse.publish(
            "lines", read_csv_files(spark, str(exports_dir))
        ),
        "cube": lambda: warehouse.publish(
            "cube", metric_cube(_build_high_cardinality_mart(spark))
        ),
    }
    for name, job in jobs.items():
        spark.sparkContext.setLocalProperty("query", name)
        job()
    spark.stop()


if __name__ == "__main__":
    run(*sys.argv[1:])
