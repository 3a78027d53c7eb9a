"""Load raw CSV exports into six typed tables, quarantining records that cannot be loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lanewise.functions.relational import union_all
from lanewise.operators.records import (
    ACCEPTED,
    DUPLICATE_KEY,
    LOADED,
    validate_lines,
    contested_ids,
    quarantine_rows,
    resolve_duplicate_keys,
    cast_records,
)
from lanewise.session import run_concurrently
from lanewise.sources.exports import read_export_lines
from lanewise.sources.schemas import BASE_TABLES
from lanewise.sources.warehouse import Warehouse

QUARANTINE = "quarantine"


def load_exports(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the six base tables and the quarantine table, and return each record's outcome.

    The lines are parsed once, into a staging table partitioned by target table.
    """
    target = when(col("outcome") == ACCEPTED, col("table_name")).otherwise(QUARANTINE)
    validated_df = validate_lines(lines.filter(col("line_no") > 1)).withColumn(
        "target", target
    )
    staged_df = warehouse.publish(
        "staging/checked_lines", validated_df, partition_by=["target"]
    )
    valid_df = staged_df.filter(col("target") != QUARANTINE)
    invalid_df = staged_df.filter(col("target") == QUARANTINE)

    duplicate_ids = warehouse.publish("staging/contested_ids", contested_ids(valid_df))
    discarded_df = resolve_duplicate_keys(valid_df, duplicate_ids).filter(
        col("outcome") == DUPLICATE_KEY
    )
    duplicates_df = warehouse.publish(
        "staging/duplicate_lines", quarantine_rows(discarded_df)
    )
    deduped_df = valid_df.join(duplicates_df.select("line_id"), "line_id", "left_anti")

    outputs = {
        name: cast_records(deduped_df.filter(col("target") == name), name)
        for name in BASE_TABLES
    }
    outputs[QUARANTINE] = quarantine_rows(invalid_df).unionByName(duplicates_df)
    writes = [
        partial(warehouse.table(name).replace, df) for name, df in outputs.items()
    ]
    run_concurrently(warehouse.spark, writes)

    rejected_df = warehouse.read(QUARANTINE).withColumnRenamed("reason", "outcome")
    outcomes_df = union_all(
        [deduped_df.withColumn("outcome", lit(LOADED)), rejected_df]
    )
    return outcomes_df.select("line_id", "table_name", "outcome", "record_id")


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports in ``data_dir`` and return each record's outcome."""
    return load_exports(
        read_export_lines(spark, data_dir), Warehouse(spark, output_dir)
    )
