"""Ingest CSV exports continuously and maintain a ledger of record counts per file.

When lines share a record ID, the lowest ``line_id`` wins, regardless of arrival order. A
late-arriving line can therefore supersede a loaded record, or release an exact duplicate of itself
from quarantine. Each stored record keeps its ``line_id`` so that it can be deleted later.
"""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lanewise.functions.relational import lookup, union_all
from lanewise.jobs.ingest import QUARANTINE
from lanewise.operators.records import (
    ACCEPTED,
    ERROR_OUTCOMES,
    HEADER,
    LOADED,
    RECORD_KEY,
    validate_lines,
    contested_ids,
    quarantine_rows,
    resolve_duplicate_keys,
    cast_records,
)
from lanewise.session import run_concurrently
from lanewise.sources.schemas import BASE_TABLES
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import Batch, merge_increments, read_stream, run_stream

LEDGER = "file_ledger"
ACCEPTED_LINES = "state/accepted_lines"

_FILE_KEY = ("table_name", "file_name")


def _find_conflicting_lines(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Return stored lines sharing a record ID with the batch, scanning only its ID range per table."""
    id_ranges = (
        accepted.groupBy("table_name")
        .agg(F.min("record_id"), F.max("record_id"))
        .collect()
    )
    range_filters = [
        (col("table_name") == name) & col("record_id").between(min_id, max_id)
        for name, min_id, max_id in id_ranges
    ]
    candidates = history.filter(reduce(operator.or_, range_filters, lit(False)))
    batch_keys = accepted.select(*RECORD_KEY).distinct()
    conflicting = lookup(candidates, batch_keys, RECORD_KEY, "left_semi")
    return cut_lineage(validate_lines(conflicting.drop("record_id")))


def _resolve_outcomes(checked: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return final outcomes for the batch's records and stored lines whose ID has a new winner."""
    lines = checked.withColumn("is_new", lit(True))
    accepted = candidates = lines.filter(col("outcome") == ACCEPTED)
    if history is not None:
        candidates = accepted.unionByName(
            _find_conflicting_lines(accepted, history).withColumn("is_new", lit(False))
        )
    duplicates = resolve_duplicate_keys(
        candidates, contested_ids(candidates), col("is_new").alias("has_new_owner")
    )
    resolved = cut_lineage(duplicates.filter(col("is_new") | col("has_new_owner")))
    non_conflicting = accepted.join(resolved.select("line_id"), "line_id", "left_anti")
    invalid = lines.filter(col("outcome").isin(*ERROR_OUTCOMES))
    return union_all(
        [non_conflicting.withColumn("outcome", lit(LOADED)), resolved, invalid]
    )


def _upsert_records(batch: Batch, verdicts: DataFrame, name: str) -> None:
    table_lines = verdicts.filter(col("table_name") == name)
    is_loaded = col("outcome") == LOADED
    records = cast_records(table_lines.filter(is_loaded), name, "line_id")
    superseded = table_lines.filter(~is_loaded & ~col("is_new"))
    batch.upsert(batch.warehouse.table(name), records, "line_id", deleted=superseded)


def _upsert_rejects(batch: Batch, verdicts: DataFrame) -> None:
    is_loaded = col("outcome") == LOADED
    rejects = quarantine_rows(verdicts.filter(~is_loaded))
    released = verdicts.filter(is_loaded & ~col("is_new"))
    batch.upsert(
        batch.warehouse.table(QUARANTINE), rejects, "line_id", deleted=released
    )


def _upsert_ledger(batch: Batch, checked: DataFrame) -> None:
    ledger = batch.warehouse.table(LEDGER)
    outcome = col("outcome")
    increments = checked.groupBy(*_FILE_KEY).agg(
        count_if(outcome != HEADER).alias("records"),
        *[
            count_if(outcome == name).alias(name)
            for name in (ACCEPTED, *ERROR_OUTCOMES)
        ],
    )
    totals = merge_increments(ledger, increments, _FILE_KEY).join(
        increments, list(_FILE_KEY), "left_semi"
    )
    batch.upsert(ledger, totals, *_FILE_KEY)


def load_lines(batch: Batch) -> None:
    """Upsert a batch of export lines into the six base tables, the quarantine and the ledger."""
    history_table = batch.warehouse.table(ACCEPTED_LINES)
    if not batch.is_new_to(history_table):
        return
    checked = cut_lineage(validate_lines(batch.rows))
    verdicts = _resolve_outcomes(
        checked, history_table.read() if history_table.exists else None
    )
    writes = [
        *[partial(_upsert_records, batch, verdicts, name) for name in BASE_TABLES],
        partial(_upsert_rejects, batch, verdicts),
        partial(_upsert_ledger, batch, checked),
    ]
    run_concurrently(batch.warehouse.spark, writes)
    accepted = checked.filter(col("outcome") == ACCEPTED).select(
        *batch.rows.columns, "record_id"
    )
    batch.append(history_table, accepted, partition_by=["table_name"])


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream export lines into the six base tables and the quarantine, and return the file ledger."""
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        LEDGER,
        read_stream(spark, data_dir, "export_lines"),
        load_lines,
        warehouse,
        every,
    )
    return warehouse.read(LEDGER)
