"""Exactly-once streaming writes to warehouse tables.

Spark replays the last micro-batch after a restart. To make writes idempotent, every table commits
the batch ID atomically with its rows and skips batches it has already committed. When a job writes
several tables, the one it reads its state from is written last, so a replay computes the same rows.

No stream uses a watermark, because rows may arrive weeks late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.literals import create_small_df
from lanewise.session import defaults
from lanewise.sources.files import Folder
from lanewise.sources.marketplace import read_files, table_path
from lanewise.sources.schemas import INPUT_SCHEMAS
from lanewise.sources.warehouse import CommitMetadata, StoredTable, Warehouse

FILES_PER_BATCH = 10_000

_STREAM_SETTINGS = {
    # Allow AQE to coalesce the partitions of a small cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # State never expires, so the default in-memory store would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema.

    Raises ``SchemaError`` if the existing files are missing a column.
    """
    if Folder(spark, table_path(data_dir, table_name)).exists():
        read_files(spark, data_dir, table_name)
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        # Use a glob so the path can be either a single file or a landing directory.
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


@dataclass(frozen=True)
class Batch:
    """A micro-batch with idempotent writes: tables that already committed it are skipped."""

    rows: DataFrame
    number: int
    warehouse: Warehouse

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata that records this batch's ID."""
        return {"batch": self.number}

    def is_new_to(self, table: StoredTable) -> bool:
        return "batch" not in table.notes or table.notes["batch"] < self.number

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.replace(rows, notes=self.notes)

    def append(
        self, table: StoredTable, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if self.is_new_to(table):
            table.append(
                rows.hint("rebalance", *partition_by), partition_by, self.notes
            )

    def upsert(
        self,
        table: StoredTable,
        rows: DataFrame,
        *key_columns: str,
        deleted: DataFrame | None = None,
        **notes: str | None,
    ) -> None:
        if self.is_new_to(table):
            table.upsert(rows, key_columns, deleted, {**self.notes, **notes})


def run_stream(
    name: str,
    stream: DataFrame,
    handler: Callable[[Batch], None],
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Call ``handler`` on each micro-batch, resuming from the checkpoint in the warehouse.

    Without ``every``, process all available data and return. With a trigger interval such as
    ``"1 minute"``, run until the query is stopped.
    """
    spark = warehouse.spark
    trigger = {"processingTime": every} if every else {"availableNow": True}
    last_processed = []

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        handler(Batch(rows, batch_id, warehouse))
        last_processed[:] = [batch_id]

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{name}")
        .trigger(**trigger)
    )
    with defaults(spark, _STREAM_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not last_processed:
        # No new data arrived. Process an empty batch with ID -1 to create any missing tables.
        handler(Batch(create_small_df(spark, [], stream.schema.toDDL()), -1, warehouse))


def wrap_stateful_handler(handler: Callable[[Batch], None]) -> Callable[[Batch], None]:
    """Wrap ``handler`` for a stream that uses Spark's state store.

    The state store only commits when the batch is fully materialized. That must happen once, even
    on a replay in which every table skips the batch.
    """

    def materialize_and_process(batch: Batch) -> None:
        with cached(batch.rows):
            batch.rows.count()
            handler(batch)

    return materialize_and_process


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def merge_increments(
    table: StoredTable, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus ``increments``, summing all non-key columns by ``keys``."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in keys
    ]
    if table.exists:
        increments = increments.unionByName(table.read().select(*increments.columns))
    return increments.groupBy(*keys).agg(*sum_exprs)
