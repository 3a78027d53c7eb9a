"""Parquet tables with atomic replace, append and upsert operations.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates a retried batch. Here each write goes to a new directory, and a single commit then records
the table's data directories together with the job's progress metadata. Each table supports one
writer at a time. Files are never deleted; :meth:`StoredTable.unused_folders` lists the directories
that a retention policy may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lanewise.functions.relational import latest_per_key
from lanewise.sources.files import CommitLog, Folder
from lanewise.sources.scratch import new_scratch_path

CommitMetadata = Mapping[str, Any]

MAX_FOLDERS = 64

_COMMIT_COLUMN = "commit_number"
_DELETED_COLUMN = "is_deleted"


class StoredTable:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    The first directory holds the base data from the last full write. Later directories hold
    appended rows or, for a keyed table, changes that are merged by key on read. Write cost
    therefore scales with the batch size rather than the table size.
    """

    def __init__(self, spark: SparkSession, path: str, max_folders: int = MAX_FOLDERS):
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._log = CommitLog(spark, path)
        self._max_folders = max_folders

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> CommitMetadata:
        """Job progress metadata committed with the data, such as the last applied batch."""
        return self._log.record.get("notes", {})

    @property
    def _folders(self) -> list[str]:
        return self._log.record["folders"]

    @property
    def _key(self) -> list[str]:
        return self._log.record["key"]

    @property
    def _partition_by(self) -> list[str]:
        return self._log.record["partition_by"]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._log.record["schema"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if not self._key:
            return self._scan(self._folders, self._schema)
        base_rows = self._scan(self._folders[:1], self._schema)
        unchanged_rows = base_rows.join(self._latest_changes(), self._key, "left_anti")
        return self.upserted().unionByName(unchanged_rows)

    def upserted(self) -> DataFrame:
        """Return the current rows written by upserts, without scanning the base data."""
        if not self._key:
            return self.read().limit(0)
        return (
            self._latest_changes()
            .filter(~col(_DELETED_COLUMN))
            .select(*self._schema.names)
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table's data and ``notes``, unless ``verify`` rejects the staged data."""
        schema = df.schema.toNullable()
        folder = self._write(df, partition_by)
        if verify:
            verify(self._scan([folder], schema))
        layout = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        self._log.commit(folders=[folder], notes=dict(notes or {}), key=[], **layout)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append ``df``. The first write sets the table's schema and partitioning."""
        if not self.exists:
            self.replace(df, partition_by, notes)
        else:
            self._add(df.to(self._schema), self._partition_by, notes, key=[])

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Each key may appear at most once."""
        if not self.exists:
            self.replace(df, notes=notes)
            return
        if not set(key) <= set(self._schema.names):
            raise ValueError(f"the table at {self.path} has no key {list(key)}")
        changes = df.to(self._schema).withColumn(_DELETED_COLUMN, lit(False))
        if deleted is not None:
            tombstones = deleted.select(*key, lit(True).alias(_DELETED_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn(
            _COMMIT_COLUMN, lit(self.version + 1).cast("long")
        )
        # Rebalance so that a small batch of changes does not produce one small file per task.
        self._add(versioned_changes.hint("rebalance"), [], notes, list(key))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes not referenced by this snapshot."""
        data_folders = [
            name for name in self._root.names() if name.startswith("write=")
        ]
        return [self._root / name for name in data_folders if name not in self._folders]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[self._root / folder for folder in folders]).select(
            *schema.names
        )

    def _latest_changes(self) -> DataFrame:
        schema = self._schema.add(_DELETED_COLUMN, "boolean").add(
            _COMMIT_COLUMN, "long"
        )
        return latest_per_key(
            self._scan(self._folders[1:], schema), self._key, [_COMMIT_COLUMN]
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"write={self.version + 1}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self._root / folder)
        return folder

    def _add(
        self,
        df: DataFrame,
        partition_by: list[str],
        notes: CommitMetadata | None,
        key: list[str],
    ) -> None:
        """Commit a new data directory. At ``max_folders``, compact all but the base into it."""
        retained_folders = self._folders
        if len(retained_folders) >= self._max_folders:
            deltas = self._scan(retained_folders[1:], df.schema)
            retained_folders = retained_folders[:1]
            df = df.unionByName(deltas).hint("rebalance", *partition_by)
        folders = [*retained_folders, self._write(df, partition_by)]
        self._log.commit(
            folders=folders, notes={**self.notes, **(notes or {})}, key=key
        )


class Warehouse:
    """A directory of stored tables. Defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark)).rstrip("/")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace table ``name`` with ``df`` and return the committed snapshot."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()
