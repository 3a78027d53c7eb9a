"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import partial
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory, or in its subdirectory ``name``."""
        entries = self._system.listStatus(self._at(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(self / name)


def parquet_footer(spark: SparkSession, uri: str):
    """Return the schema from a Parquet file's footer as a Java object."""
    jvm_class = partial(getattr, spark._jvm)
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(uri))
    metadata_filter = jvm_class(
        "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path, metadata_filter)
    return footer.getFileMetaData().getSchema()


class CommitLog:
    """Versioned JSON commit records under ``<path>/_commits``. The latest holds the current state.

    Output is written to a new directory first and then referenced in a commit. Readers therefore
    see either the previous or the new output, never a partial write, and nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")
        self.number = self._newest_number()
        self.record: dict[str, Any] = (
            json.loads(self._folder.read_text(self._name(self.number)))
            if self.number
            else {}
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous numbering."""
        version, step = 0, 1
        while step:
            if self._folder.exists(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def commit(self, **changes: Any) -> None:
        """Commit the current record merged with ``changes``. Fails on a concurrent commit."""
        record = {**self.record, **changes}
        self._folder.create_text(self._name(self.number + 1), json.dumps(record))
        self.number, self.record = self.number + 1, record
