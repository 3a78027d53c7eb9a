"""Test helpers for overriding Spark session settings and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from lanewise.sources.files import Folder

# Many short tasks on tiny tables run faster with small memory pages and one class loader.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a commit failure for ``table`` and assert that the block raises.

    The first ``after`` commits succeed. The next fails, leaving its data written but uncommitted.
    """
    original_create_text = Folder.create_text
    commit_attempts = []

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/_commits"):
            commit_attempts.append(name)
            if len(commit_attempts) > after:
                raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
