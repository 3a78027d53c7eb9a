"""Lossless CSV export and import of the mart, for dashboards that cannot read Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StringType, StructField

from lanewise.sources.files import CommitLog
from lanewise.sources.schemas import ORDER_MART

# RFC 4180 quoting in UTF-8, preserving leading and trailing whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Values may contain newlines, so files are not splittable. Cap their size to keep reads parallel.
ROWS_PER_FILE = 1_000_000


def export_mart_csv(mart: DataFrame, export_dir: str) -> str:
    """Write the mart to a new subdirectory, commit it as the current export and return its path."""
    commit_log = CommitLog(mart.sparkSession, export_dir)
    folder = f"export-{commit_log.number + 1}-{uuid.uuid4().hex}"
    writer = mart.select(*ORDER_MART.names).write
    writer.options(**_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(f"{export_dir}/{folder}")
    commit_log.commit(folder=folder)
    return f"{export_dir}/{folder}"


def load_mart_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export committed to ``export_dir`` by :func:`export_mart_csv`."""
    latest_commit = CommitLog(spark, export_dir).record
    if not latest_commit:
        raise FileNotFoundError(f"no export has been finished in {export_dir}")
    return read_mart_csv(spark, f"{export_dir}/{latest_commit['folder']}")


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart CSV file or directory. A header mismatch or malformed record fails the read."""
    reader = spark.read.schema(ORDER_MART).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.select(*[_require_non_null(field) for field in ORDER_MART])


def _require_non_null(field: StructField) -> Column:
    """Enforce a non-null mart column: null strings become empty, and other nulls raise an error."""
    is_string = isinstance(field.dataType, StringType)
    fallback = (
        lit("") if is_string else raise_error(f"a mart record has no {field.name}")
    )
    return coalesce(field.name, fallback).alias(field.name)
