"""Read raw CSV exports as numbered, unparsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
    zeroifnull,
)

from lanewise.operators.running import with_running_sum
from lanewise.sources.files import Folder
from lanewise.sources.marketplace import table_path
from lanewise.sources.schemas import EXPORT_LINES, enforce_schema
from lanewise.sources.scratch import cut_lineage

# A million splits at the default 128 MB cover over 100 TB. Above that, use a shuffle join.
MAX_BROADCAST_SPLITS = 1_000_000

_LINES_TABLE = "export_lines"
_SPLIT_KEY = ["file_name", "split_start"]

# A file is named after its table, with an optional part number: shipments.csv, shipments_07.csv.gz.
_FILE_GLOB = "*.csv*"
_TABLE_IN_FILE_NAME = r"^(.+?)(?:[_-]\d+)*\.csv"
_TABLE_ALIASES = {"orders": "market_orders"}


def _has_lines_table(spark: SparkSession, input_dir: str) -> bool:
    return Folder(spark, table_path(input_dir, _LINES_TABLE)).exists()


def read_export_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``export_lines`` table in ``input_dir``, falling back to its raw CSV files."""
    if _has_lines_table(spark, input_dir):
        return enforce_schema(
            spark.read.parquet(table_path(input_dir, _LINES_TABLE)), _LINES_TABLE
        )
    return read_csv_files(spark, input_dir)


def input_digest(spark: SparkSession, input_dir: str) -> str:
    """Return a digest of the file listing that changes when an export is added or rewritten."""
    reader = spark.read.format("binaryFile")
    if _has_lines_table(spark, input_dir):
        files = reader.load(table_path(input_dir, _LINES_TABLE))
    else:
        files = reader.load(input_dir, pathGlobFilter=_FILE_GLOB)
    digest = zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files.agg(F.hex(digest)).first()[0]


def read_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all CSV lines, assigning a per-file line number and a global id in file name order.

    Large files are read in parallel splits. Only per-split line counts are shuffled and summed;
    a line's id is its position within its split plus the line count of all preceding splits.
    """
    raw_lines = spark.read.text(input_dir, lineSep="\n", pathGlobFilter=_FILE_GLOB)
    if raw_lines.isEmpty():
        raise FileNotFoundError(f"there are no CSV exports in {input_dir}")
    # Checkpoint to pin the split boundaries, which could change if Spark re-read the files.
    lines = cut_lineage(
        raw_lines.select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
            "_metadata.file_block_start",
            monotonically_increasing_id(),
            "value",
        ).toDF("file_name", "split_start", "position", "line_text")
    )
    split_offsets = _split_offsets(lines)
    if split_offsets.count() <= MAX_BROADCAST_SPLITS:
        split_offsets = broadcast(split_offsets)
    return (
        lines.join(split_offsets, _SPLIT_KEY)
        .withColumn("line_id", col("position") + col("shift"))
        .withColumn("line_no", (col("line_id") - col("header_id") + 1).cast("int"))
        .select(*EXPORT_LINES.names)
    )


def _split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's table name, position-to-id offset (``shift``) and file header line id."""
    counts = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.min("position").alias("first")
    )
    first_id = col("last_id") - col("lines") + 1
    return (
        with_running_sum(
            counts, [asc(name) for name in _SPLIT_KEY], last_id=col("lines")
        )
        .select(
            *_SPLIT_KEY,
            regexp_extract("file_name", _TABLE_IN_FILE_NAME, 1).alias("table_name"),
            (first_id - col("first")).alias("shift"),
            F.min(first_id).over(Window.partitionBy("file_name")).alias("header_id"),
        )
        .replace(_TABLE_ALIASES, subset=["table_name"])
    )
