"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, from_json, inline, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from lanewise.llm.arrays import CHUNK_BYTES, iter_text_chunks
from lanewise.session import defaults
from lanewise.sources.scratch import cut_lineage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    schema = StructType.fromDDL(schema_ddl)
    payload = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(payload), ArrayType(schema)))
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` and have Spark delete its upstream shuffle files immediately.

    Otherwise they stay on the executors' disks until the driver JVM's next garbage collection.
    """
    with defaults(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = df.select("*")
    return cut_lineage(cleanup_enabled_df)


def coalesce_checkpoint(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Coalesce a checkpoint to the partitions its row count needs, or one per core if that is more.

    A checkpoint keeps the partitioning of the stage that produced it, however few rows remain.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(math.ceil(df.count() / rows_per_task), num_cores))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample ``doc_id`` and ``label_col`` for at most ``max_examples`` documents by id hash.

    Null ids and labels are dropped. A document with several labels keeps the maximum.
    """
    deduped_df = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    return deduped_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def text_function(
    func: Callable[[pa.Array], Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that passes whole texts to ``func`` in chunks of about ``chunk_bytes``.

    Spark broadcasts any large model that ``func`` references.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        results = [pa.array(func(chunk["text"]), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)
