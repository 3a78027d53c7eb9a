"""Pass small driver-side values, such as model coefficients, to Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Send an array literal to the JVM in one call; ``lit`` makes several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows and a DDL schema string.

    Using Arrow avoids starting a Python worker and gives Spark an accurate size estimate.
    """
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table([list(col) for col in columns], schema.names), schema
    )
