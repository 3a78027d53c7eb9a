"""Validation of CSV export lines against the declared schemas.

Each line is assigned the first outcome that applies:

* ``header``: the first line of its file;
* ``malformed``: unknown table, invalid quoting, wrong number of fields, or blank;
* ``bad_value``: a field is not valid for its column's type;
* ``missing_value``: a required column is empty;
* ``duplicate_key``: an earlier line of the table was loaded with the same id;
* ``loaded``.

The first four are row-level checks. Lines that pass them are marked ``accepted`` until they have
been checked for duplicate keys.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from lanewise.functions.csv_fields import (
    is_fully_parsed,
    field_text,
    is_valid_for_type,
    split_raw_fields,
    strip_carriage_return,
)
from lanewise.functions.relational import lookup
from lanewise.sources.schemas import BASE_TABLES, TABLES_WITH_DUPLICATES

HEADER = "header"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"
ACCEPTED = "accepted"
DUPLICATE_KEY = "duplicate_key"
LOADED = "loaded"
ERROR_OUTCOMES = (MALFORMED, BAD_VALUE, MISSING_VALUE)

# Composite key that identifies a record across all tables.
RECORD_KEY = ("record_id", "table_name")


def _validation_outcome(schema: StructType) -> Column:
    """Return the outcome of validating the strings in the ``values`` column against ``schema``."""
    raw_values = {field: get("values", i) for i, field in enumerate(schema)}
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    has_valid_types = reduce(
        operator.and_,
        [
            is_valid_for_type(raw_values[field], field.dataType)
            for field in non_string_fields
        ],
    )
    required_values = array(
        *[raw_values[field] for field in schema if not field.nullable]
    )
    # `exists` also excludes these checks from whole-stage codegen, which would combine the checks
    # for all tables into one method too large to JIT-compile and run at less than half the speed.
    return (
        when(size("values") != len(schema), MALFORMED)
        .when(~has_valid_types, BAD_VALUE)
        .when(exists(required_values, isnull), MISSING_VALUE)
        .otherwise(ACCEPTED)
    )


def _typed_columns(table_name: str) -> list[Column]:
    return [
        col("values")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(BASE_TABLES[table_name])
    ]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, adding ``values``, ``outcome`` and, if accepted, ``record_id``."""
    record, fields = col("record"), col("fields")
    table_outcomes = [
        when(col("table_name") == name, _validation_outcome(schema))
        for name, schema in BASE_TABLES.items()
    ]
    outcome = (
        when(col("line_no") <= 1, HEADER)
        .when(~is_fully_parsed(fields, record), MALFORMED)
        .otherwise(coalesce(*table_outcomes, lit(MALFORMED)))
    )
    record_id = when(col("outcome") == ACCEPTED, col("values")[0].cast("long"))
    return (
        lines.withColumn("record", strip_carriage_return(col("line_text")))
        .withColumn("fields", split_raw_fields(record))
        .withColumn("values", transform(fields, field_text))
        .withColumn("outcome", outcome)
        .select(*lines.columns, "outcome", record_id.alias("record_id"), "values")
    )


def contested_ids(accepted: DataFrame) -> DataFrame:
    """Return the keys that occur on multiple accepted lines, each with its ``first_line_id``."""
    first = F.min("line_id").alias("first_line_id")
    last = F.max("line_id").alias("last")
    line_id_bounds = accepted.groupBy(*RECORD_KEY).agg(first, last)
    return line_id_bounds.filter(col("first_line_id") < col("last")).drop("last")


def resolve_duplicate_keys(
    accepted: DataFrame, duplicate_keys: DataFrame, *first_line_cols: Column
) -> DataFrame:
    """Return lines matching :func:`contested_ids` with their final outcome and ``first_line_cols``.

    The first line for each key is loaded. In tables that allow duplicates, so is any later line
    with the same values after casting: ``1.5`` equals ``"1.50"``.
    """
    json_exprs = [
        when(col("table_name") == name, to_json(struct(*_typed_columns(name))))
        for name in TABLES_WITH_DUPLICATES
    ]
    row_json = coalesce(*json_exprs)
    is_first = col("line_id") == col("first_line_id")
    candidates = lookup(accepted, duplicate_keys, RECORD_KEY)
    first_lines = candidates.filter(is_first).select(
        *RECORD_KEY, row_json.alias("original"), *first_line_cols
    )
    outcome = when(is_first | (row_json == col("original")), LOADED).otherwise(
        DUPLICATE_KEY
    )
    resolved = lookup(candidates, first_lines, RECORD_KEY).withColumn(
        "outcome", outcome
    )
    return resolved.drop("first_line_id", "original")


def cast_records(loaded: DataFrame, table_name: str, *extra_cols: str) -> DataFrame:
    """Select one table's lines and cast them to its declared schema."""
    table_lines = loaded.filter(col("table_name") == table_name)
    return table_lines.select(*_typed_columns(table_name), *extra_cols)


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Select the source location, raw text and reason needed to find and fix each rejected line."""
    location_cols = ("line_id", "table_name", "file_name", "line_no")
    return rejected.select(*location_cols, "line_text", col("outcome").alias("reason"))
