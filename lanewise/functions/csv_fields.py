"""Strict parsing and validation of a single CSV record.

Spark's CSV reader repairs malformed quoting, rounds extra decimal places and accepts values such as
``+5`` and ``1e3``. These stricter checks let a load quarantine such records with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

# Matches an RFC 4180 field and its leading comma, anchored to the end of the previous match.
# Possessive quantifiers avoid backtracking and stack growth on long fields.
_NEXT_FIELD = r'\G,("(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first malformed quote."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def is_fully_parsed(fields: Column, record: Column) -> Column:
    """Check that :func:`split_raw_fields` consumed the whole record, so its quoting is valid."""
    return array_join(fields, ",") == record


def field_text(field: Column) -> Column:
    """Unquote a raw field without trimming whitespace. Empty fields become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_valid_for_type(text: Column, data_type: DataType) -> Column:
    """Check that ``text`` is null, or is well formed and within range for ``data_type``."""
    well_formed = text.rlike(rf"\A{_get_type_pattern(data_type)}\z")
    return text.isNull() | (well_formed & text.try_cast(data_type).isNotNull())


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"-?\d+"
        case DecimalType():
            return rf"-?\d+(\.\d{{1,{data_type.scale}}})?"
        case DateType():
            return _DATE
        case TimestampNTZType():
            return _DATE + r" \d{2}:\d{2}:\d{2}"
    raise TypeError(f"no CSV form is defined for {data_type.simpleString()}")
