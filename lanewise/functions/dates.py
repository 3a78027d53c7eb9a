"""Date arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input to the session time
zone, where some wall-clock times do not exist. These expressions use dates and intervals instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    unix_date,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the calendar month as the ``yyyy-MM-01`` string used in results."""
    return month_start(timestamp).cast("string")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_date(timestamp), "week")


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since the Unix epoch."""
    return unix_date(to_date(timestamp))


def midnight(day: dt.date) -> Column:
    """Return the start of ``day`` as a timezone-naive timestamp."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def add_days(timestamp: str, days: Column | int) -> Column:
    """Add 24-hour days to a timestamp. Unlike ``date_add``, this preserves the time of day."""
    return col(timestamp) + make_dt_interval(lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
