"""Format numeric columns as display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, zeroifnull

from lanewise.functions.rounding import Number, decimal_ratio, exact

CRORE = 10_000_000
BILLION = 1_000_000_000


def format_billions(amount: Number) -> Column:
    """Format an amount in billions, e.g. ``3.40 E9``, rounding half away from zero."""
    return concat(decimal_ratio(amount, BILLION, 2).cast("string"), lit(" E9"))


def format_crore(amount: Number) -> Column:
    """Format an amount in crores, e.g. ``₹1,234.50 Cr``, rounding half to even."""
    crores = decimal_ratio(amount, CRORE, 2, half_even=True)
    return concat(lit("₹"), format_number(crores, 2), lit(" Cr"))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return format_number(count, 0)


def format_percent(part: Number, total: Number, places: int = 1) -> Column:
    """Format a percentage, e.g. ``7.0%``, rounding half to even. A zero or null total gives 0."""
    percentage = decimal_ratio(exact(part) * 100, total, places, half_even=True)
    return concat(zeroifnull(percentage).cast("string"), lit("%"))
