"""Division and rounding for counts and amounts. A zero or null denominator gives null.

Rounding a floating-point quotient gets some ties wrong: 57/800 is stored as slightly less than
0.07125. The functions that round therefore use exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

Number = Column | str | int


def _to_column(value: Number) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def exact(value: Number) -> Column:
    """Convert a count or amount to decimal so that products of large counts do not overflow."""
    return _to_column(value) * lit(Decimal(1))


def share(numerator: Number, denominator: Number) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def share_or_zero(numerator: Number, denominator: Number) -> Column:
    """Return the unrounded quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(share(numerator, denominator), lit(0.0))


def decimal_ratio(
    numerator: Number, denominator: Number, places: int, half_even: bool = False
) -> Column:
    """Return a decimal quotient rounded to ``places``, half away from zero unless ``half_even``."""
    num, denom = exact(numerator), exact(denominator)
    dividend = F.abs(num) * (2 * 10**places) + F.abs(denom)
    divisor = when(denom != 0, F.abs(denom) * 2)
    unscaled_value = call_function("div", dividend, divisor)
    if half_even:
        unscaled_value = unscaled_value - (dividend % (divisor * 2) == divisor).cast(
            "int"
        )
    sign = when((num < 0) != (denom < 0), -1).otherwise(1)
    return unscaled_value * sign * lit(Decimal(1).scaleb(-places))


def ratio(numerator: Number, denominator: Number, places: int) -> Column:
    """Return the quotient as a double, rounded half away from zero."""
    return decimal_ratio(numerator, denominator, places).cast("double")


def percent(part: Number, total: Number, places: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero."""
    return ratio(exact(part) * 100, total, places)


def round_to_integer(amount: Column | str) -> Column:
    """Round a decimal amount half away from zero and cast it to long."""
    return F.round(amount).cast("long")
