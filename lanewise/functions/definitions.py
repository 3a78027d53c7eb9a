"""Business definitions shared by all analyses.

There are several definitions of "late", which give different rates for the same shipments:

* :func:`is_late`: the status starts with ``Late``. This is the standard definition.
* :func:`in_late_bucket`: the status is one of the three late buckets.
* :func:`is_not_on_time`: the status is anything but ``OnTime``, which includes lost parcels.
* :func:`is_past_promise`: the delivery date is after the promised date.

The status comes from the source system, which treats delivery *on* the promised date as late. It is
never recomputed from dates. Labels are matched exactly, including case and whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when
from pyspark.sql.types import DecimalType

# Source system labels for order statuses, delivery statuses and the in-house carrier.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
CLOSED_STATUSES = (DELIVERED, CANCELLED, "Returned")
ON_TIME = "OnTime"
LATE_PREFIX = "Late"
LATE_BUCKETS = ("Late_1_2d", "Late_3_5d", "Late_5p")
IN_TRANSIT = "InTransit"
OWN_FLEET = "InHouse"

# Output labels for a late first order, a missing city or category, and a missing carrier.
DELAYED = "Delayed"
UNKNOWN = "Unknown"
UNSHIPPED = "Unshipped"

# Minimum delivered orders for a repeat customer, and the repeat window after a first order.
REPEAT_MIN_DELIVERED = 2
REPEAT_WINDOW_DAYS = 90

# A lane is a (carrier, destination) pair.
LANE = ("carrier", "ship_to_city")

MONEY = DecimalType(33, 2)
FEE = DecimalType(38, 6)


def line_gmv() -> Column:
    """Return an order line's gross merchandise value before fees, or null if the price is null."""
    return col("quantity") * col("unit_price")


def line_fee() -> Column:
    """Return the platform fee revenue for an order line. ``platform_fee_pct`` is a fraction."""
    return line_gmv() * col("platform_fee_pct")


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the standard :data:`MONEY` type, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY)


def fill_unknown(label: Column | str) -> Column:
    """Replace null labels with :data:`UNKNOWN`."""
    return coalesce(label, lit(UNKNOWN))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def count_if_or_null(condition: Column) -> Column:
    """Count rows where the condition is true, returning null if it is null for every row."""
    return F.sum(condition.cast("int"))


def is_delivered() -> Column:
    """Check whether the *order* status is delivered, regardless of its shipments."""
    return col("status") == DELIVERED


def is_completed() -> Column:
    """Check whether the *shipment* has a delivery timestamp, regardless of order status."""
    return col("delivered_at").isNotNull()


def is_late() -> Column:
    """Check whether the delivery status starts with ``Late``; null if the status is null."""
    return col("delivery_status").startswith(LATE_PREFIX)


def in_late_bucket() -> Column:
    """Check whether the delivery status is in :data:`LATE_BUCKETS`; null if the status is null."""
    return col("delivery_status").isin(*LATE_BUCKETS)


def is_not_on_time() -> Column:
    """Check whether the delivery status is not ``OnTime``; null if the status is null."""
    return col("delivery_status") != ON_TIME


def days_past_promise() -> Column:
    """Return calendar days from the promised date to delivery; negative when early."""
    return datediff("delivered_at", "promised_delivery_date")


def is_past_promise() -> Column:
    """Check whether the delivery date is after the promised date."""
    return days_past_promise() > 0


def promise_days() -> Column:
    """Return the promised lead time in calendar days from order creation."""
    return datediff("promised_delivery_date", "created_at")
