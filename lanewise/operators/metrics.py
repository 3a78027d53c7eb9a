"""The four dashboard metrics, each computed from totals over the filtered mart rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from lanewise.functions.definitions import money_or_zero
from lanewise.functions.formatting import format_count, format_crore, format_percent
from lanewise.functions.rounding import share_or_zero

# Order totals are additive across any grouping of orders; customer totals are non-additive.
ORDER_TOTALS = ("gmv", "orders", "outcomes", "delayed")
CUSTOMER_TOTALS = ("customers", "repeat_customers")


class Metric(NamedTuple):
    """Expression builders that derive a metric's value and display text from the totals."""

    value: Callable[[], Column]
    text: Callable[[], Column]


def _rate(numerator: str, denominator: str) -> Metric:
    return Metric(
        lambda: share_or_zero(numerator, denominator),
        lambda: format_percent(numerator, denominator),
    )


METRICS = {
    "gmv": Metric(lambda: col("gmv"), lambda: format_crore("gmv")),
    "orders": Metric(lambda: col("orders"), lambda: format_count("orders")),
    "delayed_order_rate": _rate("delayed", "outcomes"),
    "repeat_rate": _rate("repeat_customers", "customers"),
}
ALL_METRICS = tuple(METRICS)


def metric_values(names: Sequence[str] = ALL_METRICS) -> list[Column]:
    """Return the named metrics as column expressions over the totals.

    Raises ``ValueError`` if ``names`` is empty or contains an unknown metric.
    """
    unknown = [name for name in names if name not in METRICS]
    if unknown or not names:
        raise ValueError(f"choose metrics from {list(METRICS)}, not {unknown}")
    return [METRICS[name].value().alias(name) for name in names]


def order_totals(mart: DataFrame) -> list[Column]:
    """Return aggregates that compute :data:`ORDER_TOTALS` from the full or aggregated mart."""
    order_count = F.sum("orders") if "orders" in mart.columns else count("*")
    return [
        money_or_zero(F.sum("gmv")).alias("gmv"),
        order_count.alias("orders"),
        F.sum("has_outcome").alias("outcomes"),
        F.sum("is_delayed").alias("delayed"),
    ]


def sum_totals(*totals: str) -> list[Column]:
    """Return aggregates that roll up subtotals under the same names. Empty input sums to 0."""
    return [
        (money_or_zero if name == "gmv" else zeroifnull)(F.sum(name)).alias(name)
        for name in totals
    ]


def repeat_flag() -> Column:
    """Return the aggregate that preserves ``is_repeat_customer`` when grouping by customer."""
    return F.max("is_repeat_customer").alias("is_repeat_customer")


def customer_totals() -> list[Column]:
    """Return aggregates that compute :data:`CUSTOMER_TOTALS` from one row per customer."""
    return [
        count("*").alias("customers"),
        F.sum("is_repeat_customer").alias("repeat_customers"),
    ]


def totals_by(
    mart: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Compute the totals required by ``metrics``, grouped by ``keys``.

    Pre-aggregating by group and customer gives both exact distinct counts in one shuffle.
    """
    if "repeat_rate" not in metrics:
        return mart.groupBy(*keys).agg(*order_totals(mart))
    per_customer = mart.groupBy(*keys, "customer_id").agg(
        *order_totals(mart), repeat_flag()
    )
    return per_customer.groupBy(*keys).agg(
        *sum_totals(*ORDER_TOTALS), *customer_totals()
    )
