"""Reconciliation checks that the report and mart joins do not drop or duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from lanewise.functions.dates import month_start
from lanewise.functions.definitions import is_late, line_gmv, money_or_zero
from lanewise.functions.relational import union_all
from lanewise.functions.rounding import share
from lanewise.operators.baskets import order_gmv
from lanewise.operators.metrics import totals_by
from lanewise.operators.retention import repeat_customer_flag
from lanewise.operators.sales import attributed_lines
from lanewise.operators.shipments import filter_completed


def reconcile_totals(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Compare seven metrics from the raw tables with their values after joins and aggregation.

    Metrics are compared as exact fractions. A failed check does not raise; it indicates a data
    quality issue, such as line items with no matching order.
    """
    metric_dfs = [
        *_expected_metrics(orders, items, shipments),
        *_actual_metrics(orders, customers, items, products, mart),
    ]
    expected = F.max("expected")
    actual = F.max("actual")
    return (
        union_all(metric_dfs)
        .groupBy("check_name")
        .agg(
            share(expected.top, expected.bottom).alias("expected"),
            share(actual.top, actual.bottom).alias("actual"),
            (expected.top * actual.bottom == actual.top * expected.bottom).alias("ok"),
        )
    )


def _fraction(numerator: Column | str, denominator: Column | None = None) -> Column:
    divisor = lit(1) if denominator is None else greatest(denominator, lit(1))
    return struct(
        money_or_zero(numerator).alias("top"), divisor.cast("long").alias("bottom")
    )


def _compute_check_metrics(
    output_col: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per check, with its fraction computed over ``df`` in ``output_col``."""
    entries = [
        struct(lit(name).alias("check_name"), metric.alias(output_col))
        for name, metric in checks.items()
    ]
    return df.select(array(*entries).alias("checks")).select(inline("checks"))


def _expected_metrics(
    orders: DataFrame, items: DataFrame, shipments: DataFrame
) -> list[DataFrame]:
    row_count = count("*")
    sources = [
        (
            items,
            _fraction(F.sum(line_gmv())),
            ["gmv_by_order", "gmv_joined", "mart_gmv"],
        ),
        (orders, _fraction(row_count), ["orders_by_month", "mart_orders"]),
        (
            filter_completed(shipments),
            _fraction(count_if(is_late()), row_count),
            ["mart_delayed_rate"],
        ),
        (
            repeat_customer_flag(orders),
            _fraction(F.sum("is_repeat_customer"), row_count),
            ["mart_repeat_rate"],
        ),
    ]
    return [
        _compute_check_metrics("expected", source, dict.fromkeys(check_names, metric))
        for source, metric, check_names in sources
    ]


def _actual_metrics(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    mart: DataFrame,
) -> list[DataFrame]:
    joined = attributed_lines(items, orders, customers, products)
    monthly = orders.groupBy(month_start("created_at")).count()
    mart_checks = {
        "mart_gmv": _fraction("gmv"),
        "mart_orders": _fraction("orders"),
        "mart_delayed_rate": _fraction("delayed", col("outcomes")),
        "mart_repeat_rate": _fraction("repeat_customers", col("customers")),
    }
    return [
        _compute_check_metrics(
            "actual", order_gmv(items), {"gmv_by_order": _fraction(F.sum("gmv"))}
        ),
        _compute_check_metrics(
            "actual", joined, {"gmv_joined": _fraction(F.sum(line_gmv()))}
        ),
        _compute_check_metrics(
            "actual", monthly, {"orders_by_month": _fraction(F.sum("count"))}
        ),
        _compute_check_metrics("actual", totals_by(mart, []), mart_checks),
    ]
