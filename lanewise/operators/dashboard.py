"""Dashboard queries over the mart or a filtered slice of it."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from lanewise.functions.dates import midnight
from lanewise.functions.relational import over_all_rows
from lanewise.functions.rounding import share
from lanewise.operators.metrics import (
    ALL_METRICS,
    CUSTOMER_TOTALS,
    METRICS,
    ORDER_TOTALS,
    customer_totals,
    metric_values,
    order_totals,
    repeat_flag,
    sum_totals,
    totals_by,
)

FILTER_DIMENSIONS = ("city", "category", "carrier")
BREAKDOWN_DIMENSIONS = ("city", "carrier")

# All cube dimensions, and the subset that can vary across a customer's orders.
_CUBE_DIMENSIONS = ("month", "city", "category", "carrier")
_ORDER_DIMENSIONS = ("month", "category", "carrier")
# Each subset of the order dimensions is a prefix of one of these, so three sorts cover all eight.
_SORT_ORDERS = (_ORDER_DIMENSIONS, ("category", "carrier"), ("carrier", "month"))
_ROLL_UPS = {
    "_".join(("first", *sort_order[:prefix_len])): sort_order[:prefix_len]
    for sort_order in _SORT_ORDERS
    for prefix_len in range(len(sort_order) + 1)
}
# The cube cells for this many orders take about 50 MB per sort.
CUBE_ORDERS_PER_TASK = 250_000

Labels = Sequence[str | None] | None


def date_bounds(mart: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest order dates."""
    return mart.agg(
        to_date(F.min("created_at")).alias("min_date"),
        to_date(F.max("created_at")).alias("max_date"),
    )


def _explode_dimensions(mart: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one per dimension. Unlike ``unpivot``, this preserves partitioning."""
    pairs = [struct(lit(name), col(name).alias("value")) for name in dimensions]
    return mart.select("*", inline(array(*pairs)).alias("dimension", "value"))


def filter_options(mart: DataFrame) -> DataFrame:
    """Return the distinct cities, categories and carriers available as filter values."""
    labels = _explode_dimensions(mart, FILTER_DIMENSIONS).select("dimension", "value")
    return labels.distinct().orderBy("dimension", "value")


def mart_slice(
    mart: DataFrame,
    date_range: Sequence[dt.date | None] | None = None,
    cities: Labels = None,
    categories: Labels = None,
    carriers: Labels = None,
) -> DataFrame:
    """Filter the mart to orders placed within ``date_range`` (inclusive) with the selected labels.

    A range missing either bound is ignored. ``None`` matches all labels; an empty list matches none.
    """
    bounds = [day for day in date_range or () if day is not None]
    if len(bounds) == 2:
        mart = mart.filter(_placed_between(*bounds))
    for dimension, selected in zip(FILTER_DIMENSIONS, (cities, categories, carriers)):
        if selected is not None:
            mart = mart.filter(col(dimension).isin(list(selected)))
    return mart


def _placed_between(start: dt.date, end: dt.date) -> Column:
    # The month predicate is logically redundant, but enables partition pruning on a stored mart.
    month_filter = col("month").between(
        start.replace(day=1).isoformat(), end.isoformat()
    )
    return (
        month_filter
        & (col("created_at") >= midnight(start))
        & (to_date("created_at") <= end)
    )


def kpi_summary(mart: DataFrame) -> DataFrame:
    """Return a single row with the four metrics and their formatted display labels."""
    labels = [metric.text().alias(f"{name}_label") for name, metric in METRICS.items()]
    return totals_by(mart, []).select(*metric_values(), *labels)


def metric_by_month(mart: DataFrame, metrics: Sequence[str] = ALL_METRICS) -> DataFrame:
    """Compute the selected metrics for each month that has orders."""
    metric_cols = metric_values(metrics)
    return (
        totals_by(mart, ["month"], metrics)
        .select("month", *metric_cols)
        .orderBy("month")
    )


def metric_breakdown(
    mart: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS,
) -> DataFrame:
    """Compute the selected metrics per dimension value, sorted by the first metric descending."""
    return (
        totals_by(
            _explode_dimensions(mart, dimensions), ["dimension", "value"], metrics
        )
        .select("dimension", "value", *metric_values(metrics))
        .orderBy("dimension", desc(metrics[0]), "value")
    )


def delay_ranking(
    mart: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS
) -> DataFrame:
    """Rank each dimension's values by late rate descending, omitting values with no outcomes."""
    rank_window = Window.partitionBy("dimension").orderBy(desc("delayed_rate"), "value")
    return (
        _explode_dimensions(mart.filter(col("has_outcome") == 1), dimensions)
        .groupBy("dimension", "value")
        .agg(avg("is_delayed").alias("delayed_rate"))
        .withColumn("rank", row_number().over(rank_window))
        .orderBy("dimension", "rank")
    )


def category_ranking(mart: DataFrame) -> DataFrame:
    """Rank main categories by full order GMV and add each one's share of the total."""
    return (
        mart.groupBy("category")
        .agg(*sum_totals("gmv"))
        .withColumn("share", share("gmv", over_all_rows(F.sum("gmv"))))
        .withColumn("rank", row_number().over(Window.orderBy(desc("gmv"), "category")))
        .orderBy("rank")
    )


def _customer_cells(mart: DataFrame, order_count: int | None) -> DataFrame:
    """Aggregate per customer at the cube's finest grain, with a flag for each of :data:`_ROLL_UPS`.

    Within each group of a roll-up, exactly one cell per customer has that roll-up's flag set.
    """
    cells = mart.groupBy("customer_id", *_CUBE_DIMENSIONS).agg(
        *order_totals(mart), repeat_flag()
    )
    if order_count is not None:
        parallelism = mart.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(order_count / CUBE_ORDERS_PER_TASK))
        cells = cells.repartition(num_partitions, "customer_id")
    for sort_order in _SORT_ORDERS:
        window = Window.partitionBy("customer_id", "city").orderBy(*sort_order)
        changed = [~col(name).eqNullSafe(lag(name).over(window)) for name in sort_order]
        flags = {
            flag_col: reduce(
                or_, changed[: len(group_cols)], row_number().over(window) == 1
            )
            for flag_col, group_cols in _ROLL_UPS.items()
            if group_cols == sort_order[: len(group_cols)]
            and flag_col not in cells.columns
        }
        cells = cells.withColumns(flags)
    return cells


def metric_cube(mart: DataFrame, order_count: int | None = None) -> DataFrame:
    """Compute the four metrics for all 16 roll-ups of month, city, category and carrier.

    A null dimension means all values.

    ``DataFrame.cube`` would shuffle every order 16 times for each distinct count. Instead, each
    customer is flagged once per group, which makes customer counts additive like order counts. Rows
    are pre-aggregated by dimension before being exploded into roll-ups. Each customer has one city,
    so customer counts are additive across cities without a flag.

    ``order_count``, the approximate size of the mart, keeps the sort partitions small as the mart
    grows. It never affects the result. If omitted, the session config determines the partitioning.
    """

    def build_roll_up(flag_col: str, group_cols: Sequence[str]) -> Column:
        return struct(
            *[
                when(lit(dim in group_cols), col(dim)).alias(dim)
                for dim in _ORDER_DIMENSIONS
            ],
            count_if(flag_col).alias("customers"),
            F.sum(when(col(flag_col), col("is_repeat_customer"))).alias(
                "repeat_customers"
            ),
        )

    roll_ups = array(
        *[
            build_roll_up(flag_col, group_cols)
            for flag_col, group_cols in _ROLL_UPS.items()
        ]
    )
    return (
        _customer_cells(mart, order_count)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*sum_totals(*ORDER_TOTALS), roll_ups.alias("roll_ups"))
        .select("city", *ORDER_TOTALS, inline("roll_ups"))
        .groupingSets([_CUBE_DIMENSIONS, _ORDER_DIMENSIONS], *_CUBE_DIMENSIONS)
        .agg(*sum_totals(*ORDER_TOTALS, *CUSTOMER_TOTALS))
        .select(*_CUBE_DIMENSIONS, *metric_values())
    )
