"""Batch evaluation of saved dashboard views, using two scans of the mart per 64 views.

A view filters orders by an inclusive date range and by lists of cities, categories and carriers.
A missing date disables the date filter. A null list matches all values, and an empty list none.

Views are compiled to predicates rather than joined to the mart. Each batch becomes one expression
that computes a bitmask of the views matching each row. Rows are aggregated by bitmask, and only the
aggregates are then exploded to one row per view.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    to_date,
    when,
)

from lanewise.functions.formatting import format_percent
from lanewise.functions.literals import create_small_df
from lanewise.functions.relational import union_all
from lanewise.functions.rounding import share, share_or_zero
from lanewise.operators.dashboard import FILTER_DIMENSIONS
from lanewise.operators.metrics import (
    CUSTOMER_TOTALS,
    METRICS,
    ORDER_TOTALS,
    customer_totals,
    order_totals,
    repeat_flag,
    sum_totals,
)
from lanewise.sources.schemas import DASHBOARD_VIEWS
from lanewise.sources.scratch import cut_lineage

# Maps the metric names used in saved views to their definitions.
VIEW_METRICS = {
    "GMV": METRICS["gmv"],
    "orders": METRICS["orders"],
    "delayed_order_rate": METRICS["delayed_order_rate"],
    "repeat_rate": METRICS["repeat_rate"],
}

# 2^14 registers give a customer sketch a standard error of 0.8%, in at most 16 KiB.
SKETCH_PRECISION = 14

PANELS = (
    "kpi",
    "series",
    "breakdown",
    "carrier_delay",
    "city_delay",
    "category",
    "insight",
)

# Returns a view's grouping dimensions, each mapped to whether it needs customer counts.
SplitSelector = Callable[[Row], Mapping[str, bool]]

_TOTAL_DIMENSION = "all"
_VIEWS_PER_MASK = 64


def _day() -> Column:
    return to_date("created_at").alias("day")


def _batch_views(views: DataFrame) -> Iterator[list[Row]]:
    """Yield batches of views that fit in one bitmask, or one empty batch if there are no views."""
    view_iter = views.toLocalIterator()
    yield list(islice(view_iter, _VIEWS_PER_MASK))
    while batch := list(islice(view_iter, _VIEWS_PER_MASK)):
        yield batch


def _view_predicate(view: Row) -> Column:
    predicate = lit(True)
    if view.start_date and view.end_date:
        predicate = col("day").between(
            view.start_date.isoformat(), view.end_date.isoformat()
        )
    for dimension, labels in zip(
        FILTER_DIMENSIONS, (view.cities, view.categories, view.carriers)
    ):
        if labels is not None:
            predicate &= col(dimension).isin(labels)
    return predicate


def _build_bitmask(bit_positions: Sequence[int]) -> Column:
    """Return a signed 64-bit literal with the given bits set."""
    return lit(
        sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bit_positions)
    ).cast("long")


def _with_view_mask(df: DataFrame, batch: list[Row]) -> DataFrame:
    """Add ``mask``, a bitmask of the views that match each row's ``day`` and dimension values."""
    view_masks = [
        when(_view_predicate(view), _build_bitmask([bit])).otherwise(0)
        for bit, view in enumerate(batch)
    ]
    return df.withColumn("mask", sum(view_masks, _build_bitmask([])))


def _explode_views(df: DataFrame, batch: list[Row]) -> DataFrame:
    """Explode each row into one row per view set in its ``mask``."""
    view_ids = lit([view.view_id for view in batch]).cast("array<long>")
    exploded = df.select("*", posexplode(view_ids).alias("slot", "view_id"))
    return exploded.filter(bit_get("mask", "slot") == 1)


def _explode_splits(
    df: DataFrame, view_dimensions: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode rows by dimension, adding its ``label`` and limiting ``mask`` to views that use it."""
    splits = []
    for dimension in sorted({_TOTAL_DIMENSION}.union(*view_dimensions)):
        label = (
            lit(_TOTAL_DIMENSION) if dimension == _TOTAL_DIMENSION else col(dimension)
        )
        bits = [
            bit
            for bit, dimensions in enumerate(view_dimensions)
            if dimension in dimensions
        ]
        fields = (
            lit(dimension).alias("dimension"),
            label.alias("label"),
            _build_bitmask(bits).alias("wanted"),
        )
        splits.append(struct(*fields))
    exploded = df.select("*", inline(array(*splits)))
    return exploded.withColumn("mask", col("mask").bitwiseAND(col("wanted"))).filter(
        "mask != 0"
    )


def _split_totals(
    mart: DataFrame, views: DataFrame, select_splits: SplitSelector
) -> DataFrame:
    """Compute all totals per view, dimension and label. Views that match no orders are omitted."""
    keys = ("view_id", "dimension", "label")
    partials = []
    for batch in _batch_views(views):
        masked, view_splits = _with_view_mask(mart.select("*", _day()), batch), [
            select_splits(view) for view in batch
        ]
        order_aggs = masked.groupBy("mask", "month", *FILTER_DIMENSIONS).agg(
            *order_totals(mart)
        )
        customer_aggs = (
            _explode_splits(
                masked,
                [[name for name in splits if splits[name]] for splits in view_splits],
            )
            .groupBy("customer_id", "dimension", "label")
            .agg(bit_or("mask").alias("mask"), repeat_flag())
            .groupBy("mask", "dimension", "label")
            .agg(*customer_totals())
        )
        partials += [
            _explode_views(_explode_splits(order_aggs, view_splits), batch).select(
                *keys, *ORDER_TOTALS
            ),
            _explode_views(customer_aggs, batch).select(*keys, *CUSTOMER_TOTALS),
        ]
    return (
        union_all(partials)
        .groupBy(*keys)
        .agg(*sum_totals(*ORDER_TOTALS, *CUSTOMER_TOTALS))
    )


def _panel_splits(view: Row) -> dict[str, bool]:
    breakdown = "carrier" if view.breakdown == "carrier" else "city"
    return {_TOTAL_DIMENSION: True} | dict.fromkeys(
        ["month", breakdown], view.metric == "repeat_rate"
    )


def _insight_splits(view: Row) -> dict[str, bool]:
    return {_TOTAL_DIMENSION: True} | dict.fromkeys(FILTER_DIMENSIONS, False)


def _unfiltered_view(
    mart: DataFrame, metric: str = "GMV", breakdown: str = "city"
) -> DataFrame:
    view = (0, None, None, None, None, None, metric, breakdown)
    return create_small_df(mart.sparkSession, [view], DASHBOARD_VIEWS.toDDL())


def view_panels(mart: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each view's four KPIs, and its selected metric by month and by city or carrier.

    Unrecognised metrics produce null values.
    """
    return _build_panels(_split_totals(mart, views, _panel_splits), views)


def _build_panels(totals: DataFrame, views: DataFrame) -> DataFrame:
    dimension = col("dimension")
    metric = col("metric")
    panel = when(dimension == _TOTAL_DIMENSION, "kpi").when(
        dimension == "month", "series"
    )
    panel_metrics = when(
        dimension == _TOTAL_DIMENSION, lit(list(VIEW_METRICS))
    ).otherwise(array(metric))
    values = [
        when(metric == name, spec.value().cast("double"))
        for name, spec in VIEW_METRICS.items()
    ]
    return (
        totals.join(views.select("view_id", "metric"), "view_id")
        .withColumn("metric", explode(panel_metrics))
        .withColumns(
            {"panel": panel.otherwise("breakdown"), "value": coalesce(*values)}
        )
        .select("view_id", "panel", "label", "metric", "value")
    )


def slice_insights(mart: DataFrame) -> DataFrame:
    """Return :func:`view_insights` for all rows of a mart or mart slice, in display order."""
    return (
        view_insights(mart, _unfiltered_view(mart)).drop("view_id").orderBy("position")
    )


def slice_panels(
    mart: DataFrame, metric: str, breakdown: str, panels: Sequence[str] = PANELS
) -> DataFrame:
    """Compute the requested dashboard :data:`PANELS` over all rows of a mart or mart slice.

    ``position`` ranks the rows of a breakdown or ranking, highest first, and orders the insights.
    """
    if not set(panels) <= set(PANELS):
        raise ValueError(f"choose panels from {PANELS}")
    view = _unfiltered_view(mart, metric, breakdown)
    dimension = col("dimension")
    panel_splits = _panel_splits(Row(metric=metric, breakdown=breakdown))
    totals = cut_lineage(
        _split_totals(mart, view, lambda row: _insight_splits(row) | panel_splits)
    )

    def build_ranking(df: DataFrame, panel: Column, metric_name: str) -> DataFrame:
        value = VIEW_METRICS[metric_name].value().cast("double")
        return df.select(panel, "label", lit(metric_name), value).toDF(
            "panel", "label", "metric", "value"
        )

    delay_totals = totals.filter(
        dimension.isin("carrier", "city") & (col("outcomes") > 0)
    )
    insights = _build_insights(totals).withColumnRenamed("topic", "label")
    panel_dfs = [
        _build_panels(totals.filter(dimension.isin(*panel_splits)), view),
        build_ranking(
            delay_totals, concat(dimension, lit("_delay")), "delayed_order_rate"
        ),
        build_ranking(totals.filter(dimension == "category"), dimension, "GMV"),
        insights.withColumn("panel", lit("insight")),
    ]
    rank = row_number().over(
        Window.partitionBy("panel").orderBy(desc("value"), "label")
    )
    position = when(~col("panel").isin("kpi", "series"), coalesce("position", rank))
    selected = union_all(panel_dfs).filter(col("panel").isin(*panels))
    return selected.select(
        "panel", "label", "metric", "value", position.alias("position"), "text"
    )


def view_insights(mart: DataFrame, views: DataFrame) -> DataFrame:
    """Generate up to five insights per view. The two delay insights need a completed shipment."""
    return _build_insights(_split_totals(mart, views, _insight_splits))


def _build_insights(totals: DataFrame) -> DataFrame:
    def ranking_struct(dimension: str, score: Column, *columns: str) -> Column:
        is_rankable = (col("dimension") == dimension) & score.isNotNull()
        return when(is_rankable, struct((-score).alias("negated"), "label", *columns))

    late_rate = share("delayed", "outcomes")
    carrier_struct = ranking_struct("carrier", late_rate, "delayed", "outcomes")
    view_stats = totals.groupBy("view_id").agg(
        *[
            F.max(when(col("dimension") == _TOTAL_DIMENSION, col(name))).alias(name)
            for name in ("gmv", "orders", *CUSTOMER_TOTALS)
        ],
        F.min(ranking_struct("category", col("gmv"), "gmv")).alias("top_category"),
        F.min(carrier_struct).alias("worst_carrier"),
        F.max(carrier_struct).alias("best_carrier"),
        F.min(ranking_struct("city", late_rate, "delayed", "outcomes")).alias(
            "worst_city"
        ),
    )
    insights = [
        struct(
            lit(position).alias("position"),
            lit(topic).alias("topic"),
            text.alias("text"),
        )
        for position, (topic, text) in enumerate(
            _insight_text_columns().items(), start=1
        )
    ]
    return view_stats.select("view_id", inline(array(*insights))).filter(
        col("text").isNotNull()
    )


def _insight_text_columns() -> dict[str, Column]:
    def late_rate_args(column: str) -> tuple[str, Column]:
        return f"{column}.label", format_percent(
            f"{column}.delayed", f"{column}.outcomes", places=0
        )

    # Templates for the five insights, keyed by topic and in display order.
    templates = {
        "gmv": "GMV in this view is %s across %s orders.",
        "category": "%s is the biggest category by GMV (%s here).",
        "carrier": "Worst carrier: %s at %s delayed; best: %s at %s.",
        "city": "Worst city for delays: %s (%s late).",
        "repeat": "Overall repeat rate here is %s.",
    }
    format_args = {
        "gmv": (METRICS["gmv"].text(), METRICS["orders"].text()),
        "category": (
            "top_category.label",
            format_percent("top_category.gmv", "gmv", places=0),
        ),
        "carrier": (*late_rate_args("worst_carrier"), *late_rate_args("best_carrier")),
        "city": late_rate_args("worst_city"),
        "repeat": (METRICS["repeat_rate"].text(),),
    }
    return {
        topic: when(
            isnotnull(format_args[topic][0]),
            format_string(template, *format_args[topic]),
        )
        for topic, template in templates.items()
    }


def customer_sketches(mart: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Build order counts and mergeable HyperLogLog customer sketches by day and filter dimensions.

    Repeat and non-repeat customers have separate sketches. The two sets are disjoint, so their
    estimates are additive and the repeat customer estimate never exceeds the total.
    """
    return mart.groupBy(_day(), *FILTER_DIMENSIONS, "is_repeat_customer").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", precision).alias("customers"),
    )


def approx_view_customers(sketches: DataFrame, views: DataFrame) -> DataFrame:
    """Compute exact orders and estimated customers per view from :func:`customer_sketches` only."""
    estimates = (
        union_all(
            _explode_views(_with_view_mask(sketches, batch), batch)
            for batch in _batch_views(views)
        )
        .groupBy("view_id", "is_repeat_customer")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
        .withColumn("repeat_customers", col("customers") * col("is_repeat_customer"))
    )
    return (
        union_all([estimates, views.select("view_id")])
        .groupBy("view_id")
        .agg(*sum_totals("orders", *CUSTOMER_TOTALS))
        .withColumn("repeat_rate", share_or_zero("repeat_customers", "customers"))
    )
