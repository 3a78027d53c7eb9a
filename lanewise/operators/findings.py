"""Consolidated findings report that summarises the analyses for marketplace and logistics leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    format_string,
    isnull,
    lit,
    nullifzero,
    replace,
    to_date,
    when,
)

from lanewise.functions.definitions import (
    LANE,
    OWN_FLEET,
    REPEAT_WINDOW_DAYS,
    is_completed,
    is_late,
    fill_unknown,
)
from lanewise.functions.formatting import format_count, format_crore, format_percent
from lanewise.functions.relational import lookup, union_all
from lanewise.functions.rounding import percent, share
from lanewise.operators import delivery, first_orders, quality, sales
from lanewise.operators.baskets import with_gmv
from lanewise.sources.scratch import cut_lineage

SECTIONS = (
    "Scope",
    "Data caveats",
    "Broken lanes",
    "Own fleet",
    "Category concentration",
    "First-order effect",
    "Run rate",
)

_ORDER_ISSUES = {
    "no_customer": "name an unknown customer and are absent from city and dashboard figures",
    "several_shipments": "have several shipment rows and weigh more in carrier and lane rates",
    "unshipped_not_cancelled": "have no shipment although they were not cancelled",
    "delivered_without_time": "are marked delivered, but their shipments have no delivery time",
    "delivered_before_created": "have a delivery dated before the order",
    "status_against_dates": "have a delivery status that contradicts their dates",
    "promise_off_tier": "were promised a date outside their delivery tier",
}

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def findings_report(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Return one row per finding, in report order, with its key ``figure``, unit and description.

    Findings whose figure is null, such as a rate with a zero denominator, are omitted.
    """
    lane_facts = cut_lineage(_lane_facts(shipments))
    order_facts = cut_lineage(_order_facts(orders, customers, items, shipments))
    findings = [
        _scope_findings(order_facts, items),
        _caveat_findings(
            order_facts, lane_facts, quality.delivery_vs_promise(orders, shipments)
        ),
        _lane_hotspot_findings(lane_facts.filter("delivered_orders > 0")),
        _own_fleet_findings(lane_facts.filter("delivered_orders > 0")),
        _concentration_findings(items, products),
        _first_order_findings(order_facts),
        _run_rate_findings(order_facts),
    ]
    numbered = [
        df.select(lit(number).alias("section_no"), lit(section).alias("section"), "*")
        for number, (section, df) in enumerate(zip(SECTIONS, findings), start=1)
    ]
    return sort_findings(union_all(numbered).filter(col("figure").isNotNull()))


def sort_findings(findings: DataFrame) -> DataFrame:
    """Sort findings by section, unit, figure (descending) and subject."""
    return findings.orderBy("section_no", "unit", desc("figure"), "subject")


def _lane_facts(shipments: DataFrame) -> DataFrame:
    """Count completed, late and incomplete rows per lane; the first two also deduplicated."""
    status_flags = [
        is_completed().alias("done"),
        (is_completed() & is_late()).alias("late"),
    ]
    return (
        shipments.groupBy("shipment_id", *LANE, *status_flags)
        .count()
        .groupBy(*LANE)
        .agg(
            _sum_where(col("done"), "count").alias("delivered_orders"),
            _sum_where(col("late"), "count").alias("delayed_orders"),
            _sum_where(~col("done"), "count").alias("missing_delivered_date"),
            count_if("done").alias("delivered_once"),
            count_if("late").alias("delayed_once"),
        )
    )


def _order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Enrich each order with the GMV, shipment grade and data quality issues the findings need."""
    shipment_stats = shipments.groupBy("order_id").agg(
        *quality.shipment_aggregates(), first_orders.first_shipment_severity()
    )
    customer_keys = customers.select("customer_id", lit(True).alias("has_customer"))
    enriched = lookup(
        with_gmv(orders, items).join(shipment_stats, "order_id", "left"),
        customer_keys,
        "customer_id",
        "left",
    )
    issues = array_append(
        quality.violated_rules(), when(isnull("has_customer"), "no_customer")
    )
    columns = ("order_id", "customer_id", "created_at", "status", "grade", "gmv")
    return enriched.select(*columns, array_compact(issues).alias("issues"))


def _finding_columns(
    subject: Column | str,
    figure: Column,
    unit: str,
    template: str,
    *values: Column | str,
) -> list[Column]:
    return [
        lit(subject).alias("subject"),
        figure.cast("double").alias("figure"),
        lit(unit).alias("unit"),
        format_string(template, *values).alias("finding"),
    ]


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _scope_findings(orders: DataFrame, items: DataFrame) -> DataFrame:
    date_bounds = [
        to_date(agg_func("created_at")).cast("string") for agg_func in (F.min, F.max)
    ]
    volume_cols = _finding_columns(
        "orders",
        nullifzero(count("*")),
        "orders",
        "%s orders were placed from %s to %s.",
        format_count(count("*")),
        *date_bounds,
    )
    take_rate_cols = _finding_columns(
        "take rate",
        col("take_rate_pct"),
        "percent of GMV",
        "GMV is %s before fees, cancelled orders included, and the platform keeps %.1f%% of it.",
        format_crore("gmv"),
        "take_rate_pct",
    )
    return orders.agg(*volume_cols).unionByName(
        sales.take_rate(items).select(*take_rate_cols)
    )


def _caveat_findings(
    orders: DataFrame, lane_facts: DataFrame, timings: DataFrame
) -> DataFrame:
    timing = col("timing")
    definition_cols = _finding_columns(
        "delay definition",
        percent(F.sum("bucket_late"), F.sum("n")),
        "percent late",
        "%s of deliveries are late by status but %s by date, as %s arrived on the promised day "
        "itself. This report goes by the status.",
        format_percent(F.sum("bucket_late"), F.sum("n")),
        format_percent(_sum_where(timing == "after", "n"), F.sum("n")),
        format_count(_sum_where(timing == "on", "n")),
    )
    incomplete_cols = _finding_columns(
        "no delivery time",
        F.sum("missing_delivered_date"),
        "shipment rows",
        "%s shipment rows have no delivery time and are left out of all delay rates.",
        format_count(F.sum("missing_delivered_date")),
    )
    descriptions = create_map(
        *[lit(text) for entry in _ORDER_ISSUES.items() for text in entry]
    )
    issue_cols = _finding_columns(
        replace("rule", lit("_"), lit(" ")),
        col("count"),
        "orders",
        "%s orders %s.",
        format_count("count"),
        descriptions[col("rule")],
    )
    issues = orders.select(explode("issues").alias("rule")).groupBy("rule").count()
    return union_all(
        [
            timings.agg(*definition_cols),
            lane_facts.agg(*incomplete_cols),
            issues.select(*issue_cols),
        ]
    )


def _lane_hotspot_findings(lane_facts: DataFrame) -> DataFrame:
    lanes = delivery.hotspots_from_counts(lane_facts)
    baseline_text = format_string(
        " Other third-party lanes are %.1f%% late.", F.max("baseline_pct")
    )
    overview_cols = _finding_columns(
        "all lanes",
        F.sum(col("is_hotspot").cast("int")),
        "lanes",
        "%d of %d lanes are late at least twice as often as deliveries overall.%s",
        count_if("is_hotspot"),
        count("*"),
        when(F.max("baseline_pct").isNotNull(), baseline_text).otherwise(""),
    )
    reassignment_text = format_string(
        "At the rate of %s there, about %s fewer would have been late.",
        "best_carrier",
        format_count("avoided_by_best"),
    )
    hotspot_cols = _finding_columns(
        concat_ws(" to ", "carrier", fill_unknown("ship_to_city")),
        col("delayed_pct"),
        "percent late",
        "%s is late on %.1f%% of its %s deliveries to %s. %s",
        "carrier",
        "delayed_pct",
        format_count("delivered_orders"),
        fill_unknown("ship_to_city"),
        when(col("avoided_by_best") > 0, reassignment_text).otherwise(
            "No better carrier is known there."
        ),
    )
    deduplicated_counts = {
        "delivered_orders": col("delivered_once"),
        "delayed_orders": col("delayed_once"),
    }
    gains = delivery.reassignment_gain_from_counts(
        lane_facts.withColumns(deduplicated_counts)
    ).drop("delivered_orders")
    hotspots = lanes.filter("is_hotspot").join(gains, list(LANE), "left")
    return lanes.agg(*overview_cols).unionByName(hotspots.select(*hotspot_cols))


def _own_fleet_findings(lane_facts: DataFrame) -> DataFrame:
    caveat_text = format_string(
        " With a sample of only %d, that is uncertain.", "delivered_orders"
    )
    gap_cols = _finding_columns(
        col("carrier"),
        col("multiple"),
        "times the own fleet's late rate",
        "%s is late on %.1f%% of deliveries, %.2f times the own fleet's %.1f%%.%s",
        "carrier",
        "delayed_pct",
        "multiple",
        "own_pct",
        when(col("delivered_orders") < delivery.MIN_LANE_ORDERS, caveat_text).otherwise(
            ""
        ),
    )
    coverage_cols = _finding_columns(
        "reach",
        nullifzero(count("*")),
        "destinations",
        "The own fleet regularly serves %d destinations, so its rate may not carry over to others.",
        count("*"),
    )
    own_lanes = lane_facts.filter(col("carrier") == OWN_FLEET)
    eligible_lanes = own_lanes.filter(
        col("ship_to_city").isNotNull()
        & (col("delivered_orders") >= delivery.MIN_LANE_ORDERS)
    )
    sums = [F.sum(name).alias(name) for name in ("delivered_orders", "delayed_orders")]
    gaps = delivery.own_fleet_gap_from_counts(lane_facts.groupBy("carrier").agg(*sums))
    return gaps.select(*gap_cols).unionByName(eligible_lanes.agg(*coverage_cols))


def _concentration_findings(items: DataFrame, products: DataFrame) -> DataFrame:
    top_category_cols = _finding_columns(
        fill_unknown("category"),
        col("pct_of_gmv"),
        "percent of GMV",
        "%s is the largest category, with %.1f%% of GMV, so reliability protects most value there.",
        fill_unknown("category"),
        "pct_of_gmv",
    )
    return sales.category_gmv_share(items, products).limit(1).select(*top_category_cols)


def _first_order_findings(orders: DataFrame) -> DataFrame:
    margin_of_error = col("std_error") * _Z_95
    effect_cols = _finding_columns(
        "late first order",
        col("gap") * 100,
        "percentage points",
        "%.1f%% of customers order again within %d days of an on-time first order, and %.1f%% "
        "after a late one. The gap of %.1f points is %s its 95%% margin of %.1f.",
        col("ontime_rate") * 100,
        lit(REPEAT_WINDOW_DAYS),
        col("delayed_rate") * 100,
        col("gap") * 100,
        when(F.abs("gap") > margin_of_error, "beyond").otherwise("within"),
        margin_of_error * 100,
    )
    first_orders_df = first_orders.first_orders_from_severity(orders)
    customers = first_orders.with_order_history_aggregates(
        orders, first_orders_df, first_orders.next_order_time()
    )
    return first_orders.repeat_gap(customers, [], REPEAT_WINDOW_DAYS).select(
        *effect_cols
    )


def _run_rate_findings(orders: DataFrame) -> DataFrame:
    is_gmv = col("metric") == "gmv"
    metric_label = when(is_gmv, "GMV").otherwise(replace("metric", lit("_"), lit(" ")))

    def format_value(column: str) -> Column:
        amount = col(column).cast("decimal(33,2)")
        return when(is_gmv, format_crore(amount)).otherwise(format_count(amount))

    range_cols = _finding_columns(
        metric_label,
        share(col("max_value") - col("min_value"), "mean_value") * 100,
        "range as percent of the mean",
        "Monthly %s averaged %s over %d months, from a low of %s to a high of %s.",
        metric_label,
        format_value("mean_value"),
        "months",
        format_value("min_value"),
        format_value("max_value"),
    )
    return sales.run_rate_from_orders(orders).select(*range_cols)
