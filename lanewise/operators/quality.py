"""Data quality checks to review before relying on an analysis. Issues are reported, not fixed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    lower,
    struct,
    to_date,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from lanewise.functions.definitions import (
    CANCELLED,
    ON_TIME,
    count_if_or_null,
    days_past_promise,
    is_completed,
    is_delivered,
    is_late,
    is_not_on_time,
    is_past_promise,
    line_fee,
    line_gmv,
    promise_days,
)
from lanewise.functions.formatting import format_billions
from lanewise.functions.relational import over_all_rows, union_all
from lanewise.functions.rounding import percent
from lanewise.operators.shipments import filter_completed, with_order

# Foreign keys as (child table, join key, parent table).
FOREIGN_KEYS = (
    ("market_orders", "customer_id", "customers"),
    ("order_items", "order_id", "market_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("shipments", "order_id", "market_orders"),
)

# Categorical columns that the analyses use for grouping and filtering.
LABEL_COLUMNS = {
    "customers": ("city", "segment"),
    "sellers": ("city",),
    "products": ("category",),
    "market_orders": ("status",),
    "shipments": ("carrier", "ship_to_city", "delivery_status"),
}

# Promised lead times in days: exactly 2 for fast delivery, and from 3 to 5 otherwise.
FAST_PROMISE_DAYS = 2
STANDARD_PROMISE_DAYS = (3, 5)


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Return the order count and percentage per status, most frequent first."""
    return (
        orders.groupBy(col("status").alias("order_status"))
        .agg(count("*").alias("orders"))
        .withColumn("total", over_all_rows(F.sum("orders")))
        .select("order_status", "orders", percent("orders", "total").alias("pct"))
        .orderBy(desc("orders"), "order_status")
    )


def gmv_fee_totals(items: DataFrame) -> DataFrame:
    """Return one row with the total GMV and platform fee, formatted in billions."""
    totals = items.agg(
        F.sum(line_gmv()).alias("gmv"), F.sum(line_fee()).alias("platform_fee")
    )
    return totals.select(
        *[format_billions(name).alias(name) for name in totals.columns]
    )


def shipments_per_order(shipments: DataFrame) -> DataFrame:
    """Return a histogram of shipment rows per order. Any bucket above 1 causes join fan-out."""
    return (
        shipments.groupBy("order_id")
        .agg(count("*").alias("shipments_per_order"))
        .groupBy("shipments_per_order")
        .agg(count("*").alias("num_orders"))
    )


def unshipped_by_status(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count orders with no shipment, by order status."""
    shipped = shipments.select("order_id").distinct()
    unshipped = orders.join(shipped, "order_id", "left_anti")
    return unshipped.groupBy("status").agg(count("*").alias("n"))


def delivery_status_profile(shipments: DataFrame) -> DataFrame:
    """Count rows and missing delivery timestamps per delivery status, most frequent first."""
    return (
        shipments.groupBy("delivery_status")
        .agg(
            count("*").alias("n"),
            count_if(~is_completed()).alias("missing_delivered_date"),
        )
        .orderBy(desc("n"), "delivery_status")
    )


def delay_definition_gap(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return one row comparing the status-based and date-based delay percentages."""
    counts = with_order(filter_completed(shipments), orders).agg(
        count("*").alias("delivered_orders"),
        count_if_or_null(is_not_on_time()).alias("by_status"),
        count_if_or_null(is_past_promise()).alias("by_dates"),
    )
    return counts.select(
        "delivered_orders",
        percent("by_status", "delivered_orders").alias("pct_delayed_by_bucket"),
        percent("by_dates", "delivered_orders").alias("pct_delayed_by_formula"),
    )


def promise_tiers(orders: DataFrame) -> DataFrame:
    """Count orders by promised lead time and fast-delivery flag."""
    keys = [
        promise_days().alias("promise_days"),
        col("is_fast_delivery_eligible").alias("fast"),
    ]
    return (
        orders.groupBy(*keys).agg(count("*").alias("n")).orderBy("promise_days", "fast")
    )


def delivery_vs_promise(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count deliveries before, on and after the promised date, and how many have a late status."""
    delay = days_past_promise()
    timing = when(delay < 0, "before").when(delay == 0, "on").when(delay > 0, "after")
    return (
        with_order(filter_completed(shipments), orders)
        .groupBy(timing.otherwise("unknown").alias("timing"))
        .agg(count("*").alias("n"), count_if(is_late()).alias("bucket_late"))
    )


def orphan_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the child and parent rows that an inner join would drop, for each foreign key."""
    return union_all(
        _audit_foreign_key(
            f"{child}.{key}", tables[child].select(key), tables[parent].select(key)
        )
        for child, key, parent in FOREIGN_KEYS
    )


def _audit_foreign_key(
    fk_name: str, child_ids: DataFrame, parent_ids: DataFrame
) -> DataFrame:
    # Counting both sides in one aggregation avoids a join and pre-aggregates skewed keys before
    # the shuffle.
    ids = child_ids.withColumn("is_parent", lit(False)).unionByName(
        parent_ids.withColumn("is_parent", lit(True))
    )
    key_counts = ids.groupBy(*child_ids.columns).agg(
        count_if(~col("is_parent")).alias("children"),
        count_if("is_parent").alias("parents"),
    )
    child_count = col("children")
    parent_count = col("parents")
    return key_counts.agg(
        lit(fk_name).alias("link"),
        zeroifnull(F.sum(child_count)).alias("child_rows"),
        zeroifnull(F.sum(when(parent_count == 0, child_count))).alias("orphan_rows"),
        count_if(parent_count == 0).alias("orphan_keys"),
        zeroifnull(F.sum(when(child_count == 0, parent_count))).alias(
            "childless_parents"
        ),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once.

    ``folded_count`` is the distinct count of a string column after trimming and lowercasing. A
    value below ``distinct_count`` means the column has label variants.
    """
    return union_all(
        df.agg(
            array(*[_profile_column(name, field) for field in df.schema]).alias(
                "columns"
            )
        ).select(inline("columns"))
        for name, df in tables.items()
    )


def _profile_column(table_name: str, field: StructField) -> Column:
    value = col(field.name)
    is_string = isinstance(field.dataType, StringType)
    normalised_count = (
        count_distinct(_normalise_text(value)) if is_string else lit(None).cast("long")
    )
    return struct(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(value)).alias("null_count"),
        count_distinct(value).alias("distinct_count"),
        normalised_count.alias("folded_count"),
    )


def label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map labels that differ only in case or surrounding spaces to their most frequent spelling.

    The analyses match labels exactly, so each variant forms a separate group until it is corrected.
    """
    return spelling_variants(label_counts(tables), "table_name", "column_name")


def label_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences (``n``) of each ``variant`` in each of the :data:`LABEL_COLUMNS`."""
    labels = union_all(
        tables[name]
        .unpivot([], list(columns), "column_name", "variant")
        .withColumn("table_name", lit(name))
        for name, columns in LABEL_COLUMNS.items()
    )
    return labels.groupBy("table_name", "column_name", "variant").agg(
        count("*").alias("n")
    )


def spelling_variants(counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Return variants that differ from their partition's most frequent spelling (``usual``)."""
    window = Window.partitionBy(
        *partition_cols, _normalise_text(col("variant"))
    ).orderBy(desc("n"), "variant")
    canonical = first("variant").over(window)
    return counts.withColumn("usual", canonical).filter(col("variant") != col("usual"))


def _normalise_text(text: Column) -> Column:
    return lower(trim(text))


def assumption_violations(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Check the rules that the analyses assume, returning one row per order and violated rule."""
    shipment_stats = shipments.groupBy("order_id").agg(*shipment_aggregates())
    joined = orders.join(shipment_stats, "order_id", "left")
    return joined.select("order_id", explode(violated_rules()).alias("rule")).dropna()


def shipment_aggregates() -> list[Column]:
    """Return the per-order shipment aggregates required by :func:`violated_rules`."""
    delivery_date = to_date("delivered_at")
    return [
        count("*").alias("shipment_rows"),
        F.min("delivered_at").alias("first_delivery"),
        F.max(when(col("delivery_status") == ON_TIME, delivery_date)).alias(
            "last_on_time"
        ),
        F.min(when(is_late(), delivery_date)).alias("first_late"),
    ]


def violated_rules() -> Column:
    """Return an array with one entry per rule: its name if the order violates it, else null."""
    shipment_count = col("shipment_rows")
    first_delivery = col("first_delivery")
    promised_date = col("promised_delivery_date")
    is_fast = col("is_fast_delivery_eligible")
    status_mismatch = (col("last_on_time") >= promised_date) | (
        col("first_late") < promised_date
    )
    fast_tier_mismatch = (is_fast == 1) & (promise_days() != FAST_PROMISE_DAYS)
    standard_tier_mismatch = (is_fast == 0) & ~promise_days().between(
        *STANDARD_PROMISE_DAYS
    )
    rules = {
        "several_shipments": shipment_count > 1,
        "unshipped_not_cancelled": shipment_count.isNull()
        & (col("status") != CANCELLED),
        "delivered_without_time": is_delivered()
        & shipment_count.isNotNull()
        & first_delivery.isNull(),
        "delivered_before_created": first_delivery < col("created_at"),
        "status_against_dates": status_mismatch,
        "promise_off_tier": fast_tier_mismatch | standard_tier_mismatch,
    }
    return array(*[when(condition, name) for name, condition in rules.items()])
