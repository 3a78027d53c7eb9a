"""Late deliveries by carrier, destination and lane. Rates cover completed shipments only.

The basic reports count raw shipment rows, including duplicates. The analyses built on
:func:`~lanewise.operators.shipments.deliveries` count deduplicated shipments.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from lanewise.functions.dates import day_number
from lanewise.functions.definitions import (
    CLOSED_STATUSES,
    IN_TRANSIT,
    LANE,
    OWN_FLEET,
    count_if_or_null,
    is_completed,
    is_late,
    is_not_on_time,
    money_or_zero,
    fill_unknown,
)
from lanewise.functions.relational import over_all_rows, filter_by_keys, lookup
from lanewise.functions.rounding import exact, percent, ratio, share
from lanewise.operators.baskets import (
    summarise_baskets,
    category_subtotals,
    with_category,
)
from lanewise.operators.shipments import (
    filter_completed,
    deliveries,
    delivery_counts,
    get_latest_per_order,
    with_order,
)

# Minimum number of deliveries required to evaluate a lane's late rate.
MIN_LANE_ORDERS = 20


def _row_counts(shipments: DataFrame, *keys: str) -> DataFrame:
    """Count completed and late rows per group, including duplicates. A null status is not late."""
    return (
        filter_completed(shipments)
        .groupBy(*keys)
        .agg(
            count("*").alias("delivered_orders"),
            count_if(is_late()).alias("delayed_orders"),
        )
    )


def _pooled_counts(prefix: str, condition: Column) -> dict[str, Column]:
    """Return ``<prefix>_delivered`` and ``<prefix>_delayed``, summed over all matching rows."""
    return {
        f"{prefix}_{measure}": over_all_rows(
            F.sum(when(condition, col(f"{measure}_orders")))
        )
        for measure in ("delivered", "delayed")
    }


def _delay_report(shipments: DataFrame, key: str) -> DataFrame:
    return (
        filter_completed(shipments)
        .groupBy(key)
        .agg(
            count("*").alias("delivered_orders"),
            count_if_or_null(is_late()).alias("delayed_orders"),
        )
        .withColumn("delayed_pct", percent("delayed_orders", "delivered_orders"))
        .orderBy(desc("delayed_pct"), key)
    )


def delay_by_carrier(shipments: DataFrame) -> DataFrame:
    """Return the late percentage per carrier, descending; null if all its statuses are null."""
    return _delay_report(shipments, "carrier")


def delay_by_city(shipments: DataFrame) -> DataFrame:
    """Return the late percentage per destination, descending; null if all its statuses are null."""
    return _delay_report(shipments, "ship_to_city").drop("delayed_orders")


def delay_city_carrier_pivot(
    shipments: DataFrame, carriers: Sequence[str]
) -> DataFrame:
    """Pivot each destination's integer late percentage by carrier; null for unserved lanes."""

    def build_pivot_column(carrier: str) -> Column:
        is_carrier = col("carrier") == carrier
        late_pct = percent(
            count_if(is_carrier & is_late()), count_if(is_carrier), places=0
        )
        return late_pct.cast("long").alias(f"{carrier.lower()}_pct")

    by_city = filter_completed(shipments).groupBy("ship_to_city")
    return by_city.agg(*[build_pivot_column(carrier) for carrier in carriers]).orderBy(
        "ship_to_city"
    )


def not_on_time_orders(
    orders: DataFrame, customers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return shipment rows not on time, including lost and in transit, with the customer's city."""
    not_on_time = with_order(shipments.filter(is_not_on_time()), orders)
    enriched = lookup(not_on_time, customers, "customer_id")
    return enriched.select("order_id", "delivered_at", "created_at", "city")


def lane_hotspots(
    shipments: DataFrame,
    factor: float = 2,
    min_orders: int = MIN_LANE_ORDERS,
    own_fleet: str = OWN_FLEET,
) -> DataFrame:
    """Return all lanes, flagging those with at least ``factor`` times the overall late rate.

    Lanes with no late deliveries are never flagged. ``baseline_pct`` represents a typical
    third-party lane: the pooled late percentage of all unflagged lanes outside the own fleet.
    """
    return hotspots_from_counts(
        _row_counts(shipments, *LANE), factor, min_orders, own_fleet
    )


def hotspots_from_counts(
    lane_counts: DataFrame,
    factor: float = 2,
    min_orders: int = MIN_LANE_ORDERS,
    own_fleet: str = OWN_FLEET,
) -> DataFrame:
    """Compute :func:`lane_hotspots` from per-lane ``delivered_orders`` and ``delayed_orders``."""
    is_eligible = (col("delivered_orders") >= min_orders) & (col("delayed_orders") > 0)
    threshold = (
        exact("all_delayed") * col("delivered_orders") * lit(Decimal(str(factor)))
    )
    meets_threshold = exact("delayed_orders") * col("all_delivered") >= threshold
    return (
        lane_counts.withColumns(_pooled_counts("all", lit(True)))
        .withColumn("is_hotspot", is_eligible & meets_threshold)
        .withColumns(
            _pooled_counts(
                "baseline", ~col("is_hotspot") & (col("carrier") != own_fleet)
            )
        )
        .select(
            *LANE,
            "delivered_orders",
            percent("delayed_orders", "delivered_orders").alias("delayed_pct"),
            percent("baseline_delayed", "baseline_delivered").alias("baseline_pct"),
            "is_hotspot",
        )
    )


def own_fleet_gap(shipments: DataFrame, own_fleet: str = OWN_FLEET) -> DataFrame:
    """Return each third-party carrier's late rate as a multiple of the own fleet's."""
    return own_fleet_gap_from_counts(_row_counts(shipments, "carrier"), own_fleet).drop(
        "delivered_orders"
    )


def own_fleet_gap_from_counts(
    carriers: DataFrame, own_fleet: str = OWN_FLEET
) -> DataFrame:
    """Compute :func:`own_fleet_gap` from per-carrier ``delivered_orders`` and ``delayed_orders``."""
    rate_ratio = ratio(
        exact("delayed_orders") * col("own_delivered"),
        exact("delivered_orders") * col("own_delayed"),
        places=2,
    )
    return (
        carriers.withColumns(_pooled_counts("own", col("carrier") == own_fleet))
        .filter(col("carrier") != own_fleet)
        .select(
            "carrier",
            "delivered_orders",
            percent("delayed_orders", "delivered_orders").alias("delayed_pct"),
            percent("own_delayed", "own_delivered").alias("own_pct"),
            rate_ratio.alias("multiple"),
        )
    )


def own_fleet_like_for_like(
    shipments: DataFrame, min_orders: int = MIN_LANE_ORDERS, own_fleet: str = OWN_FLEET
) -> DataFrame:
    """Compare each third-party carrier with the own fleet on the destinations that both serve.

    This controls for destination mix, as the fleet may serve easier cities. ``expected_at_own_rate``
    is the carrier's expected late count at the fleet's rate in each city. All shared cities are
    included; ``thin_cities`` counts those where the fleet has fewer than ``min_orders`` deliveries.
    """
    is_own_fleet = col("carrier") == own_fleet
    city_window = Window.partitionBy("ship_to_city")
    fleet_cols = {
        "own_rate": share("delayed_orders", "delivered_orders"),
        "own_orders": col("delivered_orders"),
    }
    return (
        deliveries(shipments.filter(col("ship_to_city").isNotNull()))
        .groupBy(*LANE)
        .agg(*delivery_counts())
        .withColumns(
            {
                name: F.max(when(is_own_fleet, fleet_cols[name])).over(city_window)
                for name in fleet_cols
            }
        )
        .filter(~is_own_fleet & col("own_rate").isNotNull())
        .groupBy("carrier")
        .agg(
            count("*").alias("shared_cities"),
            count_if(col("own_orders") < min_orders).alias("thin_cities"),
            F.sum("delivered_orders").alias("delivered_orders"),
            F.sum("delayed_orders").alias("delayed_orders"),
            F.sum(col("delivered_orders") * col("own_rate")).alias(
                "expected_at_own_rate"
            ),
        )
        .withColumn("multiple", share("delayed_orders", "expected_at_own_rate"))
    )


def carrier_coverage(shipments: DataFrame) -> DataFrame:
    """Return the count and sorted list of distinct destinations for each carrier."""
    return (
        shipments.select(*LANE)
        .distinct()
        .groupBy("carrier")
        .agg(
            count("ship_to_city").alias("n_cities"),
            array_join(sort_array(collect_list("ship_to_city")), ",").alias("cities"),
        )
    )


def lane_reassignment_gain(
    shipments: DataFrame, min_orders: int = MIN_LANE_ORDERS, own_fleet: str = OWN_FLEET
) -> DataFrame:
    """Estimate the late deliveries each lane would avoid at its city's best or the own fleet's rate."""
    return reassignment_gain_from_counts(
        deliveries(shipments).groupBy(*LANE).agg(*delivery_counts()),
        min_orders,
        own_fleet,
    )


def reassignment_gain_from_counts(
    lane_counts: DataFrame,
    min_orders: int = MIN_LANE_ORDERS,
    own_fleet: str = OWN_FLEET,
) -> DataFrame:
    """Compute :func:`lane_reassignment_gain` from per-lane delivery counts."""

    def estimate_avoided_delays(benchmark: str) -> Column:
        excess = exact("delayed_orders") * col(f"{benchmark}_delivered")
        excess -= exact("delivered_orders") * col(f"{benchmark}_delayed")
        return when(excess < 0, 0.0).otherwise(
            ratio(excess, f"{benchmark}_delivered", 2)
        )

    late_rate = share("delayed_orders", "delivered_orders")
    city_window = Window.partitionBy("ship_to_city").orderBy(late_rate, "carrier")
    best_carrier_cols = {
        "best_carrier": first("carrier").over(city_window),
        "best_delivered": first("delivered_orders").over(city_window),
        "best_delayed": first("delayed_orders").over(city_window),
    }
    return (
        lane_counts.withColumns(_pooled_counts("own", col("carrier") == own_fleet))
        .filter(
            col("ship_to_city").isNotNull() & (col("delivered_orders") >= min_orders)
        )
        .withColumns(best_carrier_cols)
        .select(
            *LANE,
            "delivered_orders",
            "delayed_orders",
            "best_carrier",
            estimate_avoided_delays("best").alias("avoided_by_best"),
            estimate_avoided_delays("own").alias("avoided_at_own_rate"),
        )
    )


def lane_rolling_delay(shipments: DataFrame, days: int = 28) -> DataFrame:
    """Compute each lane's daily deliveries and pooled late rate over the trailing calendar days."""
    lane_window = Window.partitionBy(*LANE).orderBy(day_number("delivery_date"))
    rolling_window = lane_window.rangeBetween(1 - days, 0)
    delivered = F.sum("delivered_orders").over(rolling_window)
    late_rate = share(F.sum("delayed_orders").over(rolling_window), delivered)
    return (
        deliveries(shipments, to_date("delivered_at").alias("delivery_date"))
        .groupBy(*LANE, "delivery_date")
        .agg(*delivery_counts())
        .withColumns(
            {f"delivered_{days}d": delivered, f"delayed_rate_{days}d": late_rate}
        )
    )


def delayed_gmv_by_lane_category(
    items: DataFrame, products: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute the GMV delivered late per lane and category, using each order's latest shipment."""
    outcomes = get_latest_per_order(
        shipments,
        *LANE,
        is_completed().alias("is_completed"),
        is_late().alias("is_late"),
    )
    categorised_items = with_category(items, products).withColumn(
        "category", fill_unknown("category")
    )
    category_delayed_gmv = F.sum("delayed_gmv").over(Window.partitionBy("category"))
    return (
        category_subtotals(categorised_items)
        .join(outcomes.filter("is_completed"), "order_id")
        .groupBy(*LANE, "category")
        .agg(
            count("*").alias("orders"),
            count_if("is_late").alias("delayed_orders"),
            money_or_zero(F.sum("gmv")).alias("gmv"),
            money_or_zero(F.sum(when(col("is_late"), col("gmv")))).alias("delayed_gmv"),
        )
        .withColumn(
            "share_of_category_delayed", share("delayed_gmv", category_delayed_gmv)
        )
    )


def gmv_at_risk(
    orders: DataFrame, items: DataFrame, products: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return in-transit orders with their GMV at risk of late delivery.

    ``state`` shows whether expediting can still help: ``unknown`` or ``closed`` by order status,
    ``overdue`` on or after the promised date, otherwise ``open``, all as of the latest order date.
    ``late_chance`` is 1 for overdue orders and the lane's late rate, if any, for open ones. Only
    open orders have an ``expected_late_gmv``; the largest are the best candidates for expediting.
    """
    # Using a struct as the join key makes the match on destination null-safe.
    lane = struct(*LANE).alias("lane")
    late_rates = (
        deliveries(shipments).groupBy(lane).agg(avg("is_late").alias("lane_rate"))
    )
    is_in_transit = (col("delivery_status") == IN_TRANSIT) & ~is_completed()
    # Few orders are in transit, so filter to them before aggregating by order.
    candidates = shipments.filter(is_in_transit)
    latest_shipments = get_latest_per_order(
        filter_by_keys(shipments, candidates, "order_id"),
        lane,
        is_in_transit.alias("is_under_way"),
    )
    categorised_items = with_category(
        filter_by_keys(items, candidates, "order_id"), products
    )
    as_of_date = orders.agg(to_date(F.max("created_at"))).scalar()
    state = (
        when(col("status").isNull(), "unknown")
        .when(col("status").isin(*CLOSED_STATUSES), "closed")
        .when(col("promised_delivery_date") <= as_of_date, "overdue")
        .otherwise("open")
    )
    open_late_prob = when(col("state") == "open", col("lane_rate"))
    return (
        latest_shipments.filter("is_under_way")
        .join(orders, "order_id", "left")
        .join(
            summarise_baskets(category_subtotals(categorised_items)), "order_id", "left"
        )
        .join(late_rates, "lane", "left")
        .withColumns({"state": state, "gmv": money_or_zero("gmv")})
        .select(
            "order_id",
            "lane.*",
            fill_unknown("category").alias("category"),
            "gmv",
            "promised_delivery_date",
            "state",
            when(col("state") == "overdue", 1.0)
            .otherwise(open_late_prob)
            .alias("late_chance"),
            (col("gmv") * open_late_prob).alias("expected_late_gmv"),
        )
    )
