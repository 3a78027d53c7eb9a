"""Predict at dispatch whether a shipment will be late, from its lane and its sellers.

Lane late rates are shrunk towards the carrier rate, and carrier rates towards the overall rate.
Each seller then gets a log-odds offset fitted to their orders' residuals against the lane rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, when, zeroifnull

from lanewise.functions.definitions import LANE, flag, is_completed, is_late
from lanewise.functions.relational import over_all_rows, filter_by_keys, lookup
from lanewise.models.lane_estimates import (
    CARRIER_LEVEL,
    CUTOFF,
    LANE_LEVEL,
    OVERALL_LEVEL,
    at_all_levels,
    split_by_cutoff,
    with_estimates,
)
from lanewise.operators.shipments import deduplicate_shipments, with_order
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

LANE_RATES = "late_delivery/lanes"
SELLER_OFFSETS = "late_delivery/sellers"

# Prior weight, in shipments, given to the parent level when shrinking a lane or carrier rate.
PRIOR_SHIPMENTS = 20

# Prior precision (inverse variance) of the seller log-odds offsets.
SELLER_PRECISION = 10.0


def _lane_rates(training: DataFrame) -> DataFrame:
    """Return the smoothed ``rate`` at every level, with raw carrier late rates as a ``baseline``."""
    level = col("level")
    late = col("late")
    shipments = col("shipments")

    def shrink_towards(prior: Column) -> Column:
        return (late + prior * PRIOR_SHIPMENTS) / (shipments + PRIOR_SHIPMENTS)

    # Laplace (add-one) smoothing keeps every rate strictly between 0 and 1.
    overall_rate = over_all_rows(
        F.max(when(level == OVERALL_LEVEL, (late + 1) / (shipments + 2)))
    )
    carrier_rate = F.max(when(level == CARRIER_LEVEL, shrink_towards(col("overall"))))
    rate = (
        when(
            level == LANE_LEVEL,
            shrink_towards(carrier_rate.over(Window.partitionBy("carrier"))),
        )
        .when(level == CARRIER_LEVEL, shrink_towards(col("overall")))
        .otherwise(col("overall"))
    )
    return (
        at_all_levels(training, shipments=count("*"), late=F.sum("is_late"))
        .withColumn("overall", overall_rate)
        .withColumn("rate", rate)
        .withColumn("baseline", when(level != LANE_LEVEL, late / shipments))
        .drop("overall")
    )


def _with_rates(shipments: DataFrame, lane_rates: DataFrame) -> DataFrame:
    return with_estimates(shipments, lane_rates, {"rate": 0.5, "baseline": 0.5})


def _fit_seller_offsets(
    training: DataFrame, lane_rates: DataFrame, order_sellers: DataFrame
) -> DataFrame:
    """Fit each seller's log-odds ``shift`` with one penalised Newton step from the lane rates."""
    rate = col("rate")
    order_residuals = (
        _with_rates(training, lane_rates)
        .groupBy("order_id")
        .agg(
            F.sum(col("is_late") - rate).alias("excess"),
            F.sum(rate * (1 - rate)).alias("info"),
        )
    )
    return (
        lookup(order_sellers, order_residuals, "order_id")
        .groupBy("seller_id")
        .agg((F.sum("excess") / (F.sum("info") + SELLER_PRECISION)).alias("shift"))
    )


def _distinct_order_sellers(items: DataFrame) -> DataFrame:
    return items.select("order_id", "seller_id").distinct()


def build_shipment_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build the model input: one row per shipment, with ``is_late`` null until delivery."""
    label = when(is_completed(), flag(is_late())).alias("is_late")
    deduplicated = deduplicate_shipments(
        shipments, "order_id", *LANE, "delivered_at", label
    )
    return with_order(deduplicated, orders.select("order_id", "created_at"))


def train(training: DataFrame, items: DataFrame, warehouse: Warehouse) -> None:
    """Train on delivered shipments from :func:`build_shipment_features` and save the model."""
    lane_rates = warehouse.publish(LANE_RATES, _lane_rates(training))
    warehouse.publish(
        SELLER_OFFSETS,
        _fit_seller_offsets(training, lane_rates, _distinct_order_sellers(items)),
    )


def score(shipments: DataFrame, items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the saved model's ``late_probability`` and ``baseline`` for each shipment.

    ``shipments`` holds rows from :func:`build_shipment_features`.
    """
    order_offsets = (
        _distinct_order_sellers(filter_by_keys(items, shipments, "order_id"))
        .transform(lookup, warehouse.read(SELLER_OFFSETS), "seller_id", "left")
        .groupBy("order_id")
        .agg(avg(zeroifnull("shift")).alias("shift"))
    )
    odds = col("rate") / (1 - col("rate")) * exp(zeroifnull("shift"))
    return (
        _with_rates(shipments, warehouse.read(LANE_RATES))
        .transform(lookup, order_offsets, "order_id", "left")
        .withColumn("late_probability", 1 - 1 / (1 + odds))
        .select("shipment_id", "order_id", "is_late", "late_probability", "baseline")
    )


def _evaluate_predictions(scores: DataFrame) -> DataFrame:
    def mean_squared_error(prediction_col: str) -> Column:
        return avg((col(prediction_col) - col("is_late")) ** 2)

    return scores.agg(
        count("is_late").alias("labelled_shipments"),
        mean_squared_error("late_probability").alias("mean_squared_error"),
        mean_squared_error("baseline").alias("baseline_mean_squared_error"),
    )


def train_and_score(
    orders: DataFrame,
    shipments: DataFrame,
    items: DataFrame,
    warehouse: Warehouse,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Train and save the model, reload it to score the holdout set, and save scores and metrics."""
    training, holdout = split_by_cutoff(
        cut_lineage(build_shipment_features(orders, shipments)), cutoff
    )
    train(training, items, warehouse)
    scores = warehouse.publish("late_delivery/scores", score(holdout, items, warehouse))
    warehouse.publish("late_delivery/evaluation", _evaluate_predictions(scores))
    return scores.drop("baseline")


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Predict the late probability of shipments ordered on or after ``cutoff``, delivered or not."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return train_and_score(
        tables.orders, tables.shipments, tables.items, warehouse, cutoff
    )
