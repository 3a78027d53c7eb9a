"""Estimate a delivery promise that 90% of shipments would meet.

The existing promise already reflects the tier and the time of the order. The model adds a per-lane
``padding``, which is the 90th percentile of the lane's actual minus promised days.
Orders without a valid promise fall back to the 90th percentile of the lane's total ``duration``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, count, greatest, lit, when

from lanewise.functions.dates import SECONDS_PER_DAY, seconds_between
from lanewise.functions.definitions import LANE
from lanewise.functions.relational import lookup
from lanewise.models.lane_estimates import (
    CUTOFF,
    OVERALL_LEVEL,
    at_all_levels,
    split_by_cutoff,
    with_estimates,
)
from lanewise.operators.shipments import deliveries, with_order
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

LANE_PERCENTILES = "promise_days/lanes"

TARGET_COVERAGE = 0.9

# Below this sample size, a high percentile is too noisy, so the parent level is used instead.
MIN_SHIPMENTS = 50

# Cap on the total training weight of a single order, in shipments.
MAX_ORDER_WEIGHT = 10

# Percentiles are rounded up to five minutes.
STEPS_PER_DAY = 288


def _days_until(end_col: str) -> Column:
    elapsed = seconds_between(col("created_at"), col(end_col).cast("timestamp_ntz"))
    return elapsed / SECONDS_PER_DAY


def _lane_percentiles(training: DataFrame) -> DataFrame:
    """Compute ``padding`` and ``duration`` percentiles at every level from fine-grained histograms.

    Every shipment contributes its own duration. Shipments in a large order share a total weight of
    :data:`MAX_ORDER_WEIGHT`, so one order cannot dominate the estimate. The ``baseline`` is the
    unweighted percentile of all training shipments.
    """
    actual = col("actual_days")
    measures = {
        "padding": actual - col("promised_days"),
        "duration": actual,
        "baseline": actual,
    }
    large_orders = (
        training.groupBy("order_id").count().filter(col("count") > MAX_ORDER_WEIGHT)
    )
    capped_weight = when(col("measure") != "baseline", MAX_ORDER_WEIGHT / col("count"))
    histograms = (
        lookup(training, large_orders, "order_id", "left")
        .withColumns(
            {name: ceil(days * STEPS_PER_DAY) for name, days in measures.items()}
        )
        .unpivot([*LANE, "count"], list(measures), "measure", "step")
        .filter(col("step").isNotNull())
        .transform(
            at_all_levels,
            "measure",
            "step",
            shipments=F.sum(coalesce(capped_weight, lit(1))),
        )
    )
    window = Window.partitionBy("level", *LANE, "measure")
    sample_size = F.sum("shipments").over(window)
    is_overall = col("level") == OVERALL_LEVEL
    meets_coverage = (
        F.sum("shipments").over(window.orderBy("step")) >= sample_size * TARGET_COVERAGE
    )
    days = col("step") / STEPS_PER_DAY
    return (
        histograms.withColumn(
            "is_usable", meets_coverage & (is_overall | (sample_size >= MIN_SHIPMENTS))
        )
        .filter("is_usable")
        .groupBy("level", *LANE)
        .agg(
            *[
                F.min(when(col("measure") == name, days)).alias(name)
                for name in measures
            ]
        )
        .withColumn("baseline", when(is_overall, col("baseline")))
    )


def build_delivery_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build the model input: one row per delivery, with its actual and promised days."""
    promised = _days_until("promised_delivery_date")
    return with_order(deliveries(shipments, "order_id", "delivered_at"), orders).select(
        "shipment_id",
        "order_id",
        *LANE,
        "created_at",
        "delivered_at",
        _days_until("delivered_at").alias("actual_days"),
        when(promised > 0, promised).alias("promised_days"),
    )


def train(training: DataFrame, warehouse: Warehouse) -> None:
    """Train on rows from :func:`build_delivery_features` and save the model."""
    warehouse.publish(LANE_PERCENTILES, _lane_percentiles(training))


def score(shipments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted_days`` and the ``baseline`` to rows with a lane and ``promised_days``."""
    defaults = {"padding": 0.0, "duration": 0.0, "baseline": 0.0}
    estimated = with_estimates(shipments, warehouse.read(LANE_PERCENTILES), defaults)
    predicted = coalesce(col("promised_days") + col("padding"), "duration")
    return estimated.select(
        *shipments.columns, predicted.alias("predicted_days"), "baseline"
    )


def _coverage_and_loss(scores: DataFrame) -> DataFrame:
    def pinball_loss(prediction_col: str) -> Column:
        residual = col("actual_days") - col(prediction_col)
        return avg(
            greatest(residual * TARGET_COVERAGE, residual * (TARGET_COVERAGE - 1))
        )

    return scores.agg(
        count("*").alias("shipments"),
        avg((col("actual_days") <= col("predicted_days")).cast("int")).alias(
            "coverage"
        ),
        pinball_loss("predicted_days").alias("pinball_loss"),
        pinball_loss("baseline").alias("baseline_pinball_loss"),
    )


def train_and_score(
    orders: DataFrame,
    shipments: DataFrame,
    warehouse: Warehouse,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Train and save the model, reload it to score the holdout set, and save scores and metrics."""
    training, holdout = split_by_cutoff(
        cut_lineage(build_delivery_features(orders, shipments)), cutoff
    )
    train(training, warehouse)
    columns = ("shipment_id", "order_id", "actual_days", "predicted_days", "baseline")
    scores = warehouse.publish(
        "promise_days/scores", score(holdout, warehouse).select(*columns)
    )
    warehouse.publish("promise_days/evaluation", _coverage_and_loss(scores))
    return scores.drop("baseline")


def promise_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Return the days to promise and actual days for each delivery ordered on or after ``cutoff``."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return train_and_score(tables.orders, tables.shipments, warehouse, cutoff)
