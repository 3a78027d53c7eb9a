"""Predict which customers will order again within 90 days.

A logistic regression is trained on customer snapshots from 90 days before the cutoff, so all labels
are known by the cutoff. It then scores the customer snapshots as of the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from lanewise.functions.dates import SECONDS_PER_DAY, midnight, seconds_between
from lanewise.functions.definitions import REPEAT_WINDOW_DAYS, flag, is_late
from lanewise.functions.literals import create_small_df
from lanewise.functions.relational import over_all_rows
from lanewise.functions.rounding import share
from lanewise.models.lane_estimates import CUTOFF
from lanewise.operators.baskets import with_gmv
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

COEFFICIENTS = "repurchase/coefficients"

WINDOW = dt.timedelta(days=REPEAT_WINDOW_DAYS)

# Minimum share of customers for a segment to get its own term. This caps segment terms at 100.
MIN_SEGMENT_SHARE = 0.01
REG_PARAM = 1e-4

_INTERCEPT = "intercept"
_SEGMENT_TERM_PREFIX = "segment="


def _history_terms() -> dict[str, Column]:
    return {
        "recency": col("recency_days") / REPEAT_WINDOW_DAYS,
        "log_recency": log1p("recency_days"),
        "log_tenure": log(col("tenure_days") + REPEAT_WINDOW_DAYS),
        "log_orders": log("prior_orders"),
        "log_recent_orders": log1p("recent_orders"),
        "log_order_value": log1p(greatest(share("gmv", "prior_orders"), lit(0.0))),
        "late_share": zeroifnull("late_share"),
    }


def _term(name: str) -> Column:
    if name == _INTERCEPT:
        return lit(1.0)
    if name.startswith(_SEGMENT_TERM_PREFIX):
        return flag(col("segment") == name.removeprefix(_SEGMENT_TERM_PREFIX))
    return _history_terms()[name]


def _features_as_of(as_of_date: dt.date) -> Column:
    """Aggregate a customer's features at the start of ``as_of_date``, plus the repurchase label."""
    created_at = col("created_at")
    as_of = midnight(as_of_date)
    prior_order_at = when(created_at < as_of, created_at)

    def days_since(timestamp: Column) -> Column:
        return seconds_between(timestamp, as_of) / SECONDS_PER_DAY

    was_delivered = (created_at < as_of) & (col("first_delivery") < as_of)
    in_label_window = (created_at >= as_of) & (
        created_at < midnight(as_of_date + WINDOW)
    )
    return struct(
        count(prior_order_at).alias("prior_orders"),
        count_if(prior_order_at >= midnight(as_of_date - WINDOW)).alias(
            "recent_orders"
        ),
        days_since(F.max(prior_order_at)).alias("recency_days"),
        days_since(F.min(prior_order_at)).alias("tenure_days"),
        F.sum(when(created_at < as_of, col("gmv"))).alias("gmv"),
        avg(when(was_delivered, flag(col("first_late") < as_of))).alias("late_share"),
        F.max(flag(in_label_window)).alias("repurchased"),
    )


def build_customer_snapshots(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    shipments: DataFrame,
    cutoff: dt.date,
) -> DataFrame:
    """Build training (``then``) and scoring (``now``) customer snapshots in one pass over orders."""
    order_deliveries = shipments.groupBy("order_id").agg(
        F.min("delivered_at").alias("first_delivery"),
        F.min(when(is_late(), col("delivered_at"))).alias("first_late"),
    )
    return (
        with_gmv(orders, items)
        .join(order_deliveries, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            _features_as_of(cutoff - WINDOW).alias("then"),
            _features_as_of(cutoff).alias("now"),
        )
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
    )


def _select_snapshot(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    customers = snapshots.select("customer_id", "segment", f"{snapshot_col}.*")
    return customers.filter(col("prior_orders") > 0)


def _fit(training: DataFrame) -> dict[str, float]:
    """Fit each term's coefficient, falling back to a recency-only model if ``training`` is empty."""
    if training.isEmpty():
        return {_INTERCEPT: 0.0, "recency": -1.0}
    segments = (
        training.groupBy("segment")
        .count()
        .withColumn("share", share("count", over_all_rows(F.sum("count"))))
        .filter((col("share") >= MIN_SEGMENT_SHARE) & col("segment").isNotNull())
    )
    names = [
        *_history_terms(),
        *sorted(_SEGMENT_TERM_PREFIX + row.segment for row in segments.collect()),
    ]
    features = array_to_vector(array(*[_term(name).cast("double") for name in names]))
    regression = LogisticRegression(
        labelCol="repurchased", regParam=REG_PARAM, tol=1e-5
    )
    model = regression.fit(training.select("repurchased", features.alias("features")))
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(names, model.coefficients.toArray().tolist())),
    }


def train(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Train on the ``then`` snapshot from :func:`build_customer_snapshots` and save the model."""
    coefficients = _fit(_select_snapshot(snapshots, "then"))
    schema = "term string, coefficient double"
    warehouse.publish(
        COEFFICIENTS, create_small_df(warehouse.spark, coefficients.items(), schema)
    )


def score(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score the ``now`` snapshot from :func:`build_customer_snapshots` with the saved model."""
    coefficients = sorted(warehouse.read(COEFFICIENTS).collect())
    log_odds = sum(_term(name) * weight for name, weight in coefficients)
    probability = (1 / (1 + exp(-log_odds))).alias("repurchase_probability")
    return _select_snapshot(snapshots, "now").select(
        "customer_id", "prior_orders", "repurchased", probability, "recency_days"
    )


def _evaluate_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that ranks customers by recency.

    Probabilities are rounded to 0.0001 and recency to 0.1 days to limit the points on the curve.
    """
    predictors = create_map(
        lit("model"),
        F.round("repurchase_probability", 4),
        lit("latest_order"),
        -F.round("recency_days", 1),
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy("predictor").orderBy("score")
    )
    return (
        scores.select("*", explode(predictors).alias("predictor", "score"))
        .groupBy("predictor", "score")
        .agg(
            F.sum("repurchased").alias("hits"),
            F.sum(1 - col("repurchased")).alias("misses"),
        )
        .withColumn("misses_outranked", cumulative_negatives - col("misses") / 2)
        .groupBy("predictor")
        .agg(
            F.sum(col("hits") + col("misses")).alias("customers"),
            F.sum("hits").alias("repurchased"),
            share(
                F.sum(col("hits") * col("misses_outranked")),
                F.sum("hits").cast("double") * F.sum("misses"),
            ).alias("auc"),
        )
    )


def train_and_score(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    shipments: DataFrame,
    warehouse: Warehouse,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Train and save the model, reload it to score existing customers, and save scores and AUC."""
    snapshots = cut_lineage(
        build_customer_snapshots(orders, customers, items, shipments, cutoff)
    )
    train(snapshots, warehouse)
    scores = warehouse.publish("repurchase/scores", score(snapshots, warehouse))
    warehouse.publish("repurchase/evaluation", _evaluate_auc(scores))
    return scores.drop("recency_days")


def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Return each customer's repurchase probability and outcome for the 90 days from ``cutoff``."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return train_and_score(
        tables.orders,
        tables.customers,
        tables.items,
        tables.shipments,
        warehouse,
        cutoff,
    )
