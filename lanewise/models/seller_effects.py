"""Estimate each seller's effect on late deliveries, controlling for the lanes they ship on.

The outcome of each (seller, completed shipment) pair is modelled as the global mean plus a seller
effect plus a lane effect, fitted by least squares with a ridge penalty on all effects.

Given the lane effects, each seller's effect has a closed form. Substituting it leaves a linear
system in the lane effects alone, which conjugate gradients solve in a few passes over the sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from lanewise.functions.definitions import LANE
from lanewise.functions.relational import lookup, union_all
from lanewise.functions.rounding import share_or_zero
from lanewise.operators.seller_lanes import sellers_by_lane
from lanewise.operators.shipments import deliveries, delivery_counts
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage

# Equivalent to adding this many pseudo-observations at the mean to every seller and lane.
L2_PENALTY = 25.0
TOLERANCE = 1e-11


def _regularised_weight() -> Column:
    """Return the observation count of a seller or lane plus the L2 penalty."""
    return col("delivered_orders") + L2_PENALTY


def _excess_delays(global_mean: float) -> Column:
    """Return the late count of a seller or lane minus the count expected at the global mean."""
    return col("delayed_orders") - col("delivered_orders") * global_mean


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("delivered_orders", "delayed_orders")]


def _seller_lane_counts(items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count total and late deliveries per seller and lane, the fit's sufficient statistics."""
    order_counts = (
        deliveries(shipments, "order_id")
        .groupBy("order_id", *LANE)
        .agg(*delivery_counts())
    )
    counts = (
        sellers_by_lane(items, order_counts)
        .groupBy("seller_id", *LANE)
        .agg(*_summed_counts())
    )
    return counts.withColumn("lane", to_json(struct(*LANE))).drop(*LANE)


def _seller_exposures(
    counts: DataFrame, lanes: DataFrame, vector_col: str
) -> DataFrame:
    """Return each seller's counts and ``exposure``, the delivery-weighted sum of ``vector_col``."""
    exposure = F.sum(col("delivered_orders") * col(vector_col)).alias("exposure")
    joined = lookup(counts, lanes.select("lane", vector_col), "lane")
    return joined.groupBy("seller_id").agg(*_summed_counts(), exposure)


def _with_lane_sum(
    counts: DataFrame, lanes: DataFrame, vector_col: str, seller_value: Column
) -> DataFrame:
    """Add ``sum``, the delivery-weighted sum of ``seller_value``, to each lane in one pass."""
    sellers = _seller_exposures(counts, lanes, vector_col).select(
        "seller_id", seller_value.alias("value")
    )
    weighted = (col("delivered_orders") * col("value")).alias("sum")
    combined = union_all(
        [
            lanes.drop("sum"),
            lookup(counts, sellers, "seller_id").select("lane", weighted),
        ]
    )
    sums = [F.sum(name).alias(name) for name in combined.columns if name != "lane"]
    return cut_lineage(combined.groupBy("lane").agg(*sums))


def _lane_effects(counts: DataFrame, global_mean: float) -> DataFrame:
    """Solve for each lane's ``effect`` by conjugate gradients, storing each vector as a column."""
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / _regularised_weight()
    matvec = _regularised_weight() * direction - col("sum")
    zeros = {"effect": lit(0.0), "direction": lit(0.0)}
    lanes = counts.groupBy("lane").agg(*_summed_counts()).withColumns(zeros)
    lanes = _with_lane_sum(
        counts, lanes, "effect", _excess_delays(global_mean) / _regularised_weight()
    )
    lanes = lanes.withColumn("residual", _excess_delays(global_mean) - col("sum"))
    prev_rho = 1.0
    while True:
        rho, max_residual = lanes.agg(
            F.sum(residual * scaled_residual), F.max(F.abs(scaled_residual))
        ).first()
        if (max_residual or 0) <= TOLERANCE:
            return lanes
        lanes = lanes.withColumn(
            "direction", scaled_residual + rho / prev_rho * direction
        )
        lanes = _with_lane_sum(
            counts, lanes, "direction", col("exposure") / _regularised_weight()
        )
        step_size = rho / lanes.agg(F.sum(direction * matvec)).first()[0]
        prev_rho = rho
        lanes = lanes.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )


def adjusted_seller_rates(items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each seller's raw late rate and their estimated rate on an average lane."""
    counts = cut_lineage(_seller_lane_counts(items, shipments))
    (global_mean,) = counts.agg(
        share_or_zero(F.sum("delayed_orders"), F.sum("delivered_orders"))
    ).first()
    return _seller_exposures(
        counts, _lane_effects(counts, global_mean), "effect"
    ).select(
        "seller_id",
        "delivered_orders",
        (col("delayed_orders") / col("delivered_orders")).alias("raw_rate"),
        (
            global_mean
            + (_excess_delays(global_mean) - col("exposure")) / _regularised_weight()
        ).alias("adjusted_rate"),
    )


def seller_lane_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marketplace tables and return each seller's raw and lane-adjusted late rates."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return adjusted_seller_rates(tables.items, tables.shipments)
