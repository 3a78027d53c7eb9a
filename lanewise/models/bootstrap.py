"""Bootstrap confidence intervals for customer spend after an on-time or a late first order.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each customer gets an independent
Poisson(1) weight in each resample, so all resamples are computed in one pass and only their totals
are shuffled. Every customer uses the same evenly spaced Poisson quantiles as weights, permuted
across the resamples by a hash of their id. This makes results deterministic and prevents a few
very large customers from being over- or undersampled by chance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    percentile,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from lanewise.functions.dates import add_days
from lanewise.functions.definitions import REPEAT_WINDOW_DAYS, money_or_zero
from lanewise.functions.literals import array_literal
from lanewise.functions.rounding import share
from lanewise.operators.baskets import with_gmv
from lanewise.operators.first_orders import (
    DELAY_STATUS_COLUMN,
    first_orders,
    with_order_history_aggregates,
    is_after_first,
)
from lanewise.sources.marketplace import Marketplace

# Prime, so every stride visits each resample once. Each customer appears in over 1,000 resamples.
RESAMPLES = 1601
INTERVAL = (0.025, 0.975)

# A permutation is defined by a start and a stride. With 16 times as many permutations as resamples,
# reusing them across customers adds little to the Monte Carlo error from the number of resamples.
STRIDES = 16


def _poisson_draws() -> list[int]:
    """Return ``RESAMPLES`` evenly spaced Poisson(1) quantiles, shuffled with a fixed seed."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    draws = np.searchsorted(cdf, (np.arange(RESAMPLES) + 0.5) / RESAMPLES)
    return np.random.default_rng(0).permutation(draws).tolist()


def bootstrap_mean(
    df: DataFrame, group_col: str, id_col: str, amount_col: str
) -> DataFrame:
    """Return the row count, ``mean`` amount and 95% confidence interval for each group."""
    draws = _poisson_draws()
    start = pmod(xxhash64(id_col, lit("start")), lit(RESAMPLES)).alias("start")
    stride = (pmod(xxhash64(id_col, lit("stride")), lit(STRIDES)) + 1).alias("stride")
    # Rows that share a permutation can be pre-aggregated without changing the result.
    # Whole cents sum exactly as doubles, so the totals do not depend on the partitioning.
    permutation_totals = df.groupBy(group_col, start, stride).agg(
        count("*").alias("size"),
        (F.sum(amount_col) * 100).cast("double").alias("cents"),
    )
    resamples = (
        permutation_totals.select(
            "*", posexplode(array_literal(draws, "int")).alias("step", "times")
        )
        .filter(col("times") > 0)
        .groupBy(group_col, (col("start") + col("step") * col("stride")) % RESAMPLES)
        .agg(
            *[F.sum(col("times") * col(name)).alias(name) for name in ("size", "cents")]
        )
    )
    # Every row has the same total weight, so pooling the resamples recovers the count and mean.
    total_units = F.sum("size")
    total_cents = F.sum(col("cents").cast("decimal(38,0)"))
    interval = percentile(col("cents") / col("size") / 100, INTERVAL)
    return resamples.groupBy(group_col).agg(
        call_function("div", total_units, lit(sum(draws))).alias("units"),
        share(total_cents, total_units * 100).alias("mean"),
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )


def followup_spend(
    orders: DataFrame,
    shipments: DataFrame,
    items: DataFrame,
    days: int = REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Return each customer's ``spend`` on orders placed within ``days`` after their first order."""
    in_window = is_after_first() & (col("created_at") <= add_days("first_at", days))
    spend = money_or_zero(F.sum(when(in_window, col("gmv")))).alias("spend")
    return with_order_history_aggregates(
        with_gmv(orders, items), first_orders(orders, shipments), spend
    )


def followup_gmv_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean 90-day spend by first-order delay status, with 95% confidence intervals."""
    tables = Marketplace.from_parquet(spark, data_dir)
    customers = followup_spend(tables.orders, tables.shipments, tables.items)
    intervals = bootstrap_mean(customers, DELAY_STATUS_COLUMN, "customer_id", "spend")
    return intervals.withColumnsRenamed({"units": "customers", "mean": "mean_gmv"})
