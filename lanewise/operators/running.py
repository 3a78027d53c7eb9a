"""Running aggregates over a global sort order, without a single-partition window.

Rows are range-partitioned into partitions of similar size. The running aggregate is computed
within each partition and then combined with the aggregate of all preceding partitions. A skewed
key can span several partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, spark_partition_id, zeroifnull

from lanewise.sources.scratch import cut_lineage

_RANGE_ID_COLUMN = "_range"


def with_running_sum(
    df: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a running sum, including the current row, for each of the non-null ``values``."""
    return _with_running_aggregate(
        df,
        order_by,
        values,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def with_running_min(
    df: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a running minimum, including the current row, for each of ``values``."""
    return _with_running_aggregate(df, order_by, values, F.min, least)


def _with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so cut the lineage to give both branches the same partitions.
    partitioned = cut_lineage(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )

    prefix_window = Window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        *[
            aggregate(aggregate(value)).over(prefix_window).alias(f"_before_{name}")
            for name, value in values.items()
        ]
    )

    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning would assign several ranges to one task and leave other tasks empty.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _RANGE_ID_COLUMN
    )
    local_aggregates = repartitioned.withColumns(
        {name: aggregate(values[name]).over(running_window) for name in values}
    )
    # Safe to broadcast: one row per range, so at most spark.sql.shuffle.partitions rows.
    return local_aggregates.join(broadcast(prefix_aggregates), _RANGE_ID_COLUMN).select(
        *df.columns,
        *[combine(col(name), col(f"_before_{name}")).alias(name) for name in values],
    )
