"""Track each customer's delivered orders, and record when they become a repeat customer.

The state per customer is an order count and their two earliest orders. It is kept in Spark's state
store, so a batch reads no warehouse table. No built-in aggregate returns the second-smallest value,
so both the pre-aggregation and the state update are pandas functions. They are nested functions so
that they are serialized with the tasks.

Spark calls Python once per state key, and each call takes milliseconds. Customers are therefore
hashed into buckets, and one vectorized call updates a whole bucket. A batch updates only the
buckets that contain its customers, and emits only those customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lanewise.functions.definitions import flag, is_delivered
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.batches import (
    Batch,
    read_stream,
    run_stream,
    wrap_stateful_handler,
)

REPEAT_CUSTOMERS = "repeat_customers"

# With 100 million customers, a bucket holds at most 1 MB. Changing this invalidates checkpoints.
STATE_BUCKETS = 8192

# Orders are encoded as non-null integers, since pandas casts a column with nulls to lossy floats.
# A bucket's state is its rows serialized to bytes, with at most two rows per customer.
_ORDER_SCHEMA = "customer_id long, time long, lacks_id long, order_id long, weight long"
_STATE_SCHEMA = "orders binary"
_UPDATE_SCHEMA = (
    "customer_id long, delivered_orders long, "
    "first_time long, first_lacks_id long, first_id long, "
    "second_time long, second_lacks_id long, second_id long"
)

# Timestamps are wall-clock microseconds, with no time zone conversion. Nulls sort last.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_NULL_TIME_SENTINEL = 2**63 - 1


def _keep_first_two_orders(orders: DataFrame) -> DataFrame:
    """Pre-aggregate to two orders per customer before the shuffle. ``weight`` holds the count."""

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_customer = batch.sort_values(["time", "lacks_id", "order_id"]).groupby(
                "customer_id"
            )
            weight = by_customer["order_id"].transform("size") * (
                by_customer.cumcount() == 0
            )
            yield by_customer.head(2).assign(weight=weight)

    epoch_seconds = (col("created_at") - expr(_EPOCH)).cast("decimal(19, 6)")
    encoded_orders = orders.where(col("customer_id").isNotNull()).select(
        "customer_id",
        coalesce(
            (epoch_seconds * 1_000_000).cast("long"), lit(_NULL_TIME_SENTINEL)
        ).alias("time"),
        isnull("order_id").cast("long").alias("lacks_id"),
        zeroifnull("order_id").alias("order_id"),
    )
    return encoded_orders.mapInPandas(pre_aggregate, _ORDER_SCHEMA)


def _order_id(prefix: str) -> Column:
    return when(col(f"{prefix}_lacks_id") == 0, col(f"{prefix}_id"))


def _order_time(prefix: str) -> Column:
    microseconds = nullif(col(f"{prefix}_time"), lit(_NULL_TIME_SENTINEL))
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * microseconds


def build_customer_updates(orders: DataFrame) -> DataFrame:
    """Return a stream with an updated row for each customer who has an order in the micro-batch."""
    num_columns = len(StructType.fromDDL(_ORDER_SCHEMA))
    output_columns = StructType.fromDDL(_UPDATE_SCHEMA).names

    def update_bucket_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (state_bytes,) = state.getOption or (b"",)
        state_rows = np.frombuffer(state_bytes, np.int64).reshape(-1, num_columns)
        updated_ids = np.empty(0, np.int64)
        for batch in batches:
            new_rows = batch.to_numpy(np.int64)[:, :num_columns]
            updated_ids = np.union1d(updated_ids, new_rows[:, 0])
            rows = np.concatenate([state_rows, new_rows])
            rows = rows[np.lexsort(rows.T[::-1])]
            customer_ids, first_idx, group_sizes = np.unique(
                rows[:, 0], return_index=True, return_counts=True
            )
            second_idx = first_idx + (group_sizes > 1)
            order_counts = np.add.reduceat(rows[:, -1], first_idx)
            rows[second_idx, -1] = 0
            rows[first_idx, -1] = order_counts
            state_rows = rows[np.union1d(first_idx, second_idx)]
        state.update((state_rows.tobytes(),))
        customer_rows = np.column_stack(
            [customer_ids, order_counts, rows[first_idx, 1:-1], rows[second_idx, 1:-1]]
        )
        yield pd.DataFrame(
            customer_rows[np.searchsorted(customer_ids, updated_ids)],
            columns=output_columns,
        )

    bucket = pmod(xxhash64("customer_id"), lit(STATE_BUCKETS))
    by_bucket = (
        _keep_first_two_orders(orders).withColumn("bucket", bucket).groupBy("bucket")
    )
    updates = by_bucket.applyInPandasWithState(
        update_bucket_state,
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    is_repeat = col("delivered_orders") > 1
    return updates.select(
        "customer_id",
        "delivered_orders",
        _order_id("first").alias("first_order_id"),
        _order_time("first").alias("first_order_at"),
        when(is_repeat, _order_id("second")).alias("repeat_order_id"),
        when(is_repeat, _order_time("second")).alias("repeat_since"),
        flag(is_repeat).alias("is_repeat_customer"),
    )


def store_customers(batch: Batch) -> None:
    """Upsert only the customers who have an order in the batch."""
    batch.upsert(batch.warehouse.table(REPEAT_CUSTOMERS), batch.rows, "customer_id")


def stream_repeat_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream orders into one row per customer with a delivered order and return the result."""
    warehouse = Warehouse(spark, output_dir)
    updates = build_customer_updates(
        read_stream(spark, data_dir, "market_orders").where(is_delivered())
    )
    run_stream(
        REPEAT_CUSTOMERS,
        updates,
        wrap_stateful_handler(store_customers),
        warehouse,
        every,
    )
    return warehouse.read(REPEAT_CUSTOMERS)
