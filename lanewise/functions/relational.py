"""Join, filter and aggregation helpers that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

KeyFilter = Callable[[DataFrame], DataFrame]

# Two million ids take about 50 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000

MAX_BROADCAST_BYTES = 32 << 20
# Per-row overhead in a broadcast hash table, excluding string and array data.
ROW_OVERHEAD_BYTES = 32

# Salt bucket sizing and the maximum number of keys to salt in a join.
MEMBERS_PER_SALT_BUCKET = 500
MAX_SALT_BUCKETS = 10_000
MAX_SKEWED_KEYS = 1_000


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, letting Spark split skewed keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A plain join next
    to an aggregation on the same key does not qualify, so a skewed key is processed by one task.
    Joining on an inverted key matches the same rows but gives the join its own shuffles, so it can
    always be split. Spark still broadcasts a dimension below the broadcast threshold.
    """
    keys = [key] if isinstance(key, str) else key
    join_keys = {f"_mirrored_{name}": _invert_key(facts, name) for name in keys}
    lookup_df = dimension.withColumns(join_keys).drop(*keys)
    return (
        facts.withColumns(join_keys)
        .join(lookup_df, list(join_keys), how)
        .drop(*join_keys)
    )


def _invert_key(df: DataFrame, key: str) -> Column:
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return bitwise_not(key) if is_integral else reverse(key)


def _drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key, using the same predicate Spark infers from a :func:`lookup`."""
    return df.filter(_invert_key(df, key).isNotNull())


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 0) -> DataFrame:
    """Eagerly estimate the size of ``df`` and hint a broadcast if it fits, avoiding a shuffle."""
    (size_bytes,) = df.agg(F.sum(lit(ROW_OVERHEAD_BYTES) + row_bytes)).first()
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def find_skewed_keys(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Return the most frequent keys, with their salt bucket counts in ``pieces``.

    Expects one row per key and member. Key frequencies are estimated from a hash sample, so the
    result is cheap to compute and deterministic.
    """
    # Referencing every column prevents predicate pushdown of the sample into the plan of `df`. That
    # plan then matches the join's input, so Spark runs its scan and shuffle only once.
    sample_hash = xxhash64(
        key, member_col, *map(isnull, df.drop(key, member_col).columns)
    )
    return (
        _drop_null_keys(df, key)
        .filter(pmod(sample_hash, lit(MEMBERS_PER_SALT_BUCKET)) == 0)
        .groupBy(key)
        .agg(count("*").alias("pieces"))
        .filter(col("pieces") > 1)
        .orderBy(desc("pieces"), key)
        .limit(MAX_SKEWED_KEYS)
        .withColumn("pieces", least("pieces", lit(MAX_SALT_BUCKETS)))
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    member_col: str,
    skewed_keys: DataFrame,
) -> DataFrame:
    """Run a many-to-many inner join, salting the keys from :func:`find_skewed_keys`.

    AQE detects skew from input size, so it misses partitions that only become large after the join.
    Facts with a skewed key are hashed into salt buckets by ``member_col``, and the key's
    ``dimension`` rows are replicated to each bucket. ``skewed_keys`` affects only performance,
    never the result.
    """

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: `skewed_keys` has at most MAX_SKEWED_KEYS rows.
        return (
            df.join(broadcast(skewed_keys), key, "left")
            .withColumn("salt", salt)
            .drop("pieces")
        )

    num_buckets = coalesce("pieces", lit(1))
    salted_facts = with_salt(
        _drop_null_keys(facts, key), pmod(xxhash64(member_col), num_buckets)
    )
    replicated_dimension = with_salt(
        dimension, explode(sequence(lit(0), num_buckets - 1))
    )
    return lookup(salted_facts, replicated_dimension, [key, "salt"]).drop("salt")


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on ``key``. Either side may be heavily skewed."""
    return lookup(df, keys.select(key).distinct(), key, "left_semi")


def build_key_filter(batch_df: DataFrame, key: str, exact: bool = True) -> KeyFilter:
    """Return a function that filters a large table to the keys in ``batch_df``.

    The batch's key range and row count are computed once, eagerly. Ids mostly increase over time,
    so the range filter lets Parquet skip old files. A batch within :data:`MAX_BROADCAST_KEYS` is
    broadcast to avoid shuffling the table. A larger batch uses a shuffle join, or only the range
    filter if ``exact`` is false.
    """
    min_key, max_key, row_count = batch_df.agg(
        F.min(key), F.max(key), count("*")
    ).first()

    def apply_filter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(col(key).between(min_key, max_key))
        if row_count <= MAX_BROADCAST_KEYS:
            return in_range_df.join(
                broadcast(batch_df.select(key).distinct()), key, "left_semi"
            )
        return filter_by_keys(in_range_df, batch_df, key) if exact else in_range_df

    return apply_filter


def filter_by_any_key(df: DataFrame, batch_df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to rows that match ``batch_df`` on any of ``keys``, in a single scan.

    As in :func:`build_key_filter`, a batch within :data:`MAX_BROADCAST_KEYS` is broadcast.
    """
    row_count, *key_ranges = batch_df.agg(
        count("*"), *[array(F.min(key), F.max(key)) for key in keys]
    ).first()
    flagged_df = df.filter(
        reduce(
            or_, (col(key).between(*bounds) for key, bounds in zip(keys, key_ranges))
        )
    )
    for key in keys:
        key_flags = batch_df.select(key, lit(True).alias(f"_has_{key}")).distinct()
        flagged_df = lookup(
            flagged_df,
            broadcast(key_flags) if row_count <= MAX_BROADCAST_KEYS else key_flags,
            key,
            "left",
        )
    return flagged_df.filter(coalesce(*[f"_has_{key}" for key in keys])).select(
        *df.columns
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Partial aggregation means each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key, *version_cols)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("newest")
    )
    return latest_df.select(*key, "newest.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def over_all_rows(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating the result on every row.

    This avoids a second scan but runs in a single task, so use it only on data already aggregated
    by labels and dates. For row counts that grow with the input, see ``operators.running``.
    """
    return aggregate.over(Window.partitionBy())
