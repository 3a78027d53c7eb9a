"""All-pairs comparison in groups of any size, without materialising pairs or overloading a task.

Each group is split into blocks of bounded load. A *tile* is either one block compared with itself
or two blocks compared with each other. Each task processes whole tiles and emits only the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from lanewise.functions.relational import lookup

TILE_KEYS = ("group", "first_block", "second_block")


def assign_tiles(members: DataFrame, member_col: str) -> DataFrame:
    """Replicate ``members`` so each pair in a ``group`` shares one tile, unless both are settled.

    ``settled`` flags members that need no comparison with each other, and ``load`` is the fraction
    of a block that a member occupies. The result has the :data:`TILE_KEYS` columns and ``side``:
    -1 or 1 for the first or second of two blocks, and 0 in a single-block tile.
    """
    is_settled = col("settled")

    def block_count(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0.0)))

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("group", member_col), col(count_col))

    block_counts = members.groupBy("group").agg(
        block_count(~is_settled).alias("open"), block_count(is_settled).alias("shut")
    )
    own_block = when(is_settled, col("open") + hash_bucket("shut")).otherwise(
        hash_bucket("open")
    )
    n_paired_blocks = col("open") + when(is_settled, 0).otherwise(col("shut"))
    return (
        lookup(members, block_counts.filter("open > 0"), "group")
        .withColumn("own", own_block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            *members.columns,
            least("own", "other").alias("first_block"),
            greatest("own", "other").alias("second_block"),
            signum(col("own") - col("other")).cast("int").alias("side"),
        )
    )


def repartition_by_tile(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Repartition by tile and sort each tile's rows by ``sort_cols``."""
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, *sort_cols)
