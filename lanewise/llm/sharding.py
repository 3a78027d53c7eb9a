"""Uniform shuffle into exact-size shards using a hypergeometric communication matrix.

Rows are hashed into source *blocks*, and each shard is a sequence of fixed-size destination
*cells*. The number of rows each block sends to each cell is sampled from the distribution induced
by a uniform permutation. Each block is then permuted and split according to its row of that matrix,
the splits are exchanged, and each cell is permuted again (Gustedt, 2008). No step sorts a whole
shard.

Only a compact key per row is permuted. Full rows are shuffled once, to join their assignments.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, VariantType

from lanewise.functions.literals import array_literal
from lanewise.llm.frames import create_literal_df, unique_column_name
from lanewise.sources.scratch import cut_lineage

# The block count sets the shuffle parallelism. Capping it also bounds the matrix size.
TICKETS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 64
MAX_BLOCKS = 1024
MAX_MATRIX_ENTRIES = 1 << 22


def assign_shards(
    df: DataFrame, n_shards: int = 8, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. The result depends on the values of ``key`` and on
    ``seed``, not on input partitioning. Existing ``shard`` and ``slot`` columns are replaced, and
    all other columns pass through. If there are duplicate keys, including nulls, the other atomic
    columns are used to distinguish rows, and even identical rows get distinct slots.
    """
    if not 0 < n_shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(f"cannot make {n_shards} shards")
    hash_col = unique_column_name(df, "identity")
    copy_col = unique_column_name(df, "copy")
    join_keys = {hash_col: xxhash64(key), copy_col: lit(1).cast("long")}
    keyed_df = df.withColumns(join_keys).drop("shard", "slot")
    keys_df = cut_lineage(keyed_df.groupBy(hash_col).agg(count("*").alias(copy_col)))
    total, n_distinct = keys_df.agg(zeroifnull(F.sum(copy_col)), count("*")).first()
    if total > n_distinct:
        keyed_df = _with_row_identity(keyed_df, hash_col, copy_col)
        keys_df = keyed_df.select(hash_col, copy_col)

    slots = _assign_random_slots(
        keys_df.toDF("identity", "copy"), total, n_shards, seed
    )
    return keyed_df.join(slots.toDF(*join_keys, "shard", "slot"), list(join_keys)).drop(
        *join_keys
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    row_sums: np.ndarray, col_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Sample a count matrix with the given margins, distributed as under a uniform permutation."""
    # Unlike numpy's newer Generator, RandomState supports populations of more than a billion.
    rng = np.random.RandomState(seed)
    remaining = col_sums.copy()
    matrix = np.zeros((len(row_sums), len(col_sums)), np.int64)
    for counts, size in zip(matrix, row_sums):
        counts[:] = _sample_hypergeometric(rng, remaining, size)
        remaining -= counts
    return matrix


def _sample_hypergeometric(
    rng: np.random.RandomState, bin_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count drawn from each bin."""
    if len(bin_sizes) == 1:
        return np.array([n_draws])
    left, right = np.pad(bin_sizes, (0, len(bin_sizes) % 2)).reshape(-1, 2).T
    pair_draws = _sample_hypergeometric(rng, left + right, n_draws)
    left_draws = np.zeros_like(pair_draws)
    nonzero = pair_draws > 0
    left_draws[nonzero] = rng.hypergeometric(
        left[nonzero], right[nonzero], pair_draws[nonzero]
    )
    return np.column_stack([left_draws, pair_draws - left_draws]).ravel()[
        : len(bin_sizes)
    ]


def _assign_random_slots(
    keys_df: DataFrame, total: int, n_shards: int, seed: int
) -> DataFrame:
    target_blocks = max(math.ceil(total / TICKETS_PER_BLOCK), MIN_BLOCKS)
    n_blocks = min(target_blocks, MAX_BLOCKS, MAX_MATRIX_ENTRIES // n_shards)
    cells_per_shard = math.ceil(n_blocks / n_shards)
    cell_sizes = np.array(
        [
            _split_evenly(size, cells_per_shard)
            for size in _split_evenly(total, n_shards)
        ]
    )

    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(f"{salt} {seed}"), "identity", "copy")

    def random_rank(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(
            seeded_hash(partition_col), "identity", "copy"
        )
        return row_number().over(window) - 1

    bucketed_df = keys_df.withColumn("block", pmod(seeded_hash("start"), lit(n_blocks)))
    block_sizes = dict(bucketed_df.groupBy("block").count().collect())
    row_sums = np.array([block_sizes.get(block, 0) for block in range(n_blocks)])
    ends = (
        sample_communication_matrix(row_sums, cell_sizes.ravel(), seed)
        .cumsum(axis=1)
        .tolist()
    )
    matrix = create_literal_df(
        keys_df.sparkSession, enumerate(ends), "block long, ends array<long>"
    )

    first_slots = array_literal(
        (cell_sizes.cumsum(axis=1) - cell_sizes).ravel().tolist(), "long"
    )
    return (
        bucketed_df.withColumn("rank", random_rank("block"))
        .join(broadcast(matrix), "block")
        .select("identity", "copy", _find_cell_for_rank(cell_sizes.size).alias("cell"))
        .select(
            "identity",
            "copy",
            floor(col("cell") / cells_per_shard).cast("int"),
            get(first_slots, "cell") + random_rank("cell"),
        )
    )


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _find_cell_for_rank(n_cells: int) -> Column:
    """Binary search the block's ascending ``ends`` to count those that are at most ``rank``."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = get("ends", index + step - 1) <= col("rank")
        return when(can_advance, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(n_cells.bit_length()))]
    return aggregate(array_literal(steps, "int"), lit(0), advance)


def _with_row_identity(df: DataFrame, hash_col: str, copy_col: str) -> DataFrame:
    """Hash all atomic columns into ``hash_col`` and number duplicates from 1 in ``copy_col``.

    Duplicates are numbered within bounded chunks of the input, then offset by the cumulative count
    of earlier chunks. This avoids skew from sending every duplicate of a row to one task.
    """
    atomic_columns = [
        df[position]
        for position, field in enumerate(df.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    row_col = unique_column_name(df, "row")
    chunk_col = unique_column_name(df, "stretch")
    id_columns = {
        hash_col: xxhash64(*atomic_columns),
        row_col: monotonically_increasing_id(),
    }
    indexed_df = cut_lineage(df.withColumns(id_columns).drop(copy_col))
    chunked_df = indexed_df.withColumn(
        chunk_col, col(row_col) - col(row_col) % TICKETS_PER_BLOCK
    )

    offset = F.sum(copy_col).over(
        Window.partitionBy(hash_col).orderBy(chunk_col)
    ) - col(copy_col)
    chunk_counts = chunked_df.groupBy(hash_col, chunk_col).agg(
        count("*").alias(copy_col)
    )
    rank_in_chunk = row_number().over(
        Window.partitionBy(hash_col, chunk_col).orderBy(row_col)
    )
    return (
        chunked_df.join(
            chunk_counts.withColumn(copy_col, offset), [hash_col, chunk_col]
        )
        .withColumn(copy_col, col(copy_col) + rank_in_chunk)
        .drop(row_col, chunk_col)
    )
