"""Test sharding for exact shard sizes, uniform shuffling, and lossless round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from lanewise.llm import sharding
from lanewise.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


@pytest.mark.parametrize(("total", "shards"), [(0, 8), (3, 8), (1003, 7), (250, 100)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, total, shards):
    actual = rows(assign_shards(spark.range(total), shards, key="id"))
    assert sorted(row[0] for row in actual) == list(range(total))
    assert sorted(row[1:] for row in actual) == expected_shard_positions(total, shards)


def test_order_is_shuffled_and_depends_on_seed_but_not_partitioning(spark):
    def get_assignments(num_partitions: int, seed: int) -> np.ndarray:
        return np.array(
            sorted(
                rows(
                    assign_shards(
                        spark.range(0, 4000, 1, num_partitions), 4, "id", seed
                    )
                )
            )
        )

    baseline = get_assignments(1, 0)
    reseeded = get_assignments(1, 1)
    assert (baseline == get_assignments(5, 0)).all()
    correlations = np.corrcoef(
        [*baseline.T, *reseeded.T[1:], *np.roll(baseline, 1, axis=0).T[1:]]
    )
    assert np.abs(correlations - np.eye(7)).max() < 0.06


def test_communication_matrix_distribution_matches_uniform_permutation():
    sent = np.array([2, 0, 2])
    received = np.array([1, 2, 0, 1])
    counts = Counter(
        tuple(sample_communication_matrix(sent, received, seed)[0])
        for seed in range(1800)
    )
    expected = {
        (1, 1, 0, 0): 600,
        (0, 1, 0, 1): 600,
        (0, 2, 0, 0): 300,
        (1, 0, 0, 1): 300,
    }
    assert counts == pytest.approx(expected, abs=60)


def test_communication_matrix_has_exact_marginals_for_trillions_of_rows():
    sent = np.array([3, 5, 4]) * 10**12
    received = np.array([1, 1, 2, 8, 0]) * 10**12
    matrix = sample_communication_matrix(sent, received, 0)
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()


def test_edge_case_and_duplicate_rows_round_trip_in_slot_order(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(1, "again")] * 20,
        (None, "no id"),
        (None, None),
    ]
    df = create_documents_df(spark, records).withColumn(
        "tags", create_map(lit(1), lit(2))
    )
    sharded_df = assign_shards(df.withColumn("slot", lit("stale")), 3)
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))

    written_rows = [
        (shard, row["slot"], row["doc_id"], row["text"])
        for shard in range(3)
        for path in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row[:2] for row in written_rows] == expected_shard_positions(
        len(records), 3
    )
    assert Counter(row[2:] for row in written_rows) == Counter(records)


def test_skewed_key_is_numbered_in_blocks_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "TICKETS_PER_BLOCK", 50)

    def get_assignments(num_partitions: int) -> list[tuple]:
        columns = (
            "if(id % 3 = 2, id, NULL) AS doc_id",
            "if(id % 3 = 0, -1, id) AS content",
        )
        return rows(
            assign_shards(
                spark.range(0, 900, 1, num_partitions).selectExpr(*columns), 4
            )
        )

    actual = get_assignments(1)
    assert sorted(row[2:] for row in actual) == expected_shard_positions(900, 4)
    assert Counter(row[1] for row in actual) == Counter(
        n if n % 3 else -1 for n in range(900)
    )
    assert set(actual) == set(get_assignments(7))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
