"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np

from lanewise.functions.literals import create_small_df
from lanewise.llm import embedding_dedup
from lanewise.llm.embedding_dedup import near_duplicate_vectors, count_required_passes
from tests.comparing import rows
from tests.llm.corpora import naive_connected_components, with_conflicting_columns
from tests.sessions import settings


def embeddings(spark, records):
    df = create_small_df(
        spark, records, "vec_id long, embedding array<float>, label int"
    )
    return with_conflicting_columns(df.repartition(3))


def test_finds_pairs_chains_and_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SORTED_ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    normal = np.random.default_rng(4).standard_normal
    base_vectors = normal((600, 32))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:200] + 0.2 * normal((200, 32)),
            normal(32) + 0.11 * normal((400, 32)),
            normal(32) + 0.15 * normal((40, 32)).cumsum(axis=0),
            base_vectors[[0] * 50],
        ]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 200 < 7).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = naive_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = sorted(rows(near_duplicate_vectors(df, window=16)))
    assert actual == [
        (n, adjacency[n].sum() - 1, root, root == n)
        for n, root in sorted(roots.items())
    ]


def test_windows_span_range_partition_boundaries(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SORTED_ROWS_PER_TASK", 1)
    df = embeddings(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)])
    assert sorted(rows(near_duplicate_vectors(df))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_sorts_only_vectors_with_unmerged_near_duplicates(spark, monkeypatch):
    normal = np.random.default_rng(5).standard_normal
    vectors = np.vstack([normal((1000, 32)), normal(32) + 0.01 * normal((500, 32))])
    scan_windows = embedding_dedup.scan_windows
    sorted_vector_counts = []

    def scan_windows_spy(df, *args):
        if "embedding" in df.columns:
            sorted_vector_counts.append(df.count())
        return scan_windows(df, *args)

    monkeypatch.setattr(embedding_dedup, "scan_windows", scan_windows_spy)
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    actual = sorted(
        rows(near_duplicate_vectors(df), "vec_id", "n_links", "component_id")
    )
    assert actual == [(n, 0, n) if n < 1000 else (n, 499, 1000) for n in range(1500)]
    assert 500 <= sum(sorted_vector_counts) < 600


def test_invalid_or_incompatible_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    records = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    records += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in records]
    records += [
        (31, [1.0, 2.0], 0),
        (31, [1.0, 2.0], 0),
        (30, [3e30, 6e30], 0),
        (None, [1.0, 2.0], 0),
    ]
    actual = sorted(rows(near_duplicate_vectors(embeddings(spark, records))))
    assert actual == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]


def test_empty_input_returns_no_rows(spark):
    assert not rows(near_duplicate_vectors(embeddings(spark, [])))


def test_required_passes_increase_with_vector_count():
    assert [
        count_required_passes(size, 128, 0.98, 1e-4) for size in (0, 10**4, 10**9)
    ] == [4, 10, 40]
