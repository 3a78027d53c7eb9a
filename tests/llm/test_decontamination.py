"""Test benchmark decontamination against a full edit-distance table for each text and item."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.functions.literals import create_small_df
from lanewise.llm import decontamination
from lanewise.llm.decontamination import (
    find_closest_span,
    drop_contaminated,
    with_leaks,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    prose,
)


def naive_best_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        previous, column = column, [0]
        for row, expected in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (symbol != expected),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=80))
def test_bit_parallel_edit_distance_matches_naive_implementation(pattern, text):
    assert find_closest_span(pattern, text) == naive_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 800])
def test_finds_exactly_the_items_within_max_edit_distance(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    items = [prose(rng, size) for size in (2, 7, 8, 9, 15, 24, 40, 70)] + [
        ["ba", "ce"] * 6
    ]
    texts = [items[6][:20], items[6][20:], ["ba", "ce", "ba"] * 30]
    for item in items * 12:
        edited = apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        texts.append(
            prose(rng, rng.choice([0, 9])) + edited + rng.choice([[], ["vu"], items[4]])
        )

    expected = [[] for _ in texts]
    for leaks, text in zip(expected, texts):
        for item_id, item in enumerate(items):
            distance, end = naive_best_match(item, text)
            if distance <= (len(item) // 4 if len(item) >= 8 else 0):
                leaks.append((item_id, len(item), distance, end))
    assert 10 < sum(not leaks for leaks in expected) < 60

    benchmark_df = benchmark(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)] * 2
    )
    df = (
        documents(spark, [",\n".join(text).upper() for text in texts])
        .coalesce(1)
        .sort("doc_id")
    )
    assert sorted(rows(with_leaks(df, benchmark_df), "doc_id", "leaks")) == list(
        enumerate(expected)
    )


def test_large_benchmark_is_fetched_incrementally_between_scans(spark, monkeypatch):
    steps = []

    def record_calls(step, func):
        def wrapper(*args):
            steps.append(step)
            return func(*args)

        return wrapper

    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    for step, name in [("fetch", "text_function"), ("scan", "cut_lineage")]:
        monkeypatch.setattr(
            decontamination, name, record_calls(step, getattr(decontamination, name))
        )
    leaks_df = with_leaks(
        documents(spark, ["a d"]), benchmark(spark, list(enumerate("abcd")))
    )
    assert rows(leaks_df, "leaks.item_id") == [([0, 3],)]
    assert steps == ["fetch", "fetch", "scan", "fetch", "scan", "fetch", "scan"]


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    item = " ".join(prose(random.Random(6), 20))
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (3, "one")]
    df = create_documents_df(
        spark, [*clean_rows, (None, item), (3, "so " * 200_000 + item)]
    )
    clean_df = drop_contaminated(
        df, benchmark(spark, [(None, item), (1, None), (2, ""), (3, "?")])
    )
    assert clean_df.columns == df.columns
    assert sorted(rows(clean_df, "doc_id", "text"), key=str) == sorted(
        clean_rows, key=str
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert not rows(with_leaks(documents(spark, []), benchmark(spark, [(1, "a")])))
    assert rows(with_leaks(documents(spark, ["a"]), benchmark(spark, [])), "leaks") == [
        ([],)
    ]
