"""Test MinHash deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from lanewise.functions import relational
from lanewise.llm import minhash_dedup
from lanewise.llm.minhash_dedup import (
    drop_near_duplicates,
    match_threshold,
    near_duplicate_components,
)
from lanewise.llm.queries import minhash_near_duplicates
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    prose,
    naive_connected_components,
)


def brute_force_dedup(texts: list[str | None], shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    roots = naive_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), root, root == n) for n, root in sorted(roots.items())
    ]


def test_clusters_near_threshold_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(2)
    original = prose(rng, 120)
    passage = prose(rng, 70)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(120)
    ]
    overlapping = [passage + prose(rng, rng.randint(3, 40)) for _ in range(50)]
    texts = [
        " ".join(words) for words in [*variants, *overlapping, *chain, *[chain[3]] * 30]
    ]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)

    expected = brute_force_dedup(texts, 5)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert sorted(rows(near_duplicate_components(documents(spark, texts)))) == expected


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = ["a b c d e", "A b\tc  d\ne f", "p q r s", "p q r s t", "z", "Z ", "É", "é"]
    actual = sorted(
        rows(near_duplicate_components(documents(spark, texts), shingle_words=2))
    )
    assert actual == brute_force_dedup(texts, 2)
    assert [root for _, _, root, _ in actual] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_deduplication_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    text = " ".join(prose(random.Random(3), 200))
    records = [
        (5, text),
        (5, text),
        (5, "other"),
        (7, text + " more"),
        (7, "other"),
        (None, text),
        (9, None),
    ]
    df = create_documents_df(spark, records)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(rows(deduplicated_df, "doc_id"), key=str) == [
        (5,),
        (5,),
        (5,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows(near_duplicate_components(documents(spark, [])))


def test_match_threshold_follows_binomial_tail(spark):
    assert match_threshold(4, 0.5, 5 / 16) == 2 and match_threshold(16, 1.0, 1e-6) == 16
    with pytest.raises(ValueError):
        near_duplicate_components(documents(spark, []), coordinates=4)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        minhash_near_duplicates(spark, sample_dir),
        "minhash_near_duplicates",
        sample_dir,
    )
