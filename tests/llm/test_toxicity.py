"""Test the block-max index against a dense search, and toxicity scores on held-out texts.

The insults used in these tests are made-up words.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from lanewise.functions.literals import create_small_df
from lanewise.llm.arrays import RaggedArray
from lanewise.llm.block_max import BlockMaxIndex
from lanewise.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    prose,
)

INSULTS = ["Zorgwit", "snarflug", "blergh!", "kwamp"]


def labels(spark, records):
    return create_small_df(spark, records, "doc_id long, toxic int")


def sample_text(rng: random.Random, is_toxic: bool) -> str:
    words = prose(rng, rng.randint(5, 300))
    words += rng.choices(INSULTS, k=is_toxic * (2 + len(words) // 50))
    return " ".join(rng.sample(words, len(words)))


@pytest.mark.parametrize("k", [1, 5, 600])
def test_block_max_index_matches_dense_search_including_ties(k):
    rng = np.random.default_rng(10)
    dense = rng.integers(1, 4, (500, 40)) * (rng.random((500, 40)) < 0.1) / 4
    terms = RaggedArray.of_sizes(np.nonzero(dense)[1], np.count_nonzero(dense, axis=1))
    index = BlockMaxIndex(terms, dense[dense > 0], 40, block_size=4)
    for query in dense[:80]:
        dot_products = dense @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[n] > 0
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            neighbors.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


@pytest.fixture(scope="module")
def much_copied() -> list[str]:
    return prose(random.Random(11), 80)


@pytest.fixture(scope="module")
def model(spark, much_copied):
    rng = random.Random(12)
    toxic_flags = [n % 5 == 0 for n in range(400)] + [True] * 40
    texts = [sample_text(rng, is_toxic) for is_toxic in toxic_flags[:400]]
    texts += [
        " ".join(apply_random_edits(rng, much_copied, 1) + INSULTS) for _ in range(40)
    ]
    label_rows = [
        *enumerate(map(int, toxic_flags)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "a"), (-1, None)]
    )
    return train_toxicity_model(df, labels(spark, [*label_rows, (-1, 0)]))


def test_scores_held_out_texts_and_returns_matching_examples_as_evidence(spark, model):
    rng = random.Random(13)
    df = documents(spark, [sample_text(rng, n % 2 == 1) for n in range(200)])
    for doc_id, (score, evidence) in rows(
        with_toxicity(df, model), "doc_id", "toxicity"
    ):
        assert 0 <= score <= 1 and abs(score - doc_id % 2) < 0.2
        example_id, cosine, toxic_share = evidence[0]
        assert toxic_share == doc_id % 2 == (example_id % 5 == 0 or example_id >= 400)
        assert cosine == max(example.cosine for example in evidence)


def test_drops_only_toxic_rows_without_bias_from_duplicate_examples(
    spark, model, much_copied
):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(much_copied)),
        (3, "one"),
    ]
    df = create_documents_df(
        spark,
        [
            *clean_rows,
            (3, "KWAMP, zorgwit"),
            (None, "so " * 3000 + " ".join(INSULTS * 15)),
        ],
    )
    clean_df = drop_toxic(df, model)
    assert clean_df.columns == df.columns
    assert sorted(rows(clean_df, "doc_id", "text"), key=str) == sorted(
        clean_rows, key=str
    )
    assert not rows(with_toxicity(documents(spark, []), model))


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(14)
    texts = [" ".join(prose(rng, 20) + ["kwamp"] * (n < 200)) for n in range(1000)]
    label_rows = [(n, int(n % 10 < 7 if n < 200 else n % 20 == 0)) for n in range(1000)]
    noisy_model = train_toxicity_model(
        documents(spark, texts), labels(spark, label_rows)
    )
    scored_df = with_toxicity(documents(spark, [texts[0], texts[-1]]), noisy_model)
    assert dict(rows(scored_df, "doc_id", "toxicity.score")) == pytest.approx(
        {0: 0.7, 1: 0.05}, abs=0.02
    )


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.25), ([(0, 1)], 2 / 3)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, given, score):
    df = documents(spark, ["a b", "c d", None])
    scored_df = with_toxicity(df, train_toxicity_model(df, labels(spark, given)))
    assert rows(scored_df, "toxicity.score") == [(pytest.approx(score),)] * 3
