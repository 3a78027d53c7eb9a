"""Test domain classification on held-out texts and fitted sampling rates against their targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, map_from_arrays

from lanewise.functions.literals import create_small_df
from lanewise.llm.domains import UNKNOWN_DOMAIN, train_domain_classifier
from lanewise.llm.mixing import domain_tokens, fit_rates, resample, tempered_targets
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_documents_df,
    with_conflicting_columns,
)

# Adjacent domains have overlapping vocabularies.
VOCABULARIES = {"a": SYLLABLES[:8], "b.x": SYLLABLES[4:12], "c's": SYLLABLES[8:]}
DOMAINS = list(VOCABULARIES)


def labels(spark, records):
    return create_small_df(spark, records, "doc_id long, domain string")


def create_memberships_df(spark, token_counts, shares):
    records = zip(range(len(token_counts)), token_counts, shares)
    df = create_small_df(
        spark, records, "doc_id long, n_tokens long, shares array<double>"
    )
    return with_conflicting_columns(
        df.withColumn("posterior", map_from_arrays(lit(DOMAINS), "shares"))
    )


def test_classifies_unlabeled_texts_and_splits_posterior_for_mixed_domains(spark):
    rng = random.Random(15)
    texts = [
        " ".join(rng.choices(VOCABULARIES[DOMAINS[n % 3]], k=40)) for n in range(300)
    ]
    texts += [" ".join(SYLLABLES[4:8] * 5), *EDGE_CASE_TEXTS]
    df = documents(spark, texts)
    label_rows = [
        *((n, DOMAINS[n % 3]) for n in range(150)),
        (0, "a"),
        (151, None),
        (None, "z"),
        (-1, "z"),
    ]
    classifier = train_domain_classifier(df, labels(spark, label_rows))
    _, token_counts, posteriors = zip(*sorted(rows(classifier.posteriors(df))))

    assert all(posteriors[n][DOMAINS[n % 3]] > 0.9 for n in range(150, 300))
    assert (
        min(posteriors[300]["a"], posteriors[300]["b.x"]) > 0.2 > posteriors[300]["c's"]
    )
    assert token_counts[299:305] == (40, 20, 0, 0, 0, 1)
    assert posteriors[301] == pytest.approx(dict.fromkeys(DOMAINS, 1 / 3))
    assert [sum(posterior.values()) for posterior in posteriors] == pytest.approx(
        [1] * len(texts)
    )


def test_expected_and_sampled_token_counts_match_targets(spark, capsys):
    rng = np.random.default_rng(16)
    token_counts = rng.integers(0, 200, 6000)
    shares = rng.dirichlet([0.6, 0.2, 0.1], 6000)
    targets = {"a": 4, "b.x": 3, "c's": 3, "absent": 5}
    expected = np.array([4, 3, 3]) * 40_000
    rates_df = fit_rates(
        create_memberships_df(spark, token_counts.tolist(), shares.tolist()),
        targets,
        400_000,
        max_rate=3,
    )
    _, rates, copies = np.array(sorted(rows(rates_df, "doc_id", "rate", "copies"))).T

    assert 0 <= rates.min() < 1 < rates.max() <= 3 and np.abs(copies - rates).max() < 1
    assert (token_counts * rates) @ shares == pytest.approx(expected, rel=0.005)
    assert (token_counts * copies) @ shares == pytest.approx(expected, rel=0.05)
    assert domain_tokens(rates_df, "rate") == pytest.approx(
        dict(zip(DOMAINS, expected)), rel=0.005
    )
    rates_df.filter("copies > 0").explain()
    assert len(capsys.readouterr().out) < 2_000


def test_infeasible_targets_yield_least_squares_solution(spark):
    token_counts = np.array([100, 60])
    shares = np.array([[0.5, 0.5, 0.0], [0.1, 0.2, 0.7]])
    df = create_memberships_df(
        spark, [*token_counts.tolist(), None], [*shares.tolist(), [None] * 3]
    )
    rates = dict(rows(fit_rates(df, {"a": 1}, total_tokens=60), "doc_id", "rate"))

    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 501)] * 2), axis=-1).reshape(-1, 2)
    loss = (
        ((grid * token_counts) @ shares - [60, 0, 0]) ** 2 / (token_counts @ shares)
    ).sum(axis=1)
    assert [rates[0], rates[1]] == pytest.approx(grid[loss.argmin()], abs=0.005)


def test_resample_replicates_entire_rows(spark):
    df = create_documents_df(
        spark, [(1, "a"), (2, "b"), (3, None), (3, None), (None, "d"), (4, "e")]
    )
    rates_df = create_small_df(
        spark, [(1, 0), (2, 3), (3, 1), (None, 2)], "doc_id long, copies long"
    )
    resampled_df = resample(df, rates_df)
    assert resampled_df.columns == df.columns
    assert Counter(rows(resampled_df, "text")) == {("b",): 3, (None,): 2, ("d",): 2}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_sampling_rate_is_one_without_labels_or_tokens(spark, texts):
    df = documents(spark, texts)
    posteriors_df = train_domain_classifier(df, labels(spark, [])).posteriors(df)
    rates_df = fit_rates(
        posteriors_df, tempered_targets(domain_tokens(posteriors_df), 0.7)
    )
    assert sorted(rows(rates_df)) == [
        (n, 0, {UNKNOWN_DOMAIN: 1.0}, 1.0, 1) for n in range(len(texts))
    ]


def test_temperature_scaling_upweights_small_domains():
    assert tempered_targets({"a": 900, "b": 100, "c": 400}, 0.5, {"c": 0.1}) == {
        "a": 30,
        "b": 10,
        "c": 2,
    }
