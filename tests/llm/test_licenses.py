"""Test license detection on synthetic text and against an exhaustive sliding-window search."""

from __future__ import annotations

import random

import pytest

from lanewise.llm.license_templates import LICENSE_TEMPLATES
from lanewise.llm.licenses import BAND_ROWS, count_required_bands, with_licenses
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    prose,
)


def scanned(spark, texts, *args) -> list[list]:
    result_df = with_licenses(documents(spark, texts), *args)
    return [
        matches for _, matches in sorted(rows(result_df, "doc_id", "license_matches"))
    ]


def test_each_template_matches_its_license_at_any_offset(spark):
    rng = random.Random(7)
    notices = [
        (name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts
    ] * 5
    offsets = [rng.randrange(70) for _ in notices]
    texts = [
        " ".join([*prose(rng, offset), text.upper(), *prose(rng, offset % 3 * 20)])
        for (_, text), offset in zip(notices, offsets)
    ]
    actual = [[match[:3] for match in matches] for matches in scanned(spark, texts)]
    assert actual == [
        [(name, 1.0, offset)] for (name, _), offset in zip(notices, offsets)
    ]


def test_edited_notices_match_iff_a_window_meets_containment_threshold(spark):
    def trigrams(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(8)
    templates = {str(size): prose(rng, size) for size in (12, 20, 28, 50, 110)}
    texts, expected = [], []
    for name, words in list(templates.items()) * 25:
        text = prose(rng, rng.randrange(150)) + apply_random_edits(
            rng, words, rng.randint(1, len(words) // 7)
        )
        windows = (
            trigrams(text[start : start + len(words) * 5 // 4])
            for start in range(len(text))
        )
        containment = max(len(window & trigrams(words)) for window in windows) / len(
            trigrams(words)
        )
        texts.append(" ".join(text))
        expected.append([(name, containment)] if containment >= 0.8 else [])
    actual = scanned(
        spark, texts, {name: [" ".join(words)] for name, words in templates.items()}
    )
    assert 20 < sum(map(len, expected)) < 100
    assert [[match[:2] for match in matches] for matches in actual] == expected


def test_detects_multiple_licenses_at_end_of_long_text(spark):
    text = "so " * 100_000 + "All rights reserved. Released under the MIT License."
    assert scanned(spark, [text]) == [
        [("Proprietary", 1.0, 100_000, 100_002), ("MIT", 1.0, 100_004, 100_007)]
    ]


def test_edge_cases_and_scattered_words_do_not_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        f"under the MIT {'roof ' * 30} the MIT license",
    ]
    df = create_documents_df(spark, [(None, text) for text in texts * 2])
    assert rows(with_licenses(df, column="leaks"), "leaks") == [([],)] * 2 * len(texts)
    assert scanned(spark, []) == [] and scanned(spark, ["All rights reserved"], {}) == [
        []
    ]


def test_band_count_is_minimal_and_short_templates_are_rejected(spark):
    num_bands = count_required_bands(0.2, 1e-6)
    miss_probability = 1 - 0.2**BAND_ROWS
    assert miss_probability**num_bands <= 1e-6 < miss_probability ** (num_bands - 1)
    with pytest.raises(ValueError):
        scanned(spark, [], {"short": ["two words"]})
