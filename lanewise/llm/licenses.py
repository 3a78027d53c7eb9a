"""Detect licence statements in documents using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, texts are split into windows with 50% overlap, so
every statement fits entirely within one window. A window's MinHash bands retrieve candidate
templates, which are verified by exact containment: the fraction of their shingles in the window.

A window is at most a few times the size of a template, which gives a lower bound on their Jaccard
similarity when the template is contained. The number of bands is derived from that bound.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.llm.arrays import HashLookup, RaggedArray, concat_ranges
from lanewise.llm.frames import text_function
from lanewise.llm.license_templates import LICENSE_TEMPLATES
from lanewise.llm.words import minhash, mix, tokenize_alphanumeric, shingles

MATCHES_SCHEMA = (
    "array<struct<license string, containment double, first_word long, last_word long>>"
)

SHINGLE_WORDS = 3
BAND_ROWS = 2
# Maximum ratio of statement length to template length, to allow for inserted words.
MAX_SPAN_RATIO = 1.25

_CHUNK_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 2048


def with_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    column: str = "license_matches",
) -> DataFrame:
    """Add ``column`` (:data:`MATCHES_SCHEMA`) with all licence matches in ``text``, in text order.

    ``templates`` maps each licence to its template texts, each at least three words long. A
    template matches where at least ``min_containment`` of its word trigrams occur together,
    ignoring case and punctuation. LSH misses a match with probability at most ``miss_probability``.
    Matches that mostly overlap are resolved by most shared trigrams, then highest containment,
    then licence name. Word positions are zero-based.

    Null or empty text has no matches. Each row is scanned independently of other rows and columns,
    and an existing ``column`` is replaced.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, min_containment, miss_probability)
    return documents.withColumn(
        column, text_function(scanner.scan, MATCHES_SCHEMA, _CHUNK_BYTES)("text")
    )


def count_required_bands(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_probability`` at this similarity."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


class _Match(NamedTuple):
    license: str
    shared: int
    containment: float
    places: frozenset[int]


class _LicenseScanner:
    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        miss_probability: float,
    ):
        names = np.array(
            [name for name, variants in templates.items() for _ in variants], object
        )
        texts = [variant for variants in templates.values() for variant in variants]
        words = tokenize_alphanumeric(pa.array(texts, pa.string()))
        if (words.sizes < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        template_shingles = shingles(words, SHINGLE_WORDS)
        shingle_sets = template_shingles.distinct()
        strides = 2 ** np.ceil(
            np.log2(MAX_SPAN_RATIO * template_shingles.sizes)
        ).astype(int)
        indices_by_stride = {
            stride: np.flatnonzero(strides == stride) for stride in np.unique(strides)
        }
        self._groups = [
            _LengthGroup(
                names[indices],
                shingle_sets.take(indices),
                stride,
                min_containment,
                miss_probability,
            )
            for stride, indices in indices_by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        text_shingles = shingles(tokenize_alphanumeric(texts), SHINGLE_WORDS)
        matches = defaultdict(set)
        for group in self._groups:
            for text_idx, match in group.matches(text_shingles):
                matches[text_idx].add(match)
        return [
            _select_best_matches(matches[text_idx]) if text_idx in matches else []
            for text_idx in range(len(texts))
        ]


class _LengthGroup:
    """Templates that fit in ``stride`` shingles, matched against windows of twice that size."""

    def __init__(
        self,
        names: np.ndarray,
        shingle_sets: RaggedArray,
        stride: int,
        min_containment: float,
        miss_probability: float,
    ):
        self._names = names
        self._sets = shingle_sets
        self._stride = stride
        self._needed = np.ceil(shingle_sets.sizes * min_containment - 1e-9).astype(int)
        min_similarity = min(
            self._needed / (2 * stride + shingle_sets.sizes - self._needed)
        )
        self._n_bands = count_required_bands(min_similarity, miss_probability)
        self._bands = HashLookup(self._band_keys(shingle_sets))
        self._shingles = HashLookup(shingle_sets.values)

    def matches(self, texts: RaggedArray) -> Iterator[tuple[int, _Match]]:
        starts = self._possible_windows(texts)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            yield from self._verified(
                texts, starts[offset : offset + _WINDOWS_PER_BATCH]
            )

    def _possible_windows(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offsets of windows with enough template shingles to be candidates."""
        hit_positions, _ = self._shingles.matches(texts.values)
        text_starts = texts.bounds[
            np.searchsorted(texts.bounds, hit_positions, "right") - 1
        ]
        current_starts = hit_positions - (hit_positions - text_starts) % self._stride
        previous_starts = current_starts[current_starts > text_starts] - self._stride
        starts, counts = np.unique(
            np.concatenate([current_starts, previous_starts]), return_counts=True
        )
        return starts[counts >= self._needed.min()]

    def _verified(
        self, texts: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        sizes = np.minimum(2 * self._stride, texts.bounds[text_indices + 1] - starts)
        windows = RaggedArray.of_sizes(
            texts.values[concat_ranges(starts, sizes)], sizes
        )
        for window_bands, template_bands in self._bands.matches_in_parts(
            self._band_keys(windows)
        ):
            pairs = (
                window_bands // self._n_bands * len(self._sets)
                + template_bands // self._n_bands
            )
            for window, template in zip(*np.divmod(np.unique(pairs), len(self._sets))):
                template_shingles, window_shingles = (
                    set(self._sets[template].tolist()),
                    windows[window].tolist(),
                )
                n_shared = len(template_shingles.intersection(window_shingles))
                text_idx = text_indices[window]
                if n_shared >= self._needed[template]:
                    indexed = enumerate(
                        window_shingles, starts[window] - texts.bounds[text_idx]
                    )
                    positions = frozenset(
                        pos for pos, shingle in indexed if shingle in template_shingles
                    )
                    yield text_idx, _Match(
                        self._names[template],
                        n_shared,
                        n_shared / len(template_shingles),
                        positions,
                    )

    def _band_keys(self, shingle_sets: RaggedArray) -> np.ndarray:
        signatures = minhash(shingle_sets, self._n_bands * BAND_ROWS)
        return mix(signatures).reshape(-1, BAND_ROWS).sum(axis=1)


def _select_best_matches(matches: set[_Match]) -> list[tuple]:
    def sort_key(match: _Match) -> tuple:
        tiebreakers = len(match.places), min(match.places)
        return -match.shared, -match.containment, match.license, *tiebreakers

    covered_positions, selected = set(), []
    for match in sorted(matches, key=sort_key):
        if 2 * len(match.places & covered_positions) < len(match.places):
            covered_positions |= match.places
            span = min(match.places), max(match.places) + SHINGLE_WORDS - 1
            selected.append((match.license, match.containment, *span))
    return sorted(selected, key=lambda row: row[2:])
