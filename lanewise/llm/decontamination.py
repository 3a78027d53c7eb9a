"""Benchmark contamination detection using word-level approximate string matching.

If an item occurs with at most ``k`` word edits and is split into ``k + 1`` segments, at least one
segment matches exactly. Documents are scanned for exact segment matches, and the span around each
match is verified with the bit-parallel edit distance of Myers (1999). There are no false negatives
within the edit limit, and document text is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from lanewise.llm.arrays import HashLookup, RaggedArray, concat_ranges
from lanewise.llm.frames import text_function, unique_column_name
from lanewise.llm.words import tokenize_alphanumeric, window_hashes
from lanewise.sources.scratch import cut_lineage

LEAKS_SCHEMA = (
    "array<struct<item_id long, item_words int, distance int, last_word long>>"
)

# The benchmark is indexed and broadcast in blocks of about this size, with one scan per block.
BLOCK_BYTES = 16 << 20

# Shorter items must match exactly, since fuzzy matches are hard to tell from ordinary text.
MIN_WORDS_FOR_EDITS = 8


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    column: str = "leaks",
) -> DataFrame:
    """Add ``column`` with the ``benchmark`` items (item_id, text) in each ``text``, sorted by id.

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to a
    span of the text is at most ``error_rate`` times its word count, ignoring case and punctuation.
    Items with fewer than :data:`MIN_WORDS_FOR_EDITS` words must match exactly. Each leak
    (:data:`LEAKS_SCHEMA`) holds the minimum distance and the earliest zero-based word index at
    which a span with that distance ends.

    Texts and items that are null or contain no words never match. Rows are evaluated independently,
    regardless of id. Duplicate items count once. An existing ``column`` is replaced.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    leak_columns = _iter_leak_columns(benchmark, error_rate)
    result_df = documents.withColumn(column, next(leak_columns))
    for leaks in leak_columns:
        # Checkpointing keeps the blocks in separate stages, so each task holds only one in memory.
        result_df = cut_lineage(result_df).withColumn(column, concat(column, leaks))
    return result_df.withColumn(column, sort_array(column))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows in which :func:`with_leaks` finds a match, preserving all input columns."""
    column = unique_column_name(documents, "leaks")
    annotated_df = with_leaks(documents, benchmark, column=column, **options)
    return annotated_df.filter(size(column) == 0).drop(column)


def find_closest_span(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end index of the first best ``pattern`` match in ``text``."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # Vertical deltas: bit i marks a +1 or -1 change from row i to row i + 1 of the DP column.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, -1)
    for end, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal_zero | v_pos)
        h_neg = v_pos & diagonal_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        if distance < best[0]:
            best = (distance, end)
        v_pos = (h_neg << 1 | ~(diagonal_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal_zero & full_mask
    return best


def _iter_leak_columns(benchmark: DataFrame, error_rate: float) -> Iterator[Column]:
    """Yield one leaks column per block of items, collecting each block lazily."""
    items_df = benchmark.select(col("item_id").cast("long"), "text")
    (total_bytes,) = items_df.agg(F.sum(octet_length("text") + 8)).first()
    num_blocks = max(math.ceil((total_bytes or 0) / BLOCK_BYTES), 1)
    for block in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        block_df = items_df.filter(in_block & col("text").isNotNull()).distinct()
        yield text_function(
            _SegmentIndex(block_df.toArrow(), error_rate).leaks, LEAKS_SCHEMA
        )("text")


class _SegmentIndex:
    """Hash index of the segments in a block of items, grouped by segment width in words."""

    def __init__(self, items: pa.Table, error_rate: float):
        self.ids = items["item_id"].to_pylist()
        self.words = tokenize_alphanumeric(items["text"].combine_chunks())
        self.sizes = self.words.sizes
        max_edits = np.floor(self.sizes * error_rate + 1e-9).astype(int)
        self.budgets = np.where(self.sizes >= MIN_WORDS_FOR_EDITS, max_edits, 0)
        widths = self.sizes // (self.budgets + 1)
        self.pieces = {}
        for width in np.unique(widths[widths > 0]).tolist():
            indices = np.flatnonzero(widths == width)
            counts = self.budgets[indices] + 1
            item = np.repeat(indices, counts)
            offset = width * concat_ranges(0 * counts, counts)
            hashes = window_hashes(self.words.values, width)[
                self.words.bounds[item] + offset
            ]
            self.pieces[width] = (HashLookup(hashes), item, offset)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = tokenize_alphanumeric(texts)
        best_matches = {}
        for doc, item, start, end in self._stretches(words):
            span = words.values[start:end].tolist()
            distance, match_end = find_closest_span(self.words[item].tolist(), span)
            if distance <= self.budgets[item]:
                leak = (distance, start + match_end - words.bounds[doc])
                best_matches[doc, item] = min(best_matches.get((doc, item), leak), leak)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for (doc, item), leak in best_matches.items():
            leaks_by_doc[doc].append((self.ids[item], self.sizes[item], *leak))
        return leaks_by_doc

    def _stretches(self, words: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate spans around exact segment matches as (doc, item, start, end)."""
        for width, (index, items, offsets) in self.pieces.items():
            for position, segment in index.matches_in_parts(
                window_hashes(words.values, width)
            ):
                item = items[segment]
                doc = np.searchsorted(words.bounds, position, "right") - 1
                item_start = position - offsets[segment]
                max_edits = self.budgets[item]
                start = np.maximum(item_start - max_edits, words.bounds[doc])
                end = np.minimum(
                    item_start + self.sizes[item] + max_edits, words.bounds[doc + 1]
                )
                yield from _merge_overlapping_spans(
                    np.column_stack([doc, item, start, end])
                )


def _merge_overlapping_spans(spans: np.ndarray) -> list[list[int]]:
    """Merge overlapping (doc, item, start, end) spans that share a document and item."""
    ordered = spans[np.lexsort(spans.T[::-1])]
    key_changed = (ordered[1:, :2] != ordered[:-1, :2]).any(axis=1)
    breaks = np.flatnonzero(key_changed | (ordered[1:, 2] >= ordered[:-1, 3]))
    return np.column_stack(
        [ordered[[0, *breaks + 1], :3], ordered[[*breaks, -1], 3]]
    ).tolist()
