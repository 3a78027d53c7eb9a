"""NumPy utilities for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays built from one chunk of text fit in a CPU core's cache.
CHUNK_BYTES = 1 << 19
MATCHES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls.of_sizes(list_array.flatten().to_numpy(), sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each row to one value with ``operation``, returning 0 for empty rows."""
        result = np.zeros(len(self), self.values.dtype)
        is_nonempty = self.sizes > 0
        result[is_nonempty] = operation.reduceat(
            self.values, self.bounds[:-1][is_nonempty]
        )
        return result

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        offsets = np.flatnonzero(is_first)
        return RaggedArray(
            values[offsets[:-1]], np.searchsorted(offsets, self.bounds)
        ), np.diff(offsets)

    def distinct(self) -> RaggedArray:
        return self.counted()[0]


class HashLookup:
    """An index of uniformly distributed 64-bit hashes. A bitmap prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        bits = min(len(keys).bit_length() + 6, 24)
        self._shift = np.uint64(64 - bits)
        self._present = np.zeros(1 << bits, bool)
        self._present[keys >> self._shift] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending indices of matched ``hashes``, and each one's first equal key index."""
        hash_indices, starts, _ = self._search(hashes)
        return hash_indices, self._order[starts]

    def matches_in_parts(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash indices and key indices of all matches, in bounded-size chunks."""
        hash_indices, starts, counts = self._search(hashes)
        for chunk in slice_by_size(counts, MATCHES_PER_BATCH):
            key_indices = self._order[concat_ranges(starts[chunk], counts[chunk])]
            yield np.repeat(hash_indices[chunk], counts[chunk]), key_indices

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, hashes[candidates])
        counts = np.searchsorted(self._keys, hashes[candidates], "right") - starts
        return candidates[counts > 0], starts[counts > 0], counts[counts > 0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices, each within ``limit`` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(offsets))


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(lengths, chunk_bytes)
        )


def iter_group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, each with its group offsets.

    The input must be sorted by the integer ``keys``. Unlike ``applyInArrow``, this lets one NumPy
    call process thousands of small groups.
    """
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        pending_group = rows.slice(starts[-1])
    if pending_group is not None and len(pending_group):
        yield pending_group, np.array([0, len(pending_group)])
