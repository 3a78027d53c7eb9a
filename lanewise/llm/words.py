"""Tokenization, shingling and MinHash signatures for batches of texts, using 64-bit hashes.

Words and shingles are represented by their hashes. The collision probability for any two distinct
words or shingles is about 1 in 2**64.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import RaggedArray, concat_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes, splitting on ASCII whitespace and lower-casing A-Z."""
    return _words(texts, _WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Return hashes of each text's Unicode alphanumeric tokens, ignoring case and punctuation."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    return _words(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \1 "),
        _PUNCTUATION_TABLE,
    )


def _words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    # Pad the buffer so an eight-byte read from any offset in the last word stays in bounds.
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[0::2].copy()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return RaggedArray(
        _hash_words(data, starts, edges[1::2] - starts),
        np.searchsorted(starts, text_starts),
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in eight-byte chunks, mixing the remaining byte count into each chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(content + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, n_tail_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_indices] + offsets, lengths[word_indices] - offsets
    )
    hashes[long_indices] += RaggedArray.of_sizes(tail_hashes, n_tail_chunks).reduce(
        np.add
    )
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, indexed by start position."""
    n_windows = max(len(values) - width + 1, 0)
    combined = values[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += values[offset : offset + n_windows]
    return mix(combined)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles in order. Shorter texts get one, unless wordless."""
    sizes = words.sizes
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray.of_sizes(
        window_hashes(padded, width)[concat_ranges(starts, counts)], counts
    )


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers. Each permutes the 64-bit hash space."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _HASH_MULTIPLIER) | np.uint64(
        1
    )


def minhash(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per row. An empty set has an all-zero signature.

    The probability that two signatures match at a position is the Jaccard similarity of their sets.
    """
    non_empty = sets.sizes > 0
    starts = sets.bounds[:-1][non_empty]
    permuted = np.empty_like(sets.values)
    min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
    for row, multiplier in zip(min_hashes, hash_multipliers(n_hashes)):
        np.minimum.reduceat(
            np.multiply(sets.values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sets), n_hashes), np.uint64)
    signatures[non_empty] = min_hashes.T
    return signatures
