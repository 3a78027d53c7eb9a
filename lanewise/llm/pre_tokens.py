"""Split text into a tokenizer's pre-tokens: spans whose boundaries no token crosses."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"
_MARKED_WORD = re.compile(f"{_SPACE_MARK}+[^{_SPACE_MARK}]*")


class PreTokenizer:
    """Split text into pre-tokens and count their subword tokens using a ``tokenizers`` file.

    The tokenizer is loaded lazily from its JSON, so an unused instance is cheap to send to a task.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"]
        if not pre_tokenizer or any(
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        ):
            raise ValueError(
                "the tokenizer needs a pre-tokenizer, and added tokens without options"
            )
        self._definition = tokenizer_json
        self._added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's pre-tokens and the number of added tokens between them."""
        added_token_pattern = (
            "|".join(rf"\Q{content}\E" for content in self._added) or r"[^\s\S]"
        )
        segments = pc.split_pattern_regex(texts.fill_null(""), added_token_pattern)
        pre_tokenize = (
            self._cut_byte_level
            if self._is_plain_byte_level
            else self._cut_with_library
        )
        pre_tokens = pre_tokenize(segments.flatten().to_pylist())
        segment_offsets = segments.offsets.to_numpy()
        offsets = pre_tokens.offsets.take(segment_offsets)
        return (
            pa.ListArray.from_arrays(offsets, pre_tokens.values),
            np.diff(segment_offsets) - 1,
        )

    def pieces(self, pre_tokens: Iterable[str]) -> list[int]:
        if self._is_plain_byte_level:
            return [
                len(self._library.encode(pre_token, add_special_tokens=False))
                for pre_token in pre_tokens
            ]
        model = self._library.model
        return [len(model.tokenize(pre_token)) for pre_token in pre_tokens]

    def _cut_with_library(self, texts: list[str]) -> pa.ListArray:
        normalizer = self._library.normalizer
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        normalized = (
            texts if normalizer is None else map(normalizer.normalize_str, texts)
        )
        return pa.array(
            [[pre_token for pre_token, _ in pre_tokenize(text)] for text in normalized],
            pa.list_(pa.string()),
        )

    def _cut_byte_level(self, texts: list[str]) -> pa.ListArray:
        """Apply vectorised byte-level splitting, which is much faster than calling the library."""
        concatenated = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        categories = self._kinds(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = True

        # Each run of one character category is a pre-token, but the last whitespace character
        # before another category is split off. If it is a plain space, it joins the next pre-token.
        is_start = is_boundary.copy()
        is_start[1:-1] |= categories[1:] != categories[:-1]
        is_last_whitespace = (
            (categories[:-1] == _BLANK)
            & (categories[1:] != _BLANK)
            & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        data = concatenated.encode() + b" "
        split_indices = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = pa.py_buffer(byte_offsets[split_indices].astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(split_indices) - 1, offsets, pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(split_indices, bounds).astype(np.int32), pre_tokens
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer, so that its Unicode version applies."""
        cache = self._known_kinds
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[cache[code_points] == _UNSEEN]
        ).tolist():
            samples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            matches = (
                category
                for category, sample in samples
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            cache[code_point] = next(matches, _BLANK)
        return cache[code_points]


class SentencePieceWords:
    """Split text into pre-tokens and count their subword tokens using a SentencePiece model.

    A pre-token is a word with its leading spaces. Counts are exact if the model prepends a space
    to each text and no token spans two words.
    """

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        pieces = map(processor.id_to_piece, range(len(processor)))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        if spans_words or processor.normalize("a") != f"{_SPACE_MARK}a":
            raise ValueError(
                "the model must begin every word with a space, and join no two words"
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's pre-tokens and zero added tokens, as control tokens are plain text."""
        normalized = map(self._library.normalize, texts.fill_null("").to_pylist())
        words = pa.array(
            [_MARKED_WORD.findall(text) for text in normalized], pa.list_(pa.string())
        )
        return words, np.zeros(len(texts), np.int64)

    def pieces(self, pre_tokens: Iterable[str]) -> list[int]:
        # Prepend a dummy word so the encoder neither adds nor strips a pre-token's leading space.
        encode = self._library.encode
        prefix_length = len(encode("a"))
        return [
            len(encode(f"a{pre_token}")) - prefix_length for pre_token in pre_tokens
        ]


Splitter = PreTokenizer | SentencePieceWords


def read_splitter(tokenizer_file: str | Path) -> Splitter:
    """Load a splitter from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file."""
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        return SentencePieceWords(path.read_bytes())
    return PreTokenizer(path.read_text(encoding="utf-8"))
