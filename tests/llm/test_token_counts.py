"""Test token counts against full-text encodings from the reference tokenizer libraries."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewise.llm.pre_tokens import PreTokenizer
from lanewise.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df, prose

# Special cases in the pre-tokenization rules, plus letters defined only in recent Unicode versions.
FRAGMENTS = [
    *"'''   \n\t\u00a0\u3000\x1c\x85sStmd1²!é\u0301漢🙂\u088f\ua7ce",
    "re",
    "ve",
    "ll",
    "l",
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def byte_level() -> tuple[PreTokenizer, Tokenizer]:
    tokenizer_json = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return PreTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(database=None, deadline=None, max_examples=600)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_pre_tokens_match_reference_tokenizer(texts):
    pre_tokenizer, reference_tokenizer = byte_level()
    pre_tokenize = reference_tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]
    assert pre_tokenizer.split(pa.array(texts, pa.string()))[0].to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "common"),
    [("byte_bpe_50k.json", 0), ("byte_bpe_50k.json", 50), ("word_bpe_49k.json", 50)],
)
def test_token_counts_match_encoding_length(spark, name, common):
    rng = random.Random(9)
    pool = [*FRAGMENTS, *prose(rng, 30), "<|endoftext|>", "<|startoftext|>", "<|endof"]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *("".join(rng.choices(pool, k=300)) for _ in range(60)),
    ]
    records = [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, texts[11])]
    encode = Tokenizer.from_file(str(tokenizer_file(name))).encode
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in records
    ]
    assert_same_rows(
        rows(
            count_tokens(
                create_documents_df(spark, records), tokenizer_file(name), common
            )
        ),
        expected,
    )


def test_token_counts_match_sentencepiece_model(spark):
    rng = random.Random(10)
    tokenizer_path = tokenizer_file("piece_bpe_32k.model")
    pool = [
        *FRAGMENTS,
        *prose(rng, 30),
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\u2581",
        " " * 21,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "end ",
        *("".join(rng.choices(pool, k=300)) for _ in range(60)),
    ]
    encode = SentencePieceProcessor(model_file=str(tokenizer_path)).encode
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path, common_pre_tokens=5
    )
    assert sorted(rows(counts_df, "doc_id", "n_tokens")) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_handles_empty_input_and_null_text(spark, name):
    tokenizer_path = tokenizer_file(name)
    assert rows(count_tokens(documents(spark, []), tokenizer_path)) == []
    assert rows(count_tokens(documents(spark, [None]), tokenizer_path)) == [(0, 0, 0)]
