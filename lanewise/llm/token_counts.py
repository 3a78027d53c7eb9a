"""Exact token counts without materialising token ids.

A text's tokens are the subword pieces of its pre-tokens, and a corpus has far fewer distinct
pre-tokens than words. Pieces are counted once per distinct pre-token, joined to each document's
pre-token frequencies and summed. The most frequent pre-tokens would be hot keys in that join, so a
bounded table of them is joined map-side and only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    zeroifnull,
)

from lanewise.llm.arrays import Batches, RaggedArray, iter_text_chunks
from lanewise.llm.pre_tokens import Splitter, read_splitter
from lanewise.sources.scratch import cut_lineage

# Cap pre-token length so `common_pre_tokens` bounds the broadcast table in bytes as well as rows.
MAX_COMMON_BYTES = 32
CHUNK_BYTES = 2 << 20

_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_tokens long, pre_token array<string>, frequency array<int>"


def count_tokens(
    documents: DataFrame, tokenizer_file: str | Path, common_pre_tokens: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a sentencepiece ``.model``, read only on the
    driver. Counts match that library's output without BOS/EOS tokens, truncation or padding. A
    special token's string counts as one token with ``tokenizers`` and as ordinary text with
    sentencepiece. ``common_pre_tokens`` affects performance only, never the result.

    Null text is treated as empty. Each row is counted independently, even if its id is null or
    duplicated. Other columns are ignored.
    """
    splitter = read_splitter(tokenizer_file)
    texts = documents.select(col("doc_id").cast("long"), "text")
    common = _with_piece_counts(
        _get_top_pre_tokens(texts, splitter, common_pre_tokens), splitter
    ).toArrow()
    counts_df = texts.mapInArrow(
        partial(_count_pre_tokens_per_document, splitter, common), _FREQUENCIES_SCHEMA
    )
    indexed_df = cut_lineage(counts_df.withColumn("row", monotonically_increasing_id()))

    rare_df = indexed_df.select("row", inline(arrays_zip("pre_token", "frequency")))
    rare_token_counts = (
        rare_df.join(
            _with_piece_counts(rare_df.select("pre_token").distinct(), splitter),
            "pre_token",
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + zeroifnull("rare_tokens")
    return indexed_df.join(rare_token_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _get_top_pre_tokens(texts: DataFrame, splitter: Splitter, limit: int) -> DataFrame:
    batch_counts = texts.select("text").mapInArrow(
        partial(_count_repeated_pre_tokens, splitter), "pre_token string, n long"
    )
    totals = batch_counts.groupBy("pre_token").agg(F.sum("n").alias("n"))
    return totals.orderBy(desc("n"), "pre_token").limit(limit).select("pre_token")


def _with_piece_counts(pre_tokens: DataFrame, splitter: Splitter) -> DataFrame:
    def count_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = splitter.pieces(batch["pre_token"].to_pylist())
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return pre_tokens.mapInArrow(count_pieces, "pre_token string, pieces long")


def _count_repeated_pre_tokens(
    splitter: Splitter, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the short pre-tokens that occur more than once in the batch."""
    for batch in batches:
        splits = (
            splitter.split(chunk["text"])
            for chunk in iter_text_chunks([batch], CHUNK_BYTES)
        )
        counts = pa.chunked_array(
            pre_tokens.values.value_counts() for pre_tokens, _ in splits
        )
        groups = pa.Table.from_struct_array(counts).group_by(
            "values", use_threads=False
        )
        totals = groups.aggregate([("counts", "sum")]).rename_columns(
            ["pre_token", "n"]
        )
        is_short = pc.less_equal(
            pc.binary_length(totals["pre_token"]), MAX_COMMON_BYTES
        )
        yield from totals.filter(
            pc.and_(is_short, pc.greater(totals["n"], 1))
        ).to_batches()


def _count_pre_tokens_per_document(
    splitter: Splitter, common: pa.Table, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for ``common`` pre-tokens and frequencies for the rest."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        pre_tokens, added_tokens = splitter.split(chunk["text"])
        encoded = pre_tokens.values.dictionary_encode()
        codes, frequencies = RaggedArray(
            encoded.indices.to_numpy(), pre_tokens.offsets.to_numpy()
        ).counted()
        piece_counts = common["pieces"].take(
            pc.index_in(encoded.dictionary, common["pre_token"])
        )
        token_counts = RaggedArray(
            piece_counts.fill_null(0).to_numpy()[codes.values] * frequencies,
            codes.bounds,
        )

        rare_indices = np.flatnonzero(piece_counts.is_null().to_numpy()[codes.values])
        group_by_doc = partial(
            pa.ListArray.from_arrays, np.searchsorted(rare_indices, codes.bounds)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "common_tokens": token_counts.reduce(np.add) + added_tokens,
                "pre_token": group_by_doc(
                    encoded.dictionary.take(codes.values[rare_indices])
                ),
                "frequency": group_by_doc(frequencies[rare_indices].astype(np.int32)),
            }
        )
