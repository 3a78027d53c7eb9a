"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A *token* is an element or a text block, identified by its path. Its *occurrence vector* holds its
count on each of the host's pages. Tokens emitted by the same part of a template share that vector,
while content tokens rarely do, so the large, frequent equivalence classes form the template.
Classes must nest: all tokens of a class lie directly within one other class. Text that is not a
template token fills a *slot*, which belongs to the nearest enclosing template element.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lanewise.functions.relational import lookup
from lanewise.llm.arrays import Batches, iter_text_chunks
from lanewise.llm.html_outline import Block, outline
from lanewise.llm.words import mix
from lanewise.sources.scratch import cut_lineage

# The valid equivalence classes, each listing its tokens in page order. For an element, `prose` and
# `length` are the mean character counts per occurrence of unlinked slot text and of all text.
TEMPLATE_SCHEMA = "array<array<struct<token long, prose double, length double>>>"

MIN_CLASS_SIZE = 2
MIN_PAGES = 3

_ROOT = 0
_SUM_COLUMNS = ["pages", "occurrences", "vector", "position", "prose", "length"]
_TOKEN_COLUMNS = ["host", "token", "parent", "is_text", *_SUM_COLUMNS]
_CHUNK_BYTES = 4 << 20


def infer_templates(pages: DataFrame, min_support: float) -> DataFrame:
    """Infer a ``template`` per ``host`` from ``host`` and ``page`` hashes and HTML ``text``.

    A class must occur on at least a ``min_support`` fraction of the host's pages. This caps a
    template at ``1 / min_support`` times the tokens of an average page, regardless of page count.
    """
    token_stats = cut_lineage(
        pages.mapInArrow(
            _token_statistics, ", ".join(f"{name} long" for name in _TOKEN_COLUMNS)
        )
        .groupBy("host", "token", "parent", "is_text")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .where(col("pages") >= MIN_PAGES)
    )
    is_root = col("token") == _ROOT
    page_counts = token_stats.where(is_root).select(
        "host", col("pages").alias("host_pages")
    )
    member = struct(
        "position", "token", "parent", "is_text", "occurrences", "prose", "length"
    )
    classes = (
        lookup(token_stats.where(~is_root), page_counts, "host")
        .where(col("pages") >= min_support * col("host_pages"))
        .groupBy("host", "pages", "occurrences", "vector")
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    template_type = DataType.fromDDL(TEMPLATE_SCHEMA)
    arrow_type = to_arrow_type(template_type)

    def build_templates(hosts: pa.Array) -> pa.Array:
        return pa.array(
            [_select_nested_classes(host.as_py()) for host in hosts], arrow_type
        )

    per_host = classes.groupBy("host").agg(
        sort_array(collect_list("members")).alias("classes")
    )
    return per_host.select(
        "host", arrow_udf(build_templates, template_type)("classes").alias("template")
    )


def _token_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per host and token. ``vector`` sums a hash of each (page, count) pair,
    so occurrence vectors can be compared by checksum without being materialised."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        per_page = [_page_tokens(html) for html in chunk["text"].to_pylist()]
        sizes = [len(rows) for rows in per_page]
        matrix = np.array([row for rows in per_page for row in rows], np.int64)
        token, parent, is_text, occurrences, position, prose, length = (
            np.ascontiguousarray(matrix.T)
        )
        host, page = (
            np.repeat(chunk[name].to_numpy(), sizes) for name in ("host", "page")
        )
        # Use 28-bit hashes so that thirty billion pages can be summed without overflow.
        vector = (mix((page + occurrences).view(np.uint64)) >> np.uint64(36)).view(
            np.int64
        )
        metrics = [np.ones_like(token), occurrences, vector, position, prose, length]
        rows = pa.table([host, token, parent, is_text, *metrics], _TOKEN_COLUMNS)
        groups = rows.group_by(_TOKEN_COLUMNS[:4], use_threads=False)
        yield from groups.aggregate(
            [(name, "sum") for name in _SUM_COLUMNS]
        ).rename_columns(_TOKEN_COLUMNS).to_batches()


def _page_tokens(html: str | None) -> list[tuple]:
    page = outline(html)
    prose = Counter()
    length = Counter()
    for block in page.blocks:
        for token in (block.token, block.parent.token):
            prose[token] += block.prose
            length[token] += len(block.text)
    # Children follow their parents, so iterating in reverse accumulates subtree totals per token.
    nodes = {node.token: node for node in page.nodes}
    for token, node in reversed(nodes.items()):
        if not isinstance(node, Block):
            prose[node.parent.token] += prose[token]
            length[node.parent.token] += length[token]
    counts = Counter(node.token for node in page.nodes)
    return [(_ROOT, _ROOT, False, 1, 0, 0, 0)] + [
        (
            token,
            node.parent.token,
            isinstance(node, Block),
            counts[token],
            position,
            prose[token],
            length[token],
        )
        for position, (token, node) in enumerate(nodes.items())
    ]


def _select_nested_classes(classes: list[list[dict]]) -> list[list[tuple]]:
    """Keep large, properly nested classes and attribute text to its innermost template element."""
    members = {member["token"]: member for group in classes for member in group}
    valid_classes = [
        [member["token"] for member in group]
        for group in classes
        if len(group) >= MIN_CLASS_SIZE
    ]

    def find_ancestor(token: int) -> int:
        """Return the token's nearest ancestor in a valid class, or the root if there is none."""
        while (
            token := members[token]["parent"]
        ) != _ROOT and token not in token_to_class:
            pass
        return token

    while True:
        token_to_class = {
            token: class_id
            for class_id, tokens in enumerate(valid_classes)
            for token in tokens
        }
        parent_classes = [
            {token_to_class.get(find_ancestor(token)) for token in tokens}
            for tokens in valid_classes
        ]
        nested_classes = [
            tokens
            for class_id, tokens in enumerate(valid_classes)
            if len(parent_classes[class_id] - {class_id, None}) <= 1
        ]
        if len(nested_classes) == len(valid_classes):
            break
        valid_classes = nested_classes

    prose, length = (
        {token: members[token][name] for token in token_to_class}
        for name in ("prose", "length")
    )
    for token in token_to_class:
        if (ancestor := find_ancestor(token)) != _ROOT:
            prose[ancestor] -= members[token]["prose"]
            length[ancestor] -= (
                0 if members[token]["is_text"] else members[token]["length"]
            )
    return [
        [
            (
                token,
                *(
                    total[token] / members[token]["occurrences"]
                    for total in (prose, length)
                ),
            )
            for token in tokens
        ]
        for tokens in valid_classes
    ]
