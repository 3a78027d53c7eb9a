"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.literals import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra se ti vu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "?!",
    "\x00 \x00\x00",
    "x" * 300_000,
    "漢字かな 🙂 İ\u00a0ß",
]

# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMNS = "row node root group count copies copy owner identity address leaks word bucket".split()


def prose(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or replacements."""
    result = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(result))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_removed] = prose(rng, num_added)
    return result


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text) rows, plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def naive_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component (slow reference implementation)."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
