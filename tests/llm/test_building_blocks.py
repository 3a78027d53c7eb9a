"""Test tokenization, MinHash, connected components and tiling against plain Python references."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.functions.literals import create_small_df
from lanewise.llm import components
from lanewise.llm.arrays import iter_text_chunks, iter_group_batches
from lanewise.llm.tiles import TILE_KEYS, assign_tiles
from lanewise.llm.words import (
    minhash,
    tokenize_alphanumeric,
    shingles,
    tokenize_whitespace,
)
from tests.comparing import rows
from tests.llm.corpora import naive_connected_components


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\x00\x0b\x1c\u00a0 \n", max_size=40)),
    st.integers(1, 4),
)
def test_shingle_hashes_match_iff_tokens_match(texts, shingle_size):
    expected = []
    for text in texts:
        tokens = re.findall("[^ \t-\r]+", (text or "").replace("A", "a"))
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        expected.append(
            [tuple(tokens[start : start + shingle_size]) for start in starts]
        )
    actual = shingles(tokenize_whitespace(pa.array(texts, pa.string())), shingle_size)
    assert actual.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(actual.values.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(actual.values.tolist())) == len(set(sum(expected, [])))


def test_tokenize_alphanumeric_ignores_case_and_punctuation_in_any_script():
    tokens = tokenize_alphanumeric(pa.array(["“ÉCOLE”—n°1, 漢字!", "école n 1 漢 字"]))
    assert len(tokens[0]) == 5 and tokens[0].tolist() == tokens[1].tolist()


def test_minhash_collision_mean_and_variance_match_jaccard_similarity():
    texts = [
        " ".join(f"{pair}.{n}" for n in range(offset, offset + 90))
        for pair in range(500)
        for offset in (0, 10)
    ]
    signatures = minhash(shingles(tokenize_whitespace(pa.array(texts)), 1), 128)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (
        abs(collisions.mean() - 128 * 0.8) < 1
        and abs(collisions.var() / (128 * 0.16) - 1) < 0.25
    )


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = np.repeat([3, 5, 6, 9], [1, 7, 2, 4])
    table = pa.table({"key": keys, "text": ["abc" * n for n in range(14)]})
    group_sizes = [
        np.diff(bounds).tolist()
        for _, bounds in iter_group_batches(table.to_batches(3), ["key"])
    ]
    assert sum(group_sizes, []) == [1, 7, 2, 4]
    assert pa.Table.from_batches(iter_text_chunks(table.to_batches(), 20)) == table


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 330)
    edges = [
        *zip(ids[:149], ids[1:150]),
        *((ids[150], neighbor) for neighbor in ids[150:250]),
    ]
    edges += [tuple(rng.sample(ids[250:], 2)) for _ in range(40)]
    rng.shuffle(edges)
    actual = components.connected_components(
        create_small_df(spark, edges, "a long, b long").repartition(3)
    )
    expected = naive_connected_components(ids, edges)
    assert sorted(rows(actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiles_cover_each_pair_once_unless_both_are_settled(spark):
    members = [(n % 2, n, n > 20, 0.25) for n in range(60)] + [
        (2, 60, True, 1.0),
        (2, 61, True, 1.0),
    ]
    df = create_small_df(
        spark, members, "group long, id long, settled boolean, load double"
    )
    tiles = defaultdict(list)
    for *tile_key, member_id, side in rows(
        assign_tiles(df, "id"), *TILE_KEYS, "id", "side"
    ):
        tiles[tuple(tile_key)].append((member_id, side))
    pair_counts = Counter(
        (left_id, right_id)
        for tile in tiles.values()
        for (left_id, left_side), (right_id, right_side) in combinations(
            sorted(tile), 2
        )
        if left_side + right_side == 0
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(60), 2) if a % 2 == b % 2 and a <= 20
    )
