"""Detect near-duplicate documents with an inverted-index join on MinHash signatures.

1. Index every document under each coordinate-value pair of its signature.
2. Generate candidates by prefix filtering. Similar documents share at least a *match threshold*
   of posting lists, so they must collide in the *prefix*: the lists left after dropping the
   ``threshold - 1`` longest. Merging only those skips frequent phrases and shared passages.
3. Count each candidate pair's collisions across all lists, including the skipped ones, using one
   byte per coordinate.
4. Verify pairs that reach the threshold against their full shingle sets.

Identical shingle sets are deduplicated before steps 2 to 4. A long posting list is first compared
within blocks, which merges a large cluster of near-duplicates in linear time. Documents outside
that cluster are then compared with the whole list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanewise.functions.relational import (
    broadcast_if_small,
    build_key_filter,
    latest_per_key,
    lookup,
)
from lanewise.llm.arrays import (
    Batches,
    RaggedArray,
    concat_ranges,
    slice_by_size,
    iter_text_chunks,
    iter_group_batches,
)
from lanewise.llm.components import EDGE_SCHEMA, connected_components
from lanewise.llm.frames import checkpoint_and_release, coalesce_checkpoint
from lanewise.llm.tiles import TILE_KEYS, assign_tiles, repartition_by_tile
from lanewise.llm.words import (
    minhash,
    mix,
    hash_multipliers,
    shingles,
    tokenize_whitespace,
)
from lanewise.sources.scratch import cut_lineage

# Capacity of one posting list block, and the number of pairs a task compares per batch.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000
PAIRS_PER_BATCH = 1 << 15
POSTINGS_PER_TASK = 2_000_000

# Number of preceding posting lists to track. A pair that shares one is compared there instead.
MAX_TRACKED_LISTS = 8

# A shingle set is identified by its size and a 128-bit digest.
_SET_KEY_COLUMNS = ["n_shingles", "digest_low", "digest_high"]
_SET_SCHEMA = "doc_id long, n_shingles long, digest_low long, digest_high long"


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` per ``doc_id``.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. There are no false positives, and a pair exactly at the threshold is missed
    with probability at most ``miss_probability``. Text is split on ASCII whitespace, and A-Z is
    lower-cased.

    Text with fewer than ``shingle_words`` words forms one shingle. Null or blank text has no
    shingles and matches nothing. Rows with a null id are dropped, and duplicate ids resolve to the
    row with the most shingles. Other columns are ignored.
    """
    threshold = match_threshold(coordinates, similarity, miss_probability)
    if not 0 < similarity <= 1 or not threshold:
        raise ValueError(
            f"{coordinates} coordinates cannot find a similarity of {similarity}"
        )
    method = _MinHashMatcher(
        shingle_words, Fraction(similarity).limit_denominator(), coordinates, threshold
    )
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = texts.mapInArrow(
        method.sign, f"{_SET_SCHEMA}, lists array<long>, outline binary"
    )
    sketches = cut_lineage(signatures.withColumn("row", monotonically_increasing_id()))

    members = _with_representatives(sketches)
    representatives = members.filter("doc_id = node").select("row")
    prefixes = checkpoint_and_release(
        _build_prefixes(sketches, threshold).join(representatives, "row", "semi")
    )
    roots = _find_components(
        coalesce_checkpoint(prefixes, POSTINGS_PER_TASK // coordinates), texts, method
    )
    component_id = coalesce("root", "node")
    return lookup(members, roots, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping the rows with the smallest ``doc_id`` in each component.

    ``options`` are passed to :func:`near_duplicate_components`. All columns are preserved, and
    rows with a null id are kept.
    """
    duplicates = (
        near_duplicate_components(documents, **options)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(cut_lineage(duplicates))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def match_threshold(
    coordinates: int, similarity: float, miss_probability: float
) -> int:
    """Return the highest collision threshold that meets ``miss_probability`` at this similarity."""
    binomial_pmf = (
        math.comb(coordinates, hits)
        * similarity**hits
        * (1 - similarity) ** (coordinates - hits)
        for hits in range(coordinates)
    )
    return sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf))


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate by id and add ``node``, the representative id for identical shingle sets."""
    members = latest_per_key(
        sketches.select("doc_id", *_SET_KEY_COLUMNS, "row"),
        ["doc_id"],
        _SET_KEY_COLUMNS,
    )
    min_ids = (
        members.filter("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(F.min("doc_id").alias("first"))
    )
    node = coalesce("first", "doc_id").alias("node")
    return cut_lineage(
        lookup(members, min_ids, _SET_KEY_COLUMNS, "left").select(
            "doc_id", "n_shingles", "row", node
        )
    )


def _build_prefixes(sketches: DataFrame, threshold: int) -> DataFrame:
    """Build each document's ``prefix`` of posting lists, shortest first, excluding singletons."""
    postings = sketches.filter("n_shingles > 0").select(
        "row", explode("lists").alias("key")
    )
    shared_keys = (
        postings.groupBy("key")
        .count()
        .filter("count > 1")
        .withColumn("group", col("key"))
    )
    lists_by_length = sort_array(collect_list(struct("count", "group")))["group"]
    return (
        lookup(postings, shared_keys, "key")
        .repartition("row")
        .groupBy("row")
        .agg(lists_by_length.alias("shared"))
        .filter(size("shared") >= threshold)
        .select(
            "row", F.slice("shared", 1, size("shared") - threshold + 1).alias("prefix")
        )
        .join(sketches.select("row", "doc_id", "n_shingles", "outline"), "row")
    )


def _find_components(
    prefixes: DataFrame, texts: DataFrame, method: _MinHashMatcher
) -> DataFrame:
    """Return the ``root`` of every ``node`` connected to a smaller id by verified edges."""
    load = greatest(lit(1 / BLOCK_DOCUMENTS), col("n_shingles") / BLOCK_SHINGLES)
    postings = prefixes.select(
        explode("prefix").alias("group"), "doc_id", load.alias("load")
    )
    list_stats = postings.groupBy("group").agg(
        count("*").alias("length"),
        F.min("doc_id").alias("leader"),
        ceil(F.sum("load")).alias("blocks"),
    )
    postings = lookup(postings, list_stats.filter("length > 1"), "group")
    roots = connected_components(
        _find_verified_edges(
            _build_single_block_tiles(postings), prefixes, texts, method
        )
    )

    remaining_tiles = cut_lineage(
        _build_block_pair_tiles(postings.filter("blocks > 1"), roots)
    )
    if remaining_tiles.isEmpty():
        return roots
    return connected_components(
        roots.union(_find_verified_edges(remaining_tiles, prefixes, texts, method))
    )


def _build_single_block_tiles(postings: DataFrame) -> DataFrame:
    """Build one tile per posting list block, replicating the list's leader to connect them."""
    hashed_block = array(pmod(xxhash64("doc_id", "group"), col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block = explode(
        when(col("doc_id") == col("leader"), all_blocks).otherwise(hashed_block)
    )
    return postings.select("group", "doc_id", block.alias("first_block")).withColumns(
        {"second_block": col("first_block"), "side": lit(0), "component": col("doc_id")}
    )


def _build_block_pair_tiles(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for all pairs in each posting list, except those within its largest component."""
    members = lookup(postings, roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "group", "doc_id", "load", coalesce("root", "doc_id").alias("component")
    )
    component_sizes = members.groupBy("group", "component").count()
    largest = latest_per_key(component_sizes, ["group"], ["count"]).toDF(
        "group", "largest", "count"
    )
    in_largest_component = col("component") == col("largest")
    tiles = assign_tiles(
        lookup(members, largest, "group").withColumn("settled", in_largest_component),
        "doc_id",
    )
    return tiles.select(*TILE_KEYS, "side", "doc_id", "component")


def _find_verified_edges(
    tiles: DataFrame, prefixes: DataFrame, texts: DataFrame, method: _MinHashMatcher
) -> DataFrame:
    """Return verified edges that form a spanning forest of each tile's similar pairs."""
    position = array_position("prefix", col("group")).cast("int")
    start = greatest(position - MAX_TRACKED_LISTS, lit(1))
    earlier_lists = F.slice("prefix", start, position - start).alias("earlier")
    tile_rows = lookup(tiles, prefixes, "doc_id").select(
        *TILE_KEYS, "side", "doc_id", "component", "outline", earlier_lists
    )
    collisions = repartition_by_tile(tile_rows, "side", "doc_id").mapInArrow(
        method.count_collisions,
        "group long, first_block long, second_block long, doc_id long, partners array<long>",
    )
    candidates = coalesce_checkpoint(
        checkpoint_and_release(collisions), POSTINGS_PER_TASK
    )

    candidate_texts = build_key_filter(candidates, "doc_id")(texts)
    shingle_sets = candidate_texts.mapInArrow(
        method.full_sets, f"{_SET_SCHEMA}, shingles array<long>"
    )
    partitioned = repartition_by_tile(
        lookup(candidates, shingle_sets, "doc_id"),
        "doc_id",
        *map(desc, _SET_KEY_COLUMNS),
    )
    return partitioned.mapInArrow(method.confirm, EDGE_SCHEMA)


@dataclass(frozen=True)
class _MinHashMatcher:
    """MinHash parameters and the matching steps that run on executors."""

    shingle_words: int
    similarity: Fraction
    coordinates: int
    threshold: int

    def _sets(self, batches: Batches) -> Iterator[tuple[dict, RaggedArray]]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = shingles(
                tokenize_whitespace(chunk["text"]), self.shingle_words
            ).distinct()
            digests = (
                shingle_sets.reduce(np.add),
                RaggedArray(mix(shingle_sets.values), shingle_sets.bounds).reduce(
                    np.add
                ),
            )
            key_columns = zip(
                _SET_KEY_COLUMNS,
                (shingle_sets.sizes, *(digest.view(np.int64) for digest in digests)),
            )
            yield {"doc_id": chunk["doc_id"], **dict(key_columns)}, shingle_sets

    def full_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns, shingle_sets in self._sets(batches):
            int64_sets = RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.bounds
            )
            yield pa.record_batch({**columns, "shingles": int64_sets.to_arrow()})

    def sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Hash each MinHash coordinate-value pair to a 48-bit key and a one-byte fingerprint.

        Accidental key or fingerprint collisions only add candidates.
        """
        for columns, shingle_sets in self._sets(batches):
            pairs = minhash(shingle_sets, self.coordinates) + hash_multipliers(
                self.coordinates
            )
            keys = (mix(pairs) >> np.uint64(16)).view(np.int64)
            list_keys = RaggedArray.of_sizes(
                keys.ravel(), np.full(len(shingle_sets), self.coordinates)
            )
            fingerprints = [row.tobytes() for row in keys.astype(np.uint8)]
            yield pa.record_batch(
                {**columns, "lists": list_keys.to_arrow(), "outline": fingerprints}
            )

    def count_collisions(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the rows of pairs that reach the threshold, with their later matches per tile."""
        for rows, bounds in iter_group_batches(batches, TILE_KEYS):
            fingerprints = np.frombuffer(
                b"".join(rows["outline"].to_pylist()), np.uint8
            )
            fingerprints = fingerprints.reshape(len(rows), self.coordinates)
            left, right = np.hstack(
                [
                    pairs[
                        :, np.equal(*fingerprints[pairs]).sum(axis=1) >= self.threshold
                    ]
                    for pairs in _iter_candidate_pairs(rows, bounds)
                ]
            )
            matched_indices = np.union1d(left, right)
            counts = np.bincount(left, minlength=len(rows))[matched_indices]
            candidate_ids = RaggedArray.of_sizes(
                rows["doc_id"].to_numpy()[right], counts
            ).to_arrow()
            yield rows.select([*TILE_KEYS, "doc_id"]).take(
                matched_indices
            ).append_column("partners", candidate_ids)

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows, bounds in iter_group_batches(batches, TILE_KEYS):
            tiles = (rows[start:end] for start, end in pairwise(bounds))
            edges = [edge for tile in tiles for edge in self._spanning_links(tile)]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
            )

    def _spanning_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Verify a tile's candidates by exact Jaccard similarity, skipping connected pairs."""
        ids = tile["doc_id"].to_numpy()
        candidate_ids = RaggedArray.from_arrow(tile["partners"])
        hashes = RaggedArray.from_arrow(tile["shingles"])
        vocabulary, codes = np.unique(hashes.values, return_inverse=True)
        shingle_sets = RaggedArray(codes, hashes.bounds)
        last_seen_in = np.full(len(vocabulary), -1)
        component = np.arange(len(ids))
        for probe in np.unique(np.searchsorted(ids, ids[candidate_ids.sizes > 0])):
            candidates = np.searchsorted(ids, candidate_ids[probe])
            candidates = candidates[component[candidates] != component[probe]]
            last_seen_in[shingle_sets[probe]] = probe
            candidate_sets = shingle_sets.take(candidates)
            intersection = RaggedArray(
                (last_seen_in[candidate_sets.values] == probe).astype(int),
                candidate_sets.bounds,
            ).reduce(np.add)
            union = len(shingle_sets[probe]) + candidate_sets.sizes - intersection
            matches = candidates[
                intersection * self.similarity.denominator
                >= union * self.similarity.numerator
            ]
            merged_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, merged_components)] = component[probe]
            yield from (
                (match_id, ids[probe]) for match_id in ids[matches[first_indices]]
            )


def _iter_candidate_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tile's row pairs that are not yet connected and share no earlier posting list."""
    side = rows["side"].to_numpy()
    component = rows["component"].to_numpy()
    row_indices = np.arange(len(rows))
    tiles = RaggedArray((side > 0).astype(int), bounds)
    tile_ends = bounds[1:][tiles.owners]
    pair_counts = np.select(
        [side == 0, side < 0],
        [tile_ends - row_indices - 1, tiles.reduce(np.add)[tiles.owners]],
    )

    earlier_lists = RaggedArray.from_arrow(rows["earlier"])
    # Pad with a negative sentinel unique to each row, so padding never matches across rows.
    padded_lists = np.repeat(~row_indices[:, None], MAX_TRACKED_LISTS, axis=1)
    padded_lists[
        earlier_lists.owners, concat_ranges(-earlier_lists.sizes, earlier_lists.sizes)
    ] = earlier_lists.values

    for batch in slice_by_size(pair_counts, PAIRS_PER_BATCH):
        right_indices = concat_ranges(
            tile_ends[batch] - pair_counts[batch], pair_counts[batch]
        )
        pairs = np.stack(
            [np.repeat(row_indices[batch], pair_counts[batch]), right_indices]
        )
        pairs = pairs[:, np.not_equal(*component[pairs])]
        for list_keys in padded_lists.T[::-1]:
            pairs = pairs[
                :, (list_keys[pairs[0], None] != padded_lists[pairs[1]]).all(axis=1)
            ]
        yield pairs
