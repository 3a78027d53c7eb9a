"""Near-duplicate vector detection using random-hyperplane LSH and sorted-neighbourhood passes.

Each pass sorts the vectors by a key of concatenated random-hyperplane signs, so similar vectors
tend to be close in sort order. Each vector is compared with a bounded window of following rows.
The verified pairs from all passes form the connected components.

The sort shuffles a compact sketch instead of each vector. Full vectors are fetched and compared
only when a window contains a similar sketch from another component. Passes are batched into sweeps
that reuse earlier components, so a vector is rarely fetched twice and disk usage stays stable.

A window cannot cover every neighbour of a vector in a large group, so links are then counted
exactly within each component. Vectors within half the threshold angle of the centroid are all
linked to each other and need no comparison; the rest are compared with the component in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    hypot,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lanewise.functions.relational import build_key_filter, latest_per_key, lookup
from lanewise.llm.arrays import Batches, RaggedArray, iter_group_batches
from lanewise.llm.components import EDGE_SCHEMA, connected_components, local_components
from lanewise.llm.frames import (
    checkpoint_and_release,
    coalesce_checkpoint,
    create_literal_df,
)
from lanewise.llm.minhash_dedup import match_threshold
from lanewise.llm.sorted_windows import scan_windows
from lanewise.llm.tiles import TILE_KEYS, assign_tiles, repartition_by_tile
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

KEY_BITS = 63
SKETCH_BITS = 128
PASSES_PER_SWEEP = 8
SORTED_ROWS_PER_TASK = 50_000
BLOCK_VECTORS = 1024

# Fraction of the false-negative budget allocated to the sketch filter.
SKETCH_MISS_FRACTION = 0.01

# Vectors are comparable within a *space*: the same label and the same number of dimensions.
_SORT_COLUMNS = ("pass", "space", "key", "node")
_KEYED_SCHEMA = "pass int, space long, key long, node long"


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    window: int = 128,
    miss_probability: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (smallest connected id) and ``kept`` per ``vec_id``.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors have a
    cosine similarity of at least ``min_cosine`` in double precision. There are no false positives.
    The number of passes scales with the input, keeping the false-negative rate for pairs at the
    threshold near ``miss_probability``. Link counts within a component are exact.

    Rows are never linked if the label is null, or the vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are not compared. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the row with the greatest hash. Other columns
    are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    members, vectors = _deduplicate_vectors(embeddings)
    total, max_size = (
        vectors.groupBy("space").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_passes = count_required_passes(
        max_size or 0, window, min_cosine, miss_probability
    )
    min_equal_bits = match_threshold(
        SKETCH_BITS,
        _sign_agreement_probability(min_cosine),
        miss_probability * SKETCH_MISS_FRACTION,
    )
    method = _HyperplaneLSH(min_cosine, min_equal_bits, window, seed)

    # The first pass finds most links, so it runs in its own sweep.
    roots = create_literal_df(embeddings.sparkSession, [], EDGE_SCHEMA).limit(0)
    for start, end in pairwise(
        [0, *range(1, num_passes, PASSES_PER_SWEEP), num_passes]
    ):
        roots = _run_sweep(vectors, total or 0, roots, range(start, end), method)
    component = coalesce("group", "node", "vec_id")
    n_links = coalesce(col("copies") - 1, lit(0)) + zeroifnull("partners")
    return lookup(
        members, _count_neighbours(vectors, roots, method), "node", "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def count_required_passes(
    num_vectors: int, window: int, min_cosine: float, miss_probability: float
) -> int:
    """Estimate the passes needed for a pair to collide in a prefix bucket that fits in a window."""
    prefix_bits = 1 + math.log2(max(num_vectors / window, 1))
    collision_probability = _sign_agreement_probability(min_cosine) ** prefix_bits
    return math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))


def _sign_agreement_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine share a random-hyperplane sign."""
    return 1 - math.acos(cosine) / math.pi


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id's canonical ``node`` and ``copies`` count, and one valid vector per node."""
    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    # Salt the digest of invalid rows with their id so they are never treated as duplicates.
    salt = when(is_valid, None).otherwise(col("vec_id"))
    digest = {
        f"digest_{n}": xxhash64(lit(n), "label", "embedding", salt) for n in range(2)
    }
    hashed_df = df.filter("vec_id IS NOT NULL").withColumns(digest)
    ids = cut_lineage(
        latest_per_key(hashed_df.select("vec_id", *digest), ["vec_id"], [])
    )
    nodes = ids.groupBy(*digest).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_vectors = (
        hashed_df.filter(is_valid)
        .groupBy(*digest)
        .agg(
            first(xxhash64("label", size("embedding"))).alias("space"),
            first("embedding").alias("embedding"),
        )
    )
    vectors = checkpoint_and_release(
        distinct_vectors.join(nodes, list(digest)).drop(*digest)
    )
    return lookup(ids, nodes, list(digest)), coalesce_checkpoint(
        vectors, SORTED_ROWS_PER_TASK
    )


def _run_sweep(
    vectors: DataFrame,
    total: int,
    roots: DataFrame,
    passes: range,
    method: _HyperplaneLSH,
) -> DataFrame:
    """Run ``passes`` and return the components in ``roots`` merged with the verified links."""
    hashed_df = vectors.mapInArrow(
        partial(method.hashes, passes),
        "space long, node long, sketch binary, keys array<long>",
    )
    sketches = lookup(hashed_df, roots, "node", "left").select(
        posexplode("keys").alias("pass", "key"),
        "space",
        "node",
        "sketch",
        coalesce("root", "node").alias("component"),
    )

    def scan(df: DataFrame, num_rows: int, compare: Callable, schema: str) -> DataFrame:
        num_tasks = max(math.ceil(num_rows / SORTED_ROWS_PER_TASK), 1)
        return scan_windows(
            df, _SORT_COLUMNS, method.window, num_tasks, compare, schema
        )

    candidates = scan(sketches, total * len(passes), method.suspects, _KEYED_SCHEMA)
    candidates = checkpoint_and_release(candidates.distinct())
    if not (num_rows := candidates.count()):
        return roots
    # Dropping non-candidates is safe: it only moves candidates closer in their pass's sort order.
    pruned_df = build_key_filter(candidates, "node", exact=False)(
        vectors.select("node", "embedding")
    )
    joined_df = candidates.join(pruned_df, "node")
    new_roots = connected_components(
        roots.union(scan(joined_df, num_rows, method.links, EDGE_SCHEMA))
    )
    # A table has real size statistics, whereas a checkpoint's estimate would grow with each sweep.
    return Warehouse(vectors.sparkSession).publish("roots", new_roots)


def _count_neighbours(
    vectors: DataFrame, roots: DataFrame, method: _HyperplaneLSH
) -> DataFrame:
    """Return each linked ``node`` with its component (``group``) and count of neighbouring rows."""
    groups = roots.union(roots.select("root", "root").distinct()).toDF("node", "group")
    linked_df = build_key_filter(groups, "node", exact=False)(vectors).join(
        groups, "node"
    )
    members = linked_df.withColumn("direction", _l2_normalise(col("embedding")))
    centroids = (
        members.select("group", posexplode("direction"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
        .withColumn("centre", _l2_normalise(col("centre")))
    )
    cos_half_angle = math.cos(math.acos(method.min_cosine) / 2) + 1e-9
    is_central = coalesce(
        _dot(col("direction"), col("centre")) >= cos_half_angle, lit(False)
    )
    flagged_df = checkpoint_and_release(
        lookup(members, centroids, "group").select(
            "group", "node", "copies", "embedding", is_central.alias("settled")
        )
    )

    central_totals = (
        flagged_df.filter("settled")
        .groupBy("group")
        .agg(F.sum("copies").alias("central"))
    )
    central_counts = lookup(
        flagged_df.filter("settled"), central_totals, "group"
    ).select("group", "node", (col("central") - col("copies")).alias("partners"))
    tiles = assign_tiles(flagged_df.withColumn("load", lit(1 / BLOCK_VECTORS)), "node")
    tile_counts = repartition_by_tile(tiles).mapInArrow(
        method.count, "group long, node long, partners long"
    )
    return (
        central_counts.union(tile_counts)
        .groupBy("group", "node")
        .agg(F.sum("partners").alias("partners"))
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _l2_normalise(vector: Column) -> Column:
    doubles = vector.cast("array<double>")
    return aggregate(
        doubles,
        lit(0.0),
        hypot,
        lambda norm: transform(doubles, lambda x: try_divide(x, norm)),
    )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unpack_signs(sketches: pa.BinaryArray) -> np.ndarray:
    """Unpack sketches into rows of -1 and 1, whose dot product is matching minus differing bits."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches.to_pylist()), np.uint8))
    return bits.reshape(len(sketches), SKETCH_BITS).astype(np.float32) * 2 - 1


@dataclass(frozen=True)
class _HyperplaneLSH:
    """Random-hyperplane LSH parameters and the operations that run on executors."""

    min_cosine: float
    min_equal_bits: int
    window: int
    seed: int

    def hashes(self, passes: range, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute each vector's sketch and its sort key for each of the ``passes``."""
        bit_weights = 1 << np.arange(KEY_BITS)
        for batch in batches:
            dims = RaggedArray.from_arrow(batch["embedding"]).sizes
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                unit_vectors = _to_unit_vectors(rows["embedding"])
                sketches = np.packbits(
                    self._sides(unit_vectors, SKETCH_BITS, 0), axis=1
                )
                keys = [
                    self._sides(unit_vectors, KEY_BITS, 1 + n) @ bit_weights
                    for n in passes
                ]
                row_keys = RaggedArray.of_sizes(
                    np.ravel(keys, "F"), np.full(len(rows), len(passes))
                )
                columns = {
                    "sketch": list(map(bytes, sketches)),
                    "keys": row_keys.to_arrow(),
                }
                yield pa.record_batch(
                    {"space": rows["space"], "node": rows["node"], **columns}
                )

    def _sides(
        self, unit_vectors: np.ndarray, num_planes: int, stream_id: int
    ) -> np.ndarray:
        rng = np.random.RandomState([self.seed, stream_id])
        return (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], num_planes)) > 0
        )

    def suspects(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Select sorted ``rows`` with a similar sketch from another component within a window."""
        pairs = self._close_pairs(
            rows, "sketch", _unpack_signs, 2 * self.min_equal_bits - SKETCH_BITS
        )
        is_cross_component = np.not_equal(*rows["component"].to_numpy()[pairs].T)
        return rows.select(list(_SORT_COLUMNS)).take(
            np.unique(pairs[is_cross_component])
        )

    def links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return star-graph edges connecting verified pairs within a window of sorted ``rows``."""
        pairs = self._close_pairs(rows, "embedding", _to_unit_vectors, self.min_cosine)
        return local_components(*rows["node"].to_numpy()[pairs].T)

    def _close_pairs(
        self,
        rows: pa.RecordBatch,
        column: str,
        to_matrix: Callable,
        min_dot_product: float,
    ) -> np.ndarray:
        """Return row index pairs in one window, pass and space that reach ``min_dot_product``."""
        passes = rows["pass"].to_numpy()
        spaces = rows["space"].to_numpy()
        boundaries = (
            np.flatnonzero((passes[1:] != passes[:-1]) | (spaces[1:] != spaces[:-1]))
            + 1
        )
        pairs = []
        for start, end in pairwise([0, *boundaries, len(rows)]):
            matrix = to_matrix(rows[column][start:end])
            for offset in range(0, end - start, self.window):
                block = matrix[offset : offset + 2 * self.window]
                matches = np.argwhere(block[: self.window] @ block.T >= min_dot_product)
                gaps = matches[:, 1] - matches[:, 0]
                pairs.append(
                    start + offset + matches[(gaps > 0) & (gaps <= self.window)]
                )
        return np.concatenate(pairs)

    def count(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Count each row's neighbours within its tile, weighted by their ``copies``."""
        for rows, bounds in iter_group_batches(batches, TILE_KEYS):
            side, copies = rows["side"].to_numpy(), rows["copies"].to_numpy()
            neighbour_counts = np.zeros(len(rows), np.int64)
            for start, end in pairwise(bounds):
                unit_vectors = _to_unit_vectors(rows["embedding"][start:end])
                left, right = (
                    np.flatnonzero(side[start:end] != other) for other in (1, -1)
                )
                adjacency = (
                    unit_vectors[left] @ unit_vectors[right].T >= self.min_cosine
                )
                adjacency = adjacency if side[start] else np.triu(adjacency, 1)
                neighbour_counts[start + left] += adjacency @ copies[start + right]
                neighbour_counts[start + right] += copies[start + left] @ adjacency
            yield rows.select(["group", "node"]).append_column(
                "partners", neighbour_counts
            )
