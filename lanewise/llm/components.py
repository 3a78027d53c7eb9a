"""Distributed connected components for graphs of any size and topology.

Each task contracts its partition's edges into stars. Between contractions, the large-star and
small-star steps of Kiveris et al. (2014) merge stars across partitions, so even a long chain
converges in few iterations. A node's neighbours never need to be collected in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from lanewise.functions.relational import lookup
from lanewise.llm.arrays import Batches
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

EDGE_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``links`` is an edge list with two id columns. Root nodes have no row of their own.
    """
    stars = _contract_edges(links.toDF("node", "root"))
    while not _has_converged(stars):
        # Materialise as a table to get accurate size statistics. With a checkpoint, Spark's size
        # estimate would be squared at each join.
        staged = Warehouse(links.sparkSession).publish("stars", stars)
        stars = _contract_edges(_small_star(_large_star(staged)))
    return stars


def local_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Compute :func:`connected_components` in memory for the edges within one task."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parent != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_leaf], "root": ids[parent[is_leaf]]})


def _contract_edges(links: DataFrame) -> DataFrame:
    checkpointed = cut_lineage(links)
    n_partitions = max(math.ceil(checkpointed.count() / LINKS_PER_TASK), 1)
    return cut_lineage(
        checkpointed.coalesce(n_partitions).mapInArrow(_contract_partition, EDGE_SCHEMA)
    )


def _contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield local_components(*map(np.asarray, pa.concat_batches(buffer).columns))
            buffer = []
    if buffer:
        yield local_components(*map(np.asarray, pa.concat_batches(buffer).columns))


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root is a leaf of another star."""
    roles_by_id = stars.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    star_count = count_if(col("role") == "node") + F.max(
        (col("role") == "root").cast("int")
    )
    return roles_by_id.agg(star_count.alias("uses")).filter("uses > 1").count() == 0


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    min_roots = _get_min_roots(links).withColumnRenamed("node", "root")
    joined = lookup(links, min_roots, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    joined = lookup(links, _get_min_roots(links), "node")
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()
