"""Multi-start k-means on standardised features, using only a few passes over the data.

MLlib's k-means uses a single initialisation, which can converge to a poor local optimum, and each
restart costs dozens of passes. Here the restarts run on a grid summary of bounded size. Only the
best result is refined on the full dataset, using Lloyd's algorithm as Spark aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    width_bucket,
)

NUM_STARTS = 20
MAX_ITERATIONS = 100

# Refinement stops once an iteration reassigns at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.005

# Each feature has 24 bins within 4 standard deviations, plus an overflow bin at each end.
GRID_BINS = 24
GRID_EXTENT = 4.0

# Smaller differences are treated as floating-point error.
EPSILON = 1e-10


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col(name) - coord) * (col(name) - coord)
            for name, coord in zip(feature_cols, centre)
        )

    return array(*[squared_distance(centre) for centre in centres.tolist()])


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index in ``centres`` of each row's nearest centre."""
    distances = _squared_distances(feature_cols, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_centres(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> np.ndarray:
    """Fit ``num_clusters`` centres, or fewer only if there are not enough distinct points."""
    centres = previous_centres = _best_initial_centres(
        points, feature_cols, num_clusters
    )
    for iteration in range(MAX_ITERATIONS):
        assigned = points.withColumn("cluster", nearest_centre(feature_cols, centres))
        distance = array_min(_squared_distances(feature_cols, centres)).alias(
            "distance"
        )
        cluster_stats = assigned.groupBy("cluster").agg(
            count("*").alias("size"),
            count_if(
                col("cluster") != nearest_centre(feature_cols, previous_centres)
            ).alias("moved"),
            array(*[avg(name) for name in feature_cols]).alias("mean"),
            F.max(distance).alias("radius"),
            array(*[max_by(name, distance) for name in feature_cols]).alias("farthest"),
        )
        cluster_stats = sorted(cluster_stats.collect())
        means = [row.mean for row in cluster_stats]
        widest_cluster = max(cluster_stats, key=lambda row: row.radius)
        reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if len(cluster_stats) < num_clusters and widest_cluster.radius > EPSILON**2:
            means.append(widest_cluster.farthest)
        elif iteration and reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        centres, previous_centres = np.array(means), centres
    return centres


def _best_initial_centres(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> np.ndarray:
    bins = [
        width_bucket(name, lit(-GRID_EXTENT), lit(GRID_EXTENT), GRID_BINS)
        for name in feature_cols
    ]
    grid = points.groupBy(*bins).agg(count("*"), *[avg(name) for name in feature_cols])
    cells = np.array(sorted(grid.collect()))[:, len(feature_cols) :]
    rng = np.random.default_rng(0)
    runs = [
        _run_weighted_kmeans(cells[:, 1:], cells[:, 0], num_clusters, rng)
        for _ in range(NUM_STARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) on the grid; return cost and centres."""

    def squared_distances(centres: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([((cells - centre) ** 2).sum(axis=1) for centre in centres])

    centres, sampling_weights = [], weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres.append(rng.choice(cells, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances(centres).min(axis=0)

    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centres)).min(axis=0)
    ) < cost * (1 - 1e-5):
        cost, labels = new_cost, distances.argmin(axis=0)
        cluster_masks = [labels == cluster for cluster in np.unique(labels)]
        centres = [
            np.average(cells[mask], axis=0, weights=weights[mask])
            for mask in cluster_masks
        ]
    return cost, np.array(centres)
