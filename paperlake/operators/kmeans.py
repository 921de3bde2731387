"""K-means over the columns ``id`` and ``vector``, with every vector L2-normalized.

MLlib samples its initial centroids per partition, so its clusters depend on how the input is partitioned.
This implementation samples by a hash of the id, so the same rows always give the same clusters. Only that
sample and the centroids are collected to the driver; every iteration is a pass over all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, xxhash64

from paperlake.operators.matrices import row_slices, sum_over_batches, normalize_rows
from paperlake.runtime import ship_package

_SAMPLES_PER_CENTROID = 40
_MAX_ITERATIONS = 100
_DISTANCE_TOLERANCE = 1e-7


class Clustering(NamedTuple):
    """The centroids used to assign vectors (``anchors``) and the means of the resulting clusters (``centres``)."""

    anchors: np.ndarray
    centres: np.ndarray


class LloydStepResult(NamedTuple):
    """The means and sizes of the non-empty clusters, and the number of reassigned rows."""

    means: np.ndarray
    sizes: np.ndarray
    moved: int


def sample_vectors(vectors: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``sample_size`` rows that does not depend on how the input is partitioned."""
    return vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance. Ties go to the lowest index."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    slices = row_slices(len(points), len(centroids))
    return np.concatenate(
        [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in slices
        ]
    )


def run_lloyd_step(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None = None
) -> LloydStepResult:
    """Run one step of Lloyd's algorithm. Reassignments are counted against ``prev_centroids``, if given."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        (centroids, prev_centroids)
    )
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_batch(points: np.ndarray) -> np.ndarray:
        current, previous = broadcast_centroids.value
        cluster_ids = nearest(points, current)
        reassigned = cluster_ids != (
            -1 if previous is None else nearest(points, previous)
        )
        stats = np.zeros(shape)
        np.add.at(
            stats,
            cluster_ids,
            np.column_stack([points, np.ones(len(points)), reassigned]),
        )
        return stats

    stats = sum_over_batches(vectors, aggregate_batch, shape)
    broadcast_centroids.unpersist()
    stats = stats[stats[:, -2] > 0]
    return LloydStepResult(
        stats[:, :-2] / stats[:, [-2]], stats[:, -2], int(stats[:, -1].sum())
    )


def fit_clusters(vectors: DataFrame, k: int, tolerance: float = 0.015) -> Clustering:
    """Fit ``k`` non-empty clusters to checkpointed vectors, or one per distinct vector if there are fewer.

    Converges when the fraction of rows that would be reassigned to a nearer centroid is at most ``tolerance``.
    """
    sample = normalize_rows(
        sample_vectors(vectors, k * _SAMPLES_PER_CENTROID).toArrow()["vector"]
    )
    if not len(sample):
        return Clustering(sample, sample)
    centroids = _select_initial_centroids(sample, k)
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        if prev_centroids is None:
            centroids = _add_farthest_centroids(vectors, centroids, k)
        step = run_lloyd_step(vectors, centroids, prev_centroids)
        all_non_empty = len(step.means) == len(centroids)
        if all_non_empty and step.moved <= tolerance * step.sizes.sum():
            return Clustering(prev_centroids, centroids)
        centroids, prev_centroids = step.means, centroids if all_non_empty else None
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def assign(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each ``id`` with its ``cluster_id`` and its ``distance`` from that cluster's centre."""
    ship_package(vectors.sparkSession)

    @arrow_udf("cluster_id int, distance double")
    def assign_cluster(column: pa.Array) -> pa.Array:
        points = normalize_rows(column)
        cluster_ids = nearest(points, clustering.anchors)
        distances = np.linalg.norm(points - clustering.centres[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids.astype(np.int32), distances], ["cluster_id", "distance"]
        )

    return vectors.select("id", assign_cluster("vector").alias("place")).select(
        "id", "place.*"
    )


def _select_initial_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Greedily select up to ``k`` distinct points that most reduce squared distances to the nearest centroid."""
    sq_distances = np.maximum(2 - 2 * points @ points.T, 0)
    min_sq_distances = np.full(len(points), np.inf)
    selected = []
    while len(selected) < k and min_sq_distances.max() > _DISTANCE_TOLERANCE**2:
        costs = np.minimum(sq_distances, min_sq_distances).sum(axis=1)
        selected.append(
            np.where(min_sq_distances > _DISTANCE_TOLERANCE**2, costs, np.inf).argmin()
        )
        min_sq_distances = np.minimum(min_sq_distances, sq_distances[selected[-1]])
    return points[selected]


def _add_farthest_centroids(
    vectors: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add the farthest vectors as centroids when duplicate samples or empty clusters left fewer than ``k``."""
    while len(centroids) < k:
        assignments = assign(vectors, Clustering(centroids, centroids))
        farthest = assignments.orderBy(desc("distance"), "id").first()
        if farthest.distance <= _DISTANCE_TOLERANCE:
            break
        new_centroid = normalize_rows(
            vectors.filter(col("id") == farthest.id).toArrow()["vector"]
        )
        centroids = np.vstack([centroids, new_centroid])
    return centroids
