"""Deterministic spherical k-means, independent of row order and partitioning.

Multiple restarts share each pass over the data until they converge, and the best one is kept.
Centroids are initialised as in k-means++, but sampled by content hash instead of by row order.
Sums use fixed-point arithmetic, which makes them order-independent.

Each row is a sparse vector with a content hash ``key``, zero-based integer ``indices`` and
L2-normalised ``values``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    xxhash64,
)

_NUM_RESTARTS = 24
_MAX_ITERATIONS = 40
_FIXED_POINT_SCALE = 1 << 20
_MATRIX_CELLS = 1 << 22


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], num_features: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batch slices, each with its vectors as a dense fixed-point matrix."""
    max_rows = max(_MATRIX_CELLS // num_features, 1)
    for batch in batches:
        for chunk in (
            batch.slice(offset, max_rows) for offset in range(0, len(batch), max_rows)
        ):
            matrix = np.zeros((len(chunk), num_features))
            indices = (
                chunk["indices"].value_parent_indices(),
                chunk["indices"].flatten(),
            )
            matrix[indices] = np.rint(
                chunk["values"].flatten().to_numpy() * _FIXED_POINT_SCALE
            )
            yield chunk, matrix


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    """L2-normalise centroids in fixed point, so products are exact. Zero vectors stay zero."""
    norms = np.linalg.norm(sums, axis=-1, keepdims=True)
    return np.rint(sums / np.maximum(norms, 1e-300) * _FIXED_POINT_SCALE)


def _cosine_similarities(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    dot_products = matrix @ centroids.reshape(-1, centroids.shape[-1]).T
    return (
        dot_products.reshape(len(matrix), *centroids.shape[:-1]) / _FIXED_POINT_SCALE**2
    )


def _sample_next_centroids(
    vectors: DataFrame, centroids: np.ndarray, cluster_id: int
) -> np.ndarray:
    """Sample one vector per restart, weighted by squared distance to its nearest centroid."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches, centroids.shape[-1]):
            distances = np.maximum(
                1 - _cosine_similarities(matrix, centroids).max(axis=2), 1e-9
            )
            yield chunk.append_column("distances", pa.array(list(distances)))

    distances_df = vectors.mapInArrow(
        compute_distances, f"{vectors.schema.toDDL()}, distances array<double>"
    )
    uniform_sample = (
        pmod(xxhash64("key", "start", lit(cluster_id)), lit(1 << 40)) + 0.5
    ) / (1 << 40)
    sampled_keys = (
        distances_df.select(
            *vectors.columns, posexplode("distances").alias("start", "distance")
        )
        .groupBy("start")
        .agg(max_by("key", log(uniform_sample) / F.pow("distance", 2)).alias("key"))
    )
    seeds = np.zeros((_NUM_RESTARTS, centroids.shape[-1]))
    for row in (
        vectors.join(broadcast(sampled_keys), "key").dropDuplicates(["start"]).collect()
    ):
        seeds[row.start, row.indices] = row["values"]
    return _normalize_centroids(seeds)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the vectors assigned to each centroid, for each restart."""
    _, num_clusters, num_features = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.size, np.int64)
        for _, matrix in _iter_matrices(batches, num_features):
            is_nearest = _cosine_similarities(matrix, centroids).argmax(axis=2)[
                ..., None
            ] == np.arange(num_clusters)
            sums += (
                (is_nearest.reshape(len(matrix), -1).T @ matrix)
                .ravel()
                .astype(np.int64)
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "part": sums[flat_indices]})

    partial_sums = vectors.mapInArrow(compute_partial_sums, "cell bigint, part bigint")
    flat_indices, totals = partial_sums.groupBy("cell").sum("part").toArrow().columns
    return np.bincount(flat_indices, totals, centroids.size).reshape(centroids.shape)


def fit_centroids(
    vectors: DataFrame, num_clusters: int, num_features: int
) -> np.ndarray:
    """Return the best restart's centroids. ``vectors`` must be materialized and each non-empty."""
    vectors = vectors.select("key", "indices", "values")
    centroids = np.zeros((_NUM_RESTARTS, num_clusters, num_features))
    for cluster_id in range(num_clusters):
        centroids[:, cluster_id] = _sample_next_centroids(
            vectors, centroids, cluster_id
        )
    for iteration in range(1, _MAX_ITERATIONS + 1):
        sums = _cluster_sums(vectors, centroids)
        # A cluster's total cosine similarity to its centroid equals the norm of its vector sum.
        ranked_restarts = np.argsort(
            -np.linalg.norm(sums, axis=2).sum(axis=1), kind="stable"
        )
        updated = _normalize_centroids(sums)
        if np.array_equal(updated, centroids):
            return updated[ranked_restarts[0]]
        # Prune the lower-scoring half of the restarts every third iteration.
        centroids = updated[
            ranked_restarts[: None if iteration % 3 else (len(updated) + 1) // 2]
        ]
    return centroids[0]


def with_cluster(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of each vector's nearest centroid as ``cluster``; 0 for an empty vector."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrices(batches, centroids.shape[-1]):
            nearest = _cosine_similarities(matrix, centroids).argmax(axis=1)
            yield chunk.append_column("cluster", pa.array(nearest, pa.int32()))

    return vectors.mapInArrow(assign_clusters, f"{vectors.schema.toDDL()}, cluster int")
