"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

The n vectors are clustered into about sqrt(n) cells (an IVF index), and each query probes only its
nearest cells. The number of probes is calibrated against the exact neighbours of O(sqrt(n)) sampled
vectors, which costs no more than the clustering. Comparisons are matrix products over tiles of
bounded size, so a skewed cell is split across many tasks. The returned similarities are exact.

A vector is a row with a string ``key``, zero-based integer ``indices`` and unit-norm ``values``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from talentlens.operators.ranking import top_per_group
from talentlens.operators.sizing import broadcast_if_small, create_local_dataframe
from talentlens.scratch import materialize, materialize_with_metrics

_TILE_ROWS = 1024
_KMEANS_ITERATIONS = 2
_CALIBRATION_ROWS_PER_CELL = 16


def _to_dense_matrix(vectors: pa.Table, num_features: int) -> np.ndarray:
    indices, values = (vectors[name].combine_chunks() for name in ("indices", "values"))
    matrix = np.zeros((len(vectors), num_features))
    matrix[pc.list_parent_indices(indices), indices.flatten()] = values.flatten()
    return matrix


def _sample_vectors(
    vectors: DataFrame, sample_size: int, num_vectors: int
) -> DataFrame:
    """Sample about ``sample_size`` vectors deterministically, regardless of partitioning."""
    return vectors.filter(
        pmod(xxhash64("key", lit(sample_size)), lit(num_vectors)) < sample_size
    )


def _assign_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Replicate each vector for its nearest cells, adding the ``cell`` and its ``probe`` index."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids.T)
    num_features = centroids.shape[1]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in pa.table(batch).to_batches(_TILE_ROWS):
                similarity = (
                    _to_dense_matrix(pa.table(tile), num_features)
                    @ broadcast_centroids.value
                )
                nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :num_probes]
                yield tile.append_column(
                    "cells", pa.array(list(nearest), pa.list_(pa.int64()))
                )

    assigned = vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cells array<bigint>"
    )
    return assigned.select(*vectors.columns, posexplode("cells").alias("probe", "cell"))


def _train_centroids(
    vectors: DataFrame, num_cells: int, num_features: int
) -> np.ndarray:
    """Train centroids with spherical k-means, seeded from a sample of the vectors."""
    centroids = _to_dense_matrix(
        vectors.orderBy(xxhash64("key")).limit(num_cells).toArrow(), num_features
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = (
            _assign_nearest_cells(vectors, centroids, 1)
            .select("cell", inline(arrays_zip("indices", "values")))
            .groupBy("cell", "indices")
            .agg(F.sum("values").alias("total"))
            .toArrow()
        )
        centroids = np.zeros_like(centroids)
        centroids[sums["cell"], sums["indices"]] = sums["total"]
        centroids = centroids[centroids.any(axis=1)]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _search_cells(
    queries: DataFrame, candidates: DataFrame, num_features: int, limit: int
) -> DataFrame:
    """Return each query's top ``limit`` candidates from the cells it probes."""

    def find_top_k_in_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        similarity = (
            _to_dense_matrix(query_tile, num_features)
            @ _to_dense_matrix(candidate_tile, num_features).T
        )
        k = min(limit + 1, len(candidate_tile))
        candidate_indices = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
        query_indices = np.repeat(np.arange(len(query_tile)), k)
        return pa.table(
            {
                "key": query_tile["key"].take(query_indices),
                "probe": query_tile["probe"].take(query_indices),
                "neighbour": candidate_tile["key"].take(candidate_indices),
                "similarity": np.minimum(
                    similarity[query_indices, candidate_indices], 1.0
                ),
            }
        )

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / _TILE_ROWS).alias(axis))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        """Hash each row to one tile on ``hash_axis`` and replicate it along ``replicate_axis``."""
        all_tiles = explode(sequence(lit(0), col(replicate_axis) - 1))
        assigned = df.join(grid, "cell").withColumn(
            hash_axis, pmod(xxhash64("key"), col(hash_axis))
        )
        return assigned.withColumn(replicate_axis, all_tiles)

    grid = broadcast_if_small(
        materialize(
            count_tiles(queries, "row").join(count_tiles(candidates, "column"), "cell")
        )
    )
    tile_keys = ["cell", "row", "column"]
    scored_pairs = (
        assign_tiles(queries, "row", "column")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(candidates, "column", "row").groupBy(*tile_keys))
        .applyInArrow(
            find_top_k_in_tile,
            "key string, probe int, neighbour string, similarity double",
        )
        .filter((col("key") != col("neighbour")) & (col("similarity") > 0))
    )
    return top_per_group(
        scored_pairs, ["key"], [desc("similarity"), "probe", "neighbour"], limit
    )


def nearest_neighbours(
    vectors: DataFrame, limit: int, recall: float = 0.97
) -> DataFrame:
    """Return up to ``limit`` rows per ``key`` with ``neighbour``, ``rank`` and ``similarity`` > 0.

    ``recall`` is the approximate fraction of true neighbours found. The same algorithm is used at
    any input size.
    """
    vectors, metrics = materialize_with_metrics(
        vectors.select("key", "indices", "values"),
        count=count("*"),
        width=F.max(array_max("indices")) + 1,
    )
    num_vectors = metrics["count"]
    num_features = metrics["width"]
    if not num_features:
        schema = "key string, neighbour string, rank int, similarity double"
        return create_local_dataframe(vectors.sparkSession, [], schema)
    # Duplicate vectors tie as neighbours, so limit + 1 copies suffice (one may be the query).
    candidates = top_per_group(vectors, ["indices", "values"], ["key"], limit + 1).drop(
        "rank"
    )
    candidates = materialize(candidates)
    num_cells = math.isqrt(num_vectors)

    centroids = _train_centroids(candidates, num_cells, num_features)
    index = materialize(_assign_nearest_cells(candidates, centroids, 1))
    sample = _sample_vectors(
        vectors, num_cells * _CALIBRATION_ROWS_PER_CELL, num_vectors
    )
    ground_truth = _search_cells(
        materialize(_assign_nearest_cells(sample, centroids, num_cells)),
        index,
        num_features,
        limit,
    )
    last_probe = ground_truth.agg(percentile_approx("probe", recall)).first()[0] or 0
    queries = materialize(_assign_nearest_cells(vectors, centroids, last_probe + 1))
    return _search_cells(queries, index, num_features, limit).select(
        "key", "neighbour", "rank", "similarity"
    )
