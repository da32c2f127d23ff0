"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

Each table hashes a vector to the signs of its random projections. Vectors that share a bucket in
any table are compared by exact cosine similarity, and matching pairs are linked into connected
components. Links are then counted within each component to avoid double counting across tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from talentlens.llm.batches import to_list_array
from talentlens.llm.tiles import (
    Tile,
    components_to_groups,
    compute_group_sizes,
    link_components,
    map_tiles,
    filter_shared_postings,
)
from talentlens.operators.skew import join_groups
from talentlens.scratch import materialize

# Hash bits beyond those needed to index the vectors, so most occupied buckets hold only one.
_EXTRA_HASH_BITS = 4
_VECTORS_PER_PRODUCT = 2048
_ROUNDING_MARGIN = 1e-9


class LshParams(NamedTuple):
    """LSH parameters: the number of hash ``tables`` and the ``bits`` per table."""

    tables: int
    bits: int


def choose_lsh_params(
    num_vectors: int, threshold: float, false_negative_rate: float
) -> LshParams:
    """Scale hash bits with the vector count, and the table count to keep recall constant."""
    if not (0 < threshold < 1 and 0 < false_negative_rate < 1):
        raise ValueError("threshold and miss_chance must lie between 0 and 1")
    bits = num_vectors.bit_length() + _EXTRA_HASH_BITS
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return LshParams(
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)), bits
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _safe_divide(vector: Column, divisor: Column) -> Column:
    """Divide by a positive divisor, else return null. The outer lambda evaluates it only once."""
    wrapped = array(divisor)
    return transform(
        wrapped, lambda n: when(n > 0, transform(vector, lambda x: x / n))
    )[0]


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Assign node ids and L2-normalize each vector. Invalid or unlabeled vectors become null."""
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    max_abs = when(is_finite, array_max(transform(values, lambda x: F.abs(x))))

    scaled = when(isnotnull("label"), _safe_divide(values, max_abs)).alias("scaled")
    return vectors.select(col("vec_id").cast("bigint"), "label", scaled).select(
        monotonically_increasing_id().alias("node"),
        "vec_id",
        "label",
        _safe_divide(col("scaled"), sqrt(_dot("scaled", "scaled"))).alias("payload"),
    )


def _hyperplane_hashes(
    vectors: np.ndarray, planes: np.ndarray, params: LshParams
) -> pa.ListArray:
    """Compute one hash per vector and table, with a sign bit for each of the table's hyperplanes."""
    sign_bits = (vectors @ planes > 0).reshape(-1, params.bits)
    codes = sign_bits @ (1 << np.arange(params.bits))
    return to_list_array(codes, params.tables * np.arange(len(vectors) + 1))


def _bucket_members(unit_vectors: DataFrame, params: LshParams, seed: int) -> DataFrame:
    """Return the members of each bucket with multiple vectors, deduplicating identical buckets."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["weight"].unique().to_pylist():
                rng = np.random.default_rng([seed, dim])
                planes = rng.standard_normal((dim, params.tables * params.bits))
                dim_batch = batch.filter(batch["weight"].to_numpy() == dim)
                for start in range(0, len(dim_batch), _VECTORS_PER_PRODUCT):
                    chunk = dim_batch.slice(start, _VECTORS_PER_PRODUCT)
                    vectors = chunk["payload"].flatten().to_numpy().reshape(-1, dim)
                    codes = _hyperplane_hashes(vectors, planes, params)
                    yield chunk.drop_columns("payload").append_column("codes", codes)

    weight = size("payload").alias("weight")
    scoped = unit_vectors.select(
        "node", xxhash64("label", weight).alias("scope"), weight, "payload"
    )
    postings = (
        scoped.mapInArrow(
            hash_batches, "node bigint, scope bigint, weight int, codes array<bigint>"
        )
        .select("node", "weight", "scope", posexplode("codes"))
        .select("node", "weight", xxhash64("scope", "pos", "col").alias("value"))
    )
    return filter_shared_postings(postings).select("group", "node", "weight").distinct()


def _match_by_cosine(
    left: list[np.ndarray], right: list[np.ndarray], threshold: float
) -> np.ndarray:
    return np.array(left) @ np.array(right).T >= threshold


def _degrees(tile: Tile) -> Iterator[tuple[int, int]]:
    yield from zip(tile.left.tolist(), tile.matches.sum(axis=1).tolist(), strict=True)
    if tile.left is not tile.right:
        yield from zip(
            tile.right.tolist(), tile.matches.sum(axis=0).tolist(), strict=True
        )


def _resolve_component_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Flag vectors within half the threshold angle of a large component's centroid as ``settled``.

    By the triangle inequality they form a clique, so comparisons between them can be skipped.
    """
    large_groups = materialize(
        compute_group_sizes(members).filter("crowded").drop("crowded")
    )
    centroids = (
        join_groups(members, large_groups, "group", "node")
        .select("group", "members", posexplode("payload"))
        .groupBy("group", "members", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("group", "members")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    in_core = _dot("payload", "centre") > min_cosine * sqrt(_dot("centre", "centre"))
    with_centroids = join_groups(
        members, materialize(centroids), "group", "node", "left"
    )
    core_flag = coalesce(in_core, lit(False)).alias("settled")
    return materialize(
        with_centroids.select("group", "node", "vec_id", "weight", core_flag)
    )


def _describe_components(
    unit_vectors: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Return the degree (``n_links``) and ``component_id`` of each linked ``node``."""
    linked = unit_vectors.join(components_to_groups(links), "node")
    vectors = materialize(linked.withColumn("weight", size("payload")))
    members = _resolve_component_cores(vectors, threshold)
    match_fn = partial(_match_by_cosine, threshold=threshold)
    tile_degrees = map_tiles(
        members, vectors.select("node", "payload"), match_fn, _degrees
    )
    match_counts = tile_degrees.groupBy("node").agg(F.sum("value").alias("compared"))
    component_stats = members.groupBy("group").agg(
        F.min("vec_id").alias("component_id"),
        count_if("settled").alias("core"),
        count("*").alias("members"),
    )
    core_degree = when(col("settled"), col("core") - 1).otherwise(0)
    return (
        join_groups(members, materialize(component_stats), "group", "node")
        .join(match_counts, "node", "left")
        .select(
            "node",
            (zeroifnull("compared") + core_degree).alias("n_links"),
            "component_id",
        )
    )


def mark_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Mark near-duplicates by linking vectors with cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``,
    ``n_links``, ``component_id`` (the lowest id in its component) and ``kept``. A pair exactly at
    the threshold is missed with probability ``false_negative_rate``; there are no false positives.

    Only vectors with the same label and dimension are compared. Vectors that are null, empty, zero
    or unlabeled, or contain a null or non-finite element, are never linked. Duplicate rows count as
    separate vectors and link to each other. ``component_id`` is null only if all member ids are
    null. Other columns are ignored, and empty input produces empty output.
    """
    normalized = materialize(_normalize_vectors(vectors))
    unit_vectors = normalized.filter(isnotnull("payload"))
    params = choose_lsh_params(normalized.count(), threshold, false_negative_rate)
    links = link_components(
        _bucket_members(unit_vectors, params, seed),
        unit_vectors.select("node", "payload"),
        partial(_match_by_cosine, threshold=threshold),
    )
    component_id = coalesce("component_id", "vec_id")
    return normalized.join(
        _describe_components(unit_vectors, links, threshold), "node", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
