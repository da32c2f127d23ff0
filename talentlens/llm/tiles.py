"""Pairwise comparison within candidate groups, without materialising a row per pair.

Each group is split into blocks of bounded size, and a task compares two blocks at a time as a
matrix, called a *tile*. It emits one or two rows per member. Members already known to be in the
same component are marked ``settled``, and tiles between them are skipped, so the cost of a large
group of duplicates is linear in its size. All other pairs are compared; no group is truncated.

``members`` has columns ``group``, ``node`` and ``weight``, the length of the node's payload.
``payloads`` is a materialised table of ``node`` and ``payload``, a numeric array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from talentlens.operators.graphs import connected_components
from talentlens.operators.skew import (
    broadcast_if_fits,
    join_groups,
    join_with_hot_key_salting,
)
from talentlens.scratch import materialize, materialize_narrow

# Approximate limits on the payload elements and members per block.
_BLOCK_WEIGHT = 1 << 19
_BLOCK_MEMBERS = 512
# Approximate number of sampled members (pilots) that a multi-block group is first compared with.
_PILOTS = 32
_ROWS_PER_BATCH = 1 << 16

# Returns the match matrix of left and right payloads. On a diagonal tile, both are the same list.
Matcher = Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]


class Tile(NamedTuple):
    """Match matrix of ``left`` and ``right`` nodes. On a diagonal tile, both are the same array."""

    left: np.ndarray
    right: np.ndarray
    matches: np.ndarray


def filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Filter distinct ``(value, node)`` rows to values shared by multiple nodes.

    Adds ``members``, the length of the value's posting list, and ``group``, a hash of its node set.
    Duplicates share many values, so their identical posting lists collapse into one group.
    """
    posting_stats = postings.groupBy("value").agg(
        count("*").alias("members"), bit_xor(xxhash64("node")).alias("group")
    )
    return join_with_hot_key_salting(
        postings,
        materialize_narrow(posting_stats.filter("members > 1")),
        "value",
        "node",
    )


def _block_count(condition: Column | None = None) -> Column:
    """Count the blocks needed for all members, or only for those matching ``condition``."""
    block_fraction = least(
        greatest(col("weight") / _BLOCK_WEIGHT, lit(1 / _BLOCK_MEMBERS)), lit(1)
    )
    return ceil(
        F.sum(
            block_fraction
            if condition is None
            else block_fraction * condition.cast("int")
        )
    )


def compute_group_sizes(members: DataFrame) -> DataFrame:
    """Count ``members`` per ``group`` and flag groups larger than one block as ``crowded``."""
    is_multi_block = (_block_count() > 1).alias("crowded")
    return members.groupBy("group").agg(count("*").alias("members"), is_multi_block)


def _replicate_to_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replicate each payload to its block's ``(low, high)`` tiles. Unsettled blocks come first."""
    is_settled = col("settled")
    block_counts = members.groupBy("group").agg(
        count("*").alias("members"),
        (_block_count() > 1).alias("crowded"),
        _block_count(~is_settled).alias("open_blocks"),
        _block_count(is_settled).alias("settled_blocks"),
    )
    member_flags = members.select("group", "node", "settled")
    large_groups = materialize_narrow(block_counts.filter("crowded"))
    plan_df = join_groups(member_flags, large_groups, "group", "node", "left")
    plan_df = plan_df.fillna({"open_blocks": 1, "settled_blocks": 0})

    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    in_settled_block = is_settled & (settled_blocks > 0)
    block = when(
        in_settled_block, open_blocks + pmod(node_hash, settled_blocks)
    ).otherwise(pmod(node_hash, open_blocks))
    num_partners = when(in_settled_block, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    assignments = plan_df.filter(open_blocks > 0).select(
        "group", "node", "settled", block.alias("block"), num_partners.alias("partners")
    )
    return (
        payloads.join(broadcast_if_fits(materialize(assignments)), "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            "group",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "block",
            "node",
            "settled",
            "payload",
        )
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        payloads = batch["payload"]
        values = payloads.values.to_numpy()
        offsets = payloads.offsets.to_numpy()
        scalar_cols = (
            column.to_pylist() for column in batch.drop_columns("payload").columns
        )
        yield from zip(*scalar_cols, np.split(values, offsets)[1:-1], strict=True)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[Tile]:
    for (_, low, high), tile_rows in groupby(_iter_rows(batches), itemgetter(0, 1, 2)):
        blocks = []
        for _, block_rows in groupby(tile_rows, itemgetter(3)):
            *_, nodes, settled, payloads = zip(*block_rows, strict=True)
            blocks.append((np.array(nodes), np.array(settled), list(payloads)))
        if low != high and len(blocks) == 1:
            continue
        (left, left_settled, left_payloads), (right, right_settled, right_payloads) = (
            blocks[0],
            blocks[-1],
        )
        candidate_mask = (left[:, None] != right) & ~(
            left_settled[:, None] & right_settled
        )
        yield Tile(left, right, matcher(left_payloads, right_payloads) & candidate_mask)


def map_tiles(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    emit_rows: Callable[[Tile], Iterable[tuple[int, int]]],
) -> DataFrame:
    """Compare each pair of members in a group once, unless both are marked ``settled``.

    Returns the ``(node, value)`` rows that ``emit_rows`` produces for each tile.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row for tile in _compare_tiles(batches, matcher) for row in emit_rows(tile)
        )
        while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(rows, np.int64).T), ["node", "value"])

    tile_keys = ["group", "low", "high"]
    partitioned_df = _replicate_to_tiles(members, payloads).repartition(*tile_keys)
    return partitioned_df.sortWithinPartitions(*tile_keys, "block").mapInArrow(
        compare_partition, "node long, value long"
    )


def _spanning_links(tile: Tile) -> Iterator[tuple[int, int]]:
    """Link each node to the minimum node of its connected component within the tile."""
    unvisited_left = tile.matches.any(axis=1)
    while unvisited_left.any():
        frontier, component = np.array([unvisited_left.argmax()]), set()
        visited_right = np.zeros(len(tile.right), bool)
        while len(frontier):
            unvisited_left[frontier] = False
            new_right = tile.matches[frontier].any(axis=0) & ~visited_right
            visited_right |= new_right
            component.update(
                tile.left[frontier].tolist(), tile.right[new_right].tolist()
            )
            frontier = np.flatnonzero(
                tile.matches[:, new_right].any(axis=1) & unvisited_left
            )
        root = min(component)
        yield from ((node, root) for node in sorted(component - {root}))


def _resolve_largest_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Mark each group's largest component as ``settled`` and drop single-component groups."""
    labelled_df = members.join(components, "node", "left")
    labelled_df = materialize_narrow(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    largest_components = (
        labelled_df.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "component")).alias("most"),
            F.sum("count").alias("members"),
        )
        .filter("most.count < members")
    )
    unresolved_df = join_groups(
        labelled_df, materialize_narrow(largest_components), "group", "node"
    )
    is_settled = (col("component") == col("most.component")).alias("settled")
    return unresolved_df.select("group", "node", "weight", is_settled)


def link_components(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Map each ``node`` to its connected ``component``, using matches within groups as edges.

    A component is identified by its minimum node, which has no output row. Small groups are
    compared in a single pass. Multi-block groups are first compared with a few sampled pilots to
    find their duplicates; only members outside the largest resulting component are then compared
    with the whole group.
    """
    members = materialize_narrow(members)
    group_sizes = materialize_narrow(compute_group_sizes(members).filter("members > 1"))
    members = materialize(join_groups(members, group_sizes, "group", "node"))

    is_pilot = pmod(xxhash64("group", "node"), ceil(col("members") / _PILOTS)) == 0
    first_pass_df = members.withColumn("settled", col("crowded") & ~is_pilot)
    components = connected_components(
        map_tiles(first_pass_df, payloads, matcher, _spanning_links)
    )
    large_group_members = members.filter("crowded").select("group", "node", "weight")
    if large_group_members.isEmpty():
        return components
    unresolved_df = _resolve_largest_components(large_group_members, components)
    if unresolved_df.isEmpty():
        return components
    edges = map_tiles(unresolved_df, payloads, matcher, _spanning_links)
    return connected_components(edges.union(components))


def components_to_groups(components: DataFrame) -> DataFrame:
    """Convert components to ``(node, group)`` rows, including each component's root node."""
    roots = components.select("component", "component").distinct()
    return components.union(roots).toDF("node", "group")
