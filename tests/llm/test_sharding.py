"""Shards are balanced with contiguous positions, and rebalancing limits data movement."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from talentlens.llm import queries, sharding
from tests.llm import samples
from tests.support import assert_same_rows, read_records, rows

SIZES = np.random.default_rng(0).lognormal(10, 1, 4096).astype(np.int64)


def totals(slot_map, sizes=SIZES):
    return np.bincount(slot_map.owners, sizes, slot_map.shards)


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(assignments):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_a_balanced_map_is_a_noop():
    initial_map = sharding.rebalance_slots(SIZES, 16)
    assert np.ptp(totals(initial_map)) < 0.001 * totals(initial_map).mean()
    assert sharding.rebalance_slots(SIZES, 16, initial_map) is initial_map


@pytest.mark.parametrize("shards", [15, 17])
def test_resizing_moves_about_one_shard_of_data(shards):
    before = sharding.rebalance_slots(SIZES, 16)
    after = sharding.rebalance_slots(SIZES, shards, before)
    assert after.version == 2 and np.ptp(totals(after)) <= 0.01 * totals(after).mean()
    assert (
        SIZES[np.not_equal(before.owners, after.owners)].sum() < 1.1 * SIZES.sum() / 16
    )


def test_isolates_skewed_slot_and_balances_other_shards():
    skewed_sizes = np.append(SIZES.sum() // 2, SIZES[1:])
    *other_totals, largest_total = sorted(
        totals(
            sharding.rebalance_slots(
                skewed_sizes, 16, sharding.rebalance_slots(SIZES, 16)
            ),
            skewed_sizes,
        )
    )
    assert largest_total == skewed_sizes[0] and np.ptp(other_totals) < 0.02 * np.mean(
        other_totals
    )


def test_slot_map_versions_are_persisted_and_identify_moved_documents(spark, tmp_path):
    output_dir = str(tmp_path)
    docs = samples.documents(
        spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(500)]
    )
    shard_by_doc = dict(
        rows(sharding.write_shards(docs, output_dir, 4, slots=256), "doc_id", "shard")
    )
    resized_map = sharding.rebalance(
        spark, output_dir, sharding.measure_slots(docs, 256), 5
    )
    initial_map = sharding.read_slot_map(spark, output_dir, 1)

    assert sharding.read_slot_map(spark, output_dir) == resized_map and (
        initial_map.shards,
        resized_map.version,
    ) == (4, 2)
    assert (
        dict(rows(sharding.assign_shards(docs, initial_map), "doc_id", "shard"))
        == shard_by_doc
    )
    reassigned = (
        set(rows(sharding.assign_shards(docs, resized_map), "doc_id", "shard"))
        - shard_by_doc.items()
    )
    assert (
        set(
            rows(
                sharding.find_moved_documents(docs, initial_map, resized_map),
                "doc_id",
                "shard",
            )
        )
        == reassigned
    )
    with pytest.raises(ValueError, match="fixed at 256"):
        sharding.rebalance(spark, output_dir, sharding.measure_slots(docs, 128), 5)


def test_edge_cases_round_trip(odd_docs, tmp_path):
    sharded_df = sharding.write_shards(
        odd_docs.selectExpr("*", "'old' AS shard"), str(tmp_path), 3
    )
    assert_same_rows(
        rows(sharded_df, "doc_id", "text", "source"), samples.EDGE_CASE_DOCS
    )
    assert_contiguous_positions(rows(sharded_df, "shard", "position"))
    samples.assert_colliding_columns_preserved(sharded_df)


def test_empty_input(no_docs, tmp_path):
    assert (
        rows(sharding.write_shards(no_docs, str(tmp_path), 3), "shard", "position")
        == []
    )


def test_sample_shards_are_balanced(spark, sample_dir):
    assignments = queries.shard_documents(spark, sample_dir).collect()
    doc_sizes = {
        r["doc_id"]: len(r["text"].encode()) + 1
        for r in read_records(sample_dir, "documents")
    }
    assert_same_rows(
        [(row.doc_id, row["size"]) for row in assignments], list(doc_sizes.items())
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in assignments])
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row["size"]
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
