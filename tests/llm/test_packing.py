"""Sequence packing preserves every token, respects capacity and keeps padding low."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentlens.llm import packing, queries
from tests.llm import samples
from tests.support import assert_same_rows, read_records, rows


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_patterns_match_naive_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 24:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)

    patterns = packing.shortest_pack_first(histogram, 24)
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == sorted(
        pack_lengths
    )
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.pieces}
        )
    assert packed_counts == histogram


def test_pattern_count_is_bounded_for_large_inputs():
    assert (
        len(packing.shortest_pack_first({n: 10**12 + n for n in range(1, 257)}, 256))
        <= 3 * 256
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="can't be packed"):
        packing.shortest_pack_first({9: 1}, 8)


def test_edge_cases_round_trip_through_sequences(
    odd_docs, byte_tokenizer, many_partitions
):
    packed_df = packing.pack_documents(odd_docs, byte_tokenizer, 0, 64)
    assert (
        samples.check_sequence_utilization(
            rows(packed_df, "sequence_id", "offset", "length"), 64
        )
        > 0.99
    )

    actual = []
    for sequence in packing.assemble_sequences(packed_df, 64, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (64 - sequence.n_tokens)
        actual += [
            (s.doc_id, s.start, ids[s.offset :][: s.length]) for s in sequence.segments
        ]
    encode = Tokenizer.from_str(byte_tokenizer).encode
    expected = []
    for doc_id, text, _ in samples.EDGE_CASE_DOCS:
        ids = [*encode(text or "").ids, 0]
        expected += [
            (doc_id, start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]
    assert_same_rows(actual, expected)


def test_packing_is_independent_of_partitioning(spark, byte_tokenizer):
    docs = samples.documents(
        spark, [(doc_id, samples.prose(doc_id, doc_id % 9)) for doc_id in range(200)]
    )
    single_partition_df, multi_partition_df = (
        packing.pack_documents(docs.repartition(n), byte_tokenizer, 0, 16)
        for n in (1, 3)
    )
    assert_same_rows(rows(single_partition_df), rows(multi_partition_df))


def test_empty_input(no_docs, byte_tokenizer):
    packed_df = packing.pack_documents(no_docs, byte_tokenizer, 0, 64)
    assert rows(packing.assemble_sequences(packed_df, 64, 0)) == []


def test_sample_is_packed_with_high_utilization(spark, sample_dir, byte_tokenizer):
    chunks = queries.pack_sequences(spark, sample_dir).collect()
    placements = [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    assert samples.check_sequence_utilization(placements, 1024) > 0.99
    encode = Tokenizer.from_str(byte_tokenizer).encode
    expected = []
    for row in read_records(sample_dir, "documents"):
        ids = np.array([*encode(row["text"]).ids, 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
