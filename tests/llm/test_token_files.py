"""Token files store the tokenizer's exact IDs in order and support selective reads."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from talentlens.llm import queries
from talentlens.llm.token_files import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from talentlens.llm.tokenizing import read_definition
from tests.llm import samples
from tests.support import assert_same_rows, physical_plan, read_records, rows


def test_edge_cases_round_trip_in_doc_id_order(
    spark, odd_docs, byte_tokenizer, tmp_path, many_partitions
):
    write_tokens(
        odd_docs, str(tmp_path), byte_tokenizer, 2, metadata=["source", "part"]
    )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_str(byte_tokenizer).encode
    assert_same_rows(
        [(row.doc_id, row.ids, *row.metadata) for row in stored_rows],
        [
            (doc_id, [*encode(text or "").ids, 2], source, "part")
            for doc_id, text, source in samples.EDGE_CASE_DOCS
        ],
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_storage_layout_is_applied_to_parquet_files(
    spark, byte_tokenizer, tmp_path, encoding, name
):
    docs = samples.documents(
        spark, [(doc_id, samples.prose(doc_id, 300, 50)) for doc_id in range(400)]
    )
    write_tokens(
        docs,
        str(tmp_path),
        byte_tokenizer,
        2,
        layout=StorageLayout(encoding, 20_000, 8_000),
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "documents").glob("*.parquet")
    ]
    assert max(footer.num_row_groups for footer in footers) > 2
    ids_column = footers[0].row_group(0).column(3)
    assert (
        ids_column.path_in_schema == "ids.list.element" and name in ids_column.encodings
    )
    assert (
        ids_column.has_offset_index
        and footers[0].row_group(0).column(0).has_column_index
    )


def test_selective_reads(spark, byte_tokenizer, tmp_path, many_partitions):
    output_dir = str(tmp_path)
    docs = samples.documents(
        spark, [(doc_id, samples.prose(doc_id, 20)) for doc_id in range(60)]
    )
    write_tokens(docs, output_dir, byte_tokenizer, 2)
    all_ids = [
        n
        for (ids,) in rows(read_tokens(spark, output_dir).orderBy("start"), "ids")
        for n in ids
    ]
    for start, end in [
        (0, 1),
        (130, 1500),
        (len(all_ids) - 3, len(all_ids) + 9),
        (7, 7),
    ]:
        actual = rows(
            read_token_range(spark, output_dir, start, end).orderBy("start"), "ids"
        )
        assert [n for (ids,) in actual for n in ids] == all_ids[start:end]

    plan = physical_plan(
        read_tokens(spark, output_dir).filter("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


def test_empty_input(spark, no_docs, byte_tokenizer, tmp_path):
    write_tokens(no_docs, str(tmp_path), byte_tokenizer, 2)
    assert (
        rows(read_tokens(spark, str(tmp_path)), "doc_id", "start", "n_tokens", "ids")
        == []
    )


def test_sample_checksums(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_definition("word_bpe_49k.json"))
    expected, start = [], 0
    for row in sorted(
        read_records(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(rows(queries.write_token_files(spark, sample_dir)), expected)
