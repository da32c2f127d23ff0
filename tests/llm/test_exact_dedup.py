"""Test that single-batch and incremental exact deduplication match grouping by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import sha2, substring

from talentlens.llm import exact_dedup, queries
from tests.llm import samples
from tests.support import assert_same_rows, rows


def brute_force_exact_dedup(records):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in records:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def test_matches_reference_sql(spark, sample_dir):
    samples.assert_matches_sql(queries.dedup_exact, spark, sample_dir)


def test_marks_duplicates_in_edge_cases(odd_docs):
    assert_same_rows(
        rows(exact_dedup.mark_exact_duplicates(odd_docs, 3)),
        list(brute_force_exact_dedup(samples.EDGE_CASE_DOCS)),
    )


def test_keeps_one_row_per_text(odd_docs):
    deduped = exact_dedup.drop_exact_duplicates(odd_docs, batches=1)
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in brute_force_exact_dedup(samples.EDGE_CASE_DOCS)
    }
    assert_same_rows(rows(deduped, "doc_id", sha2("text", 256)), list(expected))
    assert deduped.columns == odd_docs.columns
    samples.assert_colliding_columns_preserved(deduped)


def test_compares_full_text_on_hash_collision(spark, monkeypatch, nothing_fits):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: substring(text, 1, 1).cast("binary")
    )
    records = [
        (doc_id, "crowd" if doc_id % 3 == 0 else f"copy {doc_id % 40}")
        for doc_id in range(100)
    ]
    marked = exact_dedup.mark_exact_duplicates(samples.documents(spark, records)).drop(
        "text_sha256"
    )
    assert_same_rows(
        rows(marked), [row[:4] for row in brute_force_exact_dedup(records)]
    )


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_PROBES_PER_GROUP", 50)
    monkeypatch.setattr(exact_dedup, "_MIN_BUCKET_BYTES", 1000)
    existing_docs = samples.documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    )
    exact_dedup.ingest(existing_docs, [], str(tmp_path))
    snapshot = exact_dedup.Snapshot.open(spark, str(tmp_path))

    new_records = [(doc_id, f"text {doc_id}") for doc_id in range(1000, 4000)]
    batch = samples.documents(
        spark, [(600, "text 7"), (601, "text 7"), (602, "text 1000"), *new_records]
    )
    duplicates = exact_dedup.find_duplicates(batch, [snapshot]).filter(
        "doc_key != keeper OR known"
    )
    expected = [(600, 7, True), (601, 7, True), (602, 1000, False)]
    assert_same_rows(rows(duplicates, "doc_key.id", "keeper.id", "known"), expected)

    digests = batch.selectExpr(
        "unhex(sha2(text, 256)) AS digest", "1L AS members"
    ).distinct()
    assert 1 <= snapshot.screen(digests, 3001).count() < 40
    with pytest.raises(AnalysisException, match="already exists"):
        exact_dedup.Snapshot.write(batch, str(tmp_path), 0)


def test_empty_input(no_docs):
    assert rows(exact_dedup.mark_exact_duplicates(no_docs), "keep_id") == []
