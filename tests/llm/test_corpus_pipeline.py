"""Test that each corpus pipeline stage's results propagate to the next stage."""

from collections import Counter

import corpus_pipeline
from talentlens.llm import queries
from talentlens.scratch import materialize
from tests.llm import samples
from tests.support import read_records


def stage_results(spark, docs, data_dir):
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_stage_outputs_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    non_toxic, exact_deduped, near_deduped, mixed, chunks = stage_results(
        spark, docs, sample_dir
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (r["toxic"], r["doc_id"] in non_toxic_ids)
        for r in read_records(sample_dir, "labels")
    )
    # The recall bound is loose: only about 30 toxic training examples cover four languages.
    assert (
        outcomes[0, False] < 0.01 * outcomes[0, True]
        and outcomes[1, False] > 3 * outcomes[1, True]
    )
    accepted = (
        queries.score_toxicity(spark, sample_dir).filter("predicted = 0").collect()
    )
    assert non_toxic_ids == {row.doc_id for row in accepted}
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in non_toxic}
    )
    keep_ids = [
        doc_id
        for doc_id, *_, keep in samples.expected_near_duplicates(exact_deduped, 5, 80)
        if keep
    ]
    assert sorted(row.doc_id for row in near_deduped) == sorted(keep_ids) and len(
        near_deduped
    ) < len(exact_deduped)

    words_before, words_after = (
        sum(len(samples.words(row.text)) for row in corpus)
        for corpus in (near_deduped, mixed)
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        abs(words_after - words_before) <= 10
        and max(copy_counts.values()) > 1
        and set(copy_counts) < set(keep_ids)
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == copy_counts
    placements = [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    assert samples.check_sequence_utilization(placements, 1024) > 0.97


def test_edge_cases(spark, odd_docs, sample_dir):
    non_toxic, exact_deduped, near_deduped, mixed, chunks = stage_results(
        spark, odd_docs, sample_dir
    )
    assert [len(rows) for rows in (non_toxic, exact_deduped, near_deduped)] == [
        17,
        13,
        11,
    ]
    assert sum(chunk.start == 0 for chunk in chunks) == len(mixed) > 0


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id", "ids").isEmpty()
    )
