"""Test that line deduplication matches exact line counts, even with saturated filters."""

from collections import Counter

import pytest

from talentlens.llm import queries
from talentlens.llm.line_dedup import drop_common_lines, find_candidate_lines
from tests.llm import samples
from tests.support import assert_same_rows, rows

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(records, min_documents):
    def normalize(line):
        return samples.ascii_lower(line).strip(" \t\n\v\f\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text, _ in records]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) - {""}
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_reference_sql(spark, sample_dir):
    samples.assert_matches_sql(queries.dedup_lines, spark, sample_dir)


def test_edge_cases(odd_docs):
    cleaned = drop_common_lines(
        odd_docs.selectExpr("*", "'old' AS n_lines"), 2, keep_first=False
    )
    assert_same_rows(
        rows(cleaned, *COLUMNS), list(brute_force_line_dedup(samples.EDGE_CASE_DOCS, 2))
    )
    samples.assert_colliding_columns_preserved(cleaned)


def test_saturated_filters_and_skewed_line(spark, nothing_fits):
    records = [
        (doc_id, f"Footer\nown {doc_id}\nten {doc_id // 10}\nnine {doc_id // 9}", None)
        for doc_id in range(300)
    ]
    docs = samples.documents(spark, records)
    cleaned = drop_common_lines(docs, 10, keep_first=False, max_filter_bytes=8)
    assert_same_rows(rows(cleaned, *COLUMNS), list(brute_force_line_dedup(records, 10)))


def test_keeps_first_occurrence_and_short_lines(spark):
    records = [(None, "menu\nok"), (5, "own\nMenu\nown\nmenu\nok"), (7, " MENU\nok")]
    cleaned = drop_common_lines(samples.documents(spark, records), min_length=3)
    expected = [(None, "ok", 2, 1), (5, "own\nMenu\nown\nok", 5, 1), (7, "ok", 2, 1)]
    assert_same_rows(rows(cleaned, *COLUMNS), expected)


def test_candidate_lines_have_few_false_positives(spark, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [
        "\n".join([f"pair {doc_id // 2}", *(f"{doc_id} {n}" for n in range(100))])
        for doc_id in range(200)
    ]
    docs = samples.documents(spark, enumerate(texts)).repartition(8)
    candidate_counts = Counter(
        key.startswith("pair")
        for (key,) in rows(find_candidate_lines(docs, 1, 1 << 20), "key")
    )
    assert candidate_counts[True] == 200 and candidate_counts[False] < 0.03 * 20_000


def test_empty_input_and_invalid_min_documents(no_docs):
    assert rows(drop_common_lines(no_docs), *COLUMNS) == []
    with pytest.raises(ValueError, match="at least two"):
        drop_common_lines(no_docs, min_documents=1)
