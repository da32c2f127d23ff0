"""Test that source mixing meets each source's target word count."""

from collections import Counter

import pytest

from talentlens.llm import queries
from talentlens.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm import samples
from tests.support import assert_same_rows, read_records, rows


def compute_redistributed_targets(records):
    """Return source sizes and targets for weights 1, 2, 3, redistributing excess over the cap."""
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(samples.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_matches_targets(plan, records, slack=0):
    sizes, targets = compute_redistributed_targets(records)
    expected = [
        (doc_id, len(samples.words(text)), source) for doc_id, text, source in records
    ]
    assert_same_rows([(row.doc_id, row["size"], row.source) for row in plan], expected)
    sampled_words = Counter()
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + slack
        for source, target in targets.items()
    )


def test_meets_targets_with_at_most_one_truncation_per_source(
    spark, sample_dir, many_partitions
):
    plan = queries.mix_sources(spark, sample_dir).collect()
    records = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_records(sample_dir, "documents")
    ]
    assert_matches_targets(plan, records)
    assert (
        max(Counter(row.source for row in plan if row.taken % row["size"]).values())
        == 1
    )


def test_caps_redistributes_and_applies_plan_on_edge_cases(odd_docs, nothing_fits):
    plan = plan_mix(odd_docs, queries.DEFAULT_MIX_CONFIG).collect()
    assert_matches_targets(plan, samples.EDGE_CASE_DOCS, slack=1)
    assert {row.source for row in plan if row.target == 3 * row.source_size} == {
        None,
        "é",
        "Z",
    }

    mixed = mix_documents(odd_docs.repartition(5), queries.DEFAULT_MIX_CONFIG).cache()
    assert mixed.columns == odd_docs.columns
    samples.assert_colliding_columns_preserved(mixed)
    planned_words, actual_words = Counter(), Counter()
    for row in plan:
        planned_words[row.doc_id, row.source] += row.taken
    for doc_id, text, source in rows(mixed, "doc_id", "text", "source"):
        assert any(
            input_id == doc_id and (input_text or "").startswith(text)
            for input_id, input_text, _ in samples.EDGE_CASE_DOCS
        )
        actual_words[doc_id, source] += len(samples.words(text))
    mixed.unpersist()
    assert actual_words == planned_words


def test_per_source_weights_with_reduced_budget(spark):
    docs = samples.documents(
        spark, [(doc_id, "a b c d e", "xyz"[doc_id % 3]) for doc_id in range(60)]
    )
    plan = plan_mix(docs, MixConfig({"x": 1, "y": 4, "absent": 9}, share=0.5))
    assert dict(rows(plan.groupBy("source").sum("taken"))) == {
        "x": 30,
        "y": 120,
        "z": 0,
    }


def test_empty_input(no_docs):
    assert rows(plan_mix(no_docs, queries.DEFAULT_MIX_CONFIG), "doc_id", "taken") == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])
