"""Near-duplicate components match a brute-force pairwise comparison of full shingle sets."""

import random

import pytest

from talentlens.llm import near_dedup, queries
from talentlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm import samples
from tests.support import assert_same_rows, rows


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample_dir):
    samples.assert_matches_sql(queries.dedup_near, spark, sample_dir)


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        rows(mark_near_duplicates(odd_docs)),
        list(samples.expected_near_duplicates(samples.EDGE_CASE_DOCS, 5, 80)),
    )


def test_keeps_one_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = [-4, 1, 2, 3, 4, 6, 7, 8, 9, 9, 11, None]
    assert_same_rows(
        rows(deduplicated_df, "doc_id"), [(doc_id,) for doc_id in expected]
    )
    samples.assert_colliding_columns_preserved(deduplicated_df)


def test_large_clusters_chains_boilerplate_and_threshold_boundary(
    spark, tiny_tiles, nothing_fits
):
    rng = random.Random(1)
    base_text = samples.prose("base", 120)
    chain_words = [f"r{n}" for n in range(300)]
    texts = [
        *(apply_random_edits(base_text, rng.randrange(8), rng) for _ in range(120)),
        *(
            apply_random_edits(base_text, 9, random.Random(seed // 2)) + f" end{seed}"
            for seed in range(20)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)),
        *(f"{samples.prose('footer', 70)} {samples.prose(n, 20)}" for n in range(40)),
        # 17 of 20 shingles is exactly 85%, and 84 of 99 is just under.
        *(" ".join(f"a{n}" for n in range(length)) for length in (19, 22)),
        *(" ".join(f"b{n}" for n in range(length)) for length in (86, 101)),
    ]
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = list(samples.expected_near_duplicates(records, 3, 85))
    assert expected[-4][2] == expected[-3][2] and expected[-2][2] != expected[-1][2]
    marked_df = mark_near_duplicates(
        samples.documents(spark, records), SimilarityConfig(3, 0.85)
    )
    assert_same_rows(rows(marked_df), expected)


def test_pages_sharing_only_a_template_skip_full_comparison(
    spark, tiny_tiles, monkeypatch
):
    node_counts = []

    def spy_link_components(members, *args, original=near_dedup.link_components):
        node_counts.append(members.select("node").distinct().count())
        return original(members, *args)

    monkeypatch.setattr(near_dedup, "link_components", spy_link_components)
    pages = [
        f"{samples.prose('template', 160)} {samples.prose(n, 40)}" for n in range(60)
    ]
    docs = samples.documents(spark, enumerate([*pages, f"{pages[0]} more"]))
    marked_df = mark_near_duplicates(docs, SimilarityConfig(3, 0.85))
    assert rows(marked_df.filter("NOT kept"), "doc_id", "component_id") == [(60, 0)]
    assert node_counts == [61, 2]


def test_empty_input(no_docs):
    assert rows(mark_near_duplicates(no_docs), "component_id") == []


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)
