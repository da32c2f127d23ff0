"""Tests for offer-to-training matching on synthetic catalogs with dirty keys or many skills."""

import pytest

from talentlens.analytics import learning
from tests.support import assert_same_rows, rows, collect_shuffle_stats


def make_training(training_id, url, months=None):
    return {"id": training_id, "url": url, "duration_months": months}


def test_null_and_duplicate_keys_are_matched_per_row(spark, make_data):
    data_dir = make_data(
        skills=[
            (1, "a"),
            (2, "b"),
            (3, "untaught"),
            (3, "again"),
            (4, "c"),
            (4, "d"),
            (None, "e"),
        ],
        trainings=[
            make_training(1, "u1"),
            *[make_training(2, "u2", 6)] * 2,
            make_training(3, None),
        ],
        training_skills=[
            (1, 1),
            (1, 2),
            (2, 1),
            (2, 1),
            (3, 4),
            (9, 2),
            (None, 1),
            (1, None),
        ],
        job_offers=[
            (1, "A"),
            (1, "A"),
            (2, None),
            (3, "C"),
            (4, "D"),
            (5, "E"),
            (None, "F"),
        ],
        job_offer_skills=[
            *[(1, 1), (1, 1), (1, 2), (1, 3), (1, 99)],
            *[(2, 1), (3, 3), (4, 4), (5, 99), (5, None), (None, 1)],
        ],
    )
    assert_same_rows(
        rows(learning.match_offers_to_trainings(spark, data_dir)),
        [
            *[("A", 3, "u1", 2)] * 2,
            (None, 1, "u2", 1),
            ("C", 1, None, 0),
            ("D", 1, None, 2),
        ],
    )


@pytest.mark.parametrize(("count", "kind"), [(32_767, "smallint"), (32_768, "int")])
def test_skill_array_element_type_depends_on_skill_count(
    spark, make_data, nothing_fits, count, kind
):
    data_dir = make_data(
        skills=[(skill_id, f"s{skill_id}") for skill_id in range(count)],
        trainings=[make_training(1, "u1")],
        training_skills=[(1, 0), (1, 1)],
        job_offers=[(1, "A")],
        job_offer_skills=[(1, 0), (1, 1), (1, 2)],
    )
    result_df = learning.match_offers_to_trainings(spark, data_dir)
    fields = [
        schema["items"]
        for schema, _ in collect_shuffle_stats(result_df)
        if "items" in schema.names
    ]
    assert {field.dataType.simpleString() for field in fields} == {f"array<{kind}>"}
    assert rows(result_df) == [("A", 3, "u1", 2)]
