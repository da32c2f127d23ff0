"""Tests for backfill shuffle volume and dirty data handling. All offers are synthetic."""

from datetime import datetime

import pytest

from talentlens.plans.offers import backfill_offer_runs, build_backlog_batch
from talentlens.sources.tables import Tables
from tests.support import assert_same_rows, rows, collect_shuffle_stats

ALIASES = [("vlm", "Velmora"), ("qrx server", "QRX Server"), ("zed", "Zed")]


def make_sighting(seq, day, offer_id, title=None, description=None, company=None):
    return (
        seq,
        datetime(2025, 3, day, 6),
        "data",
        offer_id,
        title,
        description,
        {"nom": company},
    )


def load_backlog_batch(spark, data_dir):
    tables = Tables(spark, data_dir)
    return build_backlog_batch(
        tables.raw_offers, tables.skill_aliases, tables.departments
    )


def test_descriptions_are_never_shuffled(spark, make_data):
    raw_offers = [make_sighting(day, day, "A", "Titre", "vlm") for day in (1, 2)]
    batch_df = load_backlog_batch(
        spark, make_data(raw_offers=raw_offers, skill_aliases=ALIASES)
    )
    shuffle_schemas = " ".join(
        schema.simpleString() for schema, _ in collect_shuffle_stats(batch_df)
    )
    assert "intitule:" in shuffle_schemas
    assert "description:" not in shuffle_schemas and "text:" not in shuffle_schemas


def test_skewed_offer_is_deduplicated_by_day_before_aggregation(spark, make_data):
    raw_offers = [
        make_sighting(seq, 1 + seq % 3, "A", "Titre", "vlm") for seq in range(600)
    ]
    batch_df = load_backlog_batch(
        spark, make_data(raw_offers=raw_offers, skill_aliases=ALIASES)
    )
    dedup_shuffle_count, *offer_shuffle_counts = sorted(
        (count for _, count in collect_shuffle_stats(batch_df)), reverse=True
    )
    assert dedup_shuffle_count <= 600 and max(offer_shuffle_counts) <= 3
    assert rows(batch_df, "external_id", "sightings", "skills") == [
        ("A", 3, ["Velmora"])
    ]


def test_existing_offers_are_shuffled_once_for_run_and_skill_counts(
    spark, make_data, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = make_data(
        raw_offers=[make_sighting(1, 1, "E1", "vlm")],
        skill_aliases=ALIASES,
        job_offers=[(offer_id, f"E{offer_id}", "Titre") for offer_id in range(20)],
    )
    shuffle_stats = collect_shuffle_stats(backfill_offer_runs(spark, data_dir))
    assert (
        sum(count for schema, count in shuffle_stats if "title" in schema.names) == 20
    )


@pytest.mark.parametrize(
    "plan", ["many_partitions", "nothing_fits"], ids=["broadcast", "shuffled"]
)
def test_counts_are_correct_with_null_and_duplicate_keys(
    spark, make_data, request, plan
):
    request.getfixturevalue(plan)
    duplicate_row = make_sighting(1, 1, "A", "Avant", "vlm", "Un")
    existing_keys = [
        (1, "twice"),
        (1, "twice"),
        (2, "seen"),
        (2, "unseen"),
        (3, "pair"),
        (4, "pair"),
    ]
    existing_keys += [(5, None), (None, "unnumbered")]
    raw_offers = [
        duplicate_row,
        duplicate_row,
        make_sighting(2, 1, "A", "Ignoré", "zed", "Deux"),
        make_sighting(0, 2, "A", "Après qrx", "server", "Trois"),
        make_sighting(3, 1, "blank"),
        (None, None, "data", "undated", "vlm"),
        make_sighting(4, 1, None, "vlm"),
        make_sighting(5, 1, "", "vlm"),
        *(
            make_sighting(seq, 1, offer_id, "Titre")
            for seq, offer_id in enumerate(["twice", "seen", "pair", "unnumbered"], 6)
        ),
    ]
    data_dir = make_data(
        raw_offers=raw_offers,
        skill_aliases=ALIASES,
        skills=[(1, "Zed")],
        job_offers=[(*key, "Titre") for key in existing_keys],
        job_offer_skills=[(1, 1), (1, 1), (5, 1), (3, 99), (None, 1), (4, None)],
    )

    result_df = backfill_offer_runs(spark, data_dir)

    assert_same_rows(
        rows(result_df, "external_id", "title", "company", "run_count", "skill_count"),
        [
            ("A", "Après qrx", "Un", 2, 2),
            ("blank", "", None, 1, 0),
            ("undated", None, None, 1, 1),
            *[("twice", "Titre", None, 1, 1)] * 2,
            ("seen", "Titre", None, 1, 0),
            ("unseen", "Titre", None, 0, 0),
            *[("pair", "Titre", None, 1, 0)] * 2,
            (None, "Titre", None, 0, 1),
            ("unnumbered", "Titre", None, 1, 0),
        ],
    )
