"""Tests for how individual load and maintenance jobs change stored rows, using synthetic data."""

import json
import logging
from datetime import datetime
from pathlib import Path

import pytest

from talentlens.plans import maintenance, offers, retention, surveys, trainings
from talentlens.schemas import (
    DEPARTMENTS,
    JOB_OFFER_SKILLS,
    JOB_OFFERS,
    MARKET_SUMMARY,
    SKILLS,
    SURVEY_STATS,
)
from talentlens.sources.inputs import MissingInput
from talentlens.warehouse.layout import Warehouse
from tests import brute_force
from tests.support import assert_same_rows, read_records, rows

OLD_TIMESTAMP = datetime(2020, 1, 1)
CUTOFF = datetime(2025, 6, 30, 12)
ALIASES = [("velmora", "Velmora"), ("vlm", "Velmora"), ("qrx server", "QRX Server")]
SURVEY_CSV = (
    "ResponseId,LanguageHaveWorkedWith,DatabaseHaveWorkedWith,ConvertedCompYearly\n"
    "1,Velmora;vlm,QRX Server;Go,100\n"
    "2, VELMORA ;Go;,NA,40\n"
    "3,Velmora,,NA\n"
)


def response(path, *results):
    return path, "offers", json.dumps({"resultats": results})


def test_offers_load_with_null_population_when_departments_are_unreadable(
    spark, make_data, caplog
):
    data_dir = make_data(
        landed_files=[response("a", {"id": "E1", "lieuTravail": {"commune": "75"}})]
    )
    # The file is corrupted on purpose.
    Path(data_dir, "departments.parquet").write_text("not a table")
    loaded_df = offers.load_job_offers(spark, data_dir)
    assert rows(loaded_df, "external_id", "dept_code", "dept_population") == [
        ("E1", "75", None)
    ]
    assert "Populations are unavailable" in caplog.text


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    def run_backfill():
        offers.backfill_offer_runs(spark, awkward_dir, warehouse_dir=str(tmp_path))
        market = Warehouse.at(spark, str(tmp_path)).market
        return [
            rows(market.read(table)) for table in (JOB_OFFERS, SKILLS, JOB_OFFER_SKILLS)
        ]

    for first_rows, second_rows in zip(run_backfill(), run_backfill()):
        assert_same_rows(first_rows, second_rows)


@pytest.mark.parametrize(
    "load", [surveys.load_latest_survey, surveys.load_survey_archive]
)
def test_survey_load_fails_without_usable_file(spark, make_data, load):
    data_dir = make_data(
        landed_files=[("2024/draft.csv", "survey_archive", SURVEY_CSV)]
    )
    with pytest.raises(MissingInput, match="no usable survey_"):
        load(spark, data_dir)


def test_training_catalog_load_matches_brute_force(spark, data_dir):
    stored = {row["url"]: row for row in read_records(data_dir, "trainings")}
    cards = {
        url: [row[name] for name in trainings.CARD_COLUMNS]
        for url, row in stored.items()
    }
    stored_skills = brute_force.stored_training_skills(data_dir)
    crawled_skills = brute_force.crawled_training_skills(data_dir)
    expected = [
        (
            *card,
            stored[url]["provider"] if url in stored else "Example Courses",
            url,
            len(stored_skills.get(url, set()) | crawled_skills.get(url, set())),
        )
        for url, card in (
            cards | brute_force.filter_and_deduplicate_cards(data_dir)
        ).items()
    ]
    assert_same_rows(rows(trainings.load_training_catalog(spark, data_dir)), expected)


@pytest.fixture
def small_market(make_data):
    offer_specs = [
        ("97", OLD_TIMESTAMP),
        ("97", OLD_TIMESTAMP),
        ("75", CUTOFF),
        ("75", None),
        ("01", None),
    ]
    return make_data(
        departments=[("75", "Capitale", 100), ("01", "Ain", None)],
        skills=[(1, "Velmora", "unknown"), (2, "Plizo", "tool"), (3, "plizo", None)],
        job_offers=[
            {
                "id": offer_id,
                "external_id": f"E{offer_id}",
                "dept_code": dept_code,
                "published_at": published_at,
            }
            for offer_id, (dept_code, published_at) in enumerate(offer_specs)
        ],
        job_offer_skills=[
            (0, 1),
            (1, 1),
            (2, 1),
            (3, 2),
            (4, 2),
            (99, 2),
            (2, 3),
            (3, 3),
        ],
        survey_stats=[
            (1, 3, 2025, 30, 0.0),
            (2, 2, 2025, 20, 100000.0),
            (3, 3, 2024, 10, None),
        ],
    )


def test_retention_cutoff_depends_on_run_time_and_months(spark, small_market):
    retained_df = retention.purge_expired_offers(
        spark, small_market, run_time=datetime(2025, 8, 1), months=1
    )
    assert sorted(rows(retained_df, "external_id")) == [("E3",), ("E4",)]
    with pytest.raises(ValueError, match="negative"):
        retention.purge_expired_offers(spark, small_market, months=-1)


def test_merged_skills_keep_stats_of_lowest_skill_id(spark, small_market, tmp_path):
    market = Warehouse.at(spark, str(tmp_path)).market
    maintenance.merge_duplicate_skills(spark, small_market, warehouse_dir=str(tmp_path))
    merged_snapshot = market.snapshot()
    maintenance.merge_duplicate_skills(spark, small_market, warehouse_dir=str(tmp_path))

    stats = rows(
        merged_snapshot.read(SURVEY_STATS), "id", "skill_id", "year", "usage_count"
    )
    assert sorted(stats) == [(2, 2, 2025, 20), (3, 2, 2024, 10)]
    assert market.snapshot().version == merged_snapshot.version


def test_population_refresh_is_idempotent(spark, small_market, tmp_path):
    def refresh_populations():
        changed_df = maintenance.refresh_offer_populations(
            spark, small_market, warehouse_dir=str(tmp_path)
        )
        return sorted(rows(changed_df))

    assert refresh_populations() == [("E2", "75", None, 100), ("E3", "75", None, 100)]
    assert refresh_populations() == []
