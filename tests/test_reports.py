"""Tests for report parameters. Default results are compared with reference SQL elsewhere."""

import pytest

from talentlens.reports import offers, places, skills, surveys, trainings
from talentlens.sources.tables import Tables
from talentlens.schemas import MARKET_SUMMARY, SKILLS
from talentlens.warehouse.layout import Warehouse
from tests.support import rows, make_dataframe


@pytest.mark.parametrize("limit", [0, 201])
def test_search_rejects_out_of_range_limit(spark, awkward_dir, limit):
    with pytest.raises(ValueError, match="from 1 to 200"):
        offers.search_jobs(spark, awkward_dir, limit=limit)


def test_search_ignores_empty_filters(spark, awkward_dir):
    result_df = offers.search_jobs(spark, awkward_dir, skill="", department="", limit=2)
    assert (
        result_df.count() == 4 * len(set(rows(result_df, "rank", "external_id"))) == 8
    )


def test_wildcard_search_deduplicates_offers_but_not_trainings(spark, make_data):
    links = [(1, 1), (1, 2)]
    data_dir = make_data(
        skills=[(1, "Kyr#"), (2, "Kyr++")],
        job_offers=[(1, "E1")],
        job_offer_skills=links,
        trainings=[{"id": 1, "url": "u"}],
        training_skills=links,
    )
    assert (
        offers.search_jobs(spark, data_dir, skill="kyr%")
        .filter("request = 'skill'")
        .count()
        == 1
    )
    result_df = trainings.trainings_for_skill(spark, data_dir, pattern="kyr%")
    assert rows(result_df) == [(None, "", "", None, "", "u")] * 2


def test_get_skill_deduplicates_patterns(spark, awkward_dir):
    df = skills.get_skill(
        spark, awkward_dir, patterns=["l'orbek", "100\\%", "l'orbek", "none"]
    )
    assert sorted(rows(df, "pattern", "name")) == [
        ("100\\%", "100%"),
        ("l'orbek", "L'Orbek"),
    ]
    assert rows(skills.get_skill(spark, awkward_dir, patterns=[])) == []


@pytest.mark.parametrize("report", [offers.best_paid_offers, surveys.skill_trend])
def test_single_skill_report_filters_by_exact_name(spark, awkward_dir, report):
    assert set(rows(report(spark, awkward_dir, skill="plizo"), "skill")) == {("plizo",)}


def test_limit_is_applied_before_dropping_unknown_departments(spark, make_data):
    codes = ["97", "97", "97", "75", "75", "01"]
    data_dir = make_data(
        departments=[("75", "Capitale", 3_200_000), ("01", "Ain", 1)],
        job_offers=[
            {"id": i, "external_id": f"E{i}", "dept_code": code}
            for i, code in enumerate(codes)
        ],
    )
    result_df = places.market_by_department(spark, data_dir, limit=2)
    assert rows(result_df) == [("75", "Capitale", 3_200_000, 2, 0.62)]


def test_find_department_matches_exact_code(spark, awkward_dir):
    departments_df = Tables(spark, awkward_dir).departments
    assert rows(places.find_department(departments_df, "01")) == [
        ("01", "L'Ain", 1600000)
    ]
    assert rows(places.find_department(departments_df, "1")) == []


def test_empty_population_table_logs_warning(spark, make_data, caplog):
    assert rows(places.department_population_report(spark, make_data())) == []
    assert "population table is empty" in caplog.text


def test_skills_missing_from_stored_summary_sort_after_zero_counts(spark, tmp_path):
    with Warehouse.at(spark, str(tmp_path)).market.transaction() as txn:
        txn.append(SKILLS, make_dataframe(spark, SKILLS, [(1, "New"), (2, "Unwanted")]))
        txn.append(MARKET_SUMMARY, make_dataframe(spark, MARKET_SUMMARY, [(2, 0)]))
    result_df = skills.list_skills(spark, str(tmp_path), stored=True)
    assert rows(result_df, "name", "job_offer_count") == [("Unwanted", 0), ("New", 0)]
