"""Tests for the physical plan properties that jobs rely on for performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from talentlens.analytics.surveys import survey_schema_drift
from talentlens.jobs import get_all_jobs
from talentlens.operators.mentions import get_respondent_skills
from talentlens.schemas import LANDED_FILES
from talentlens.sources.inputs import TableInputs
from talentlens.sources.tables import Tables
from tests.support import make_arrow_table, physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, configured):
    """Return a function that builds a job's physical plan with auto-broadcast joins disabled."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )
    return lambda name: physical_plan(get_all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "tag_offer_skills",
            "struct<seq:bigint,id:string,intitule:string,description:string>",
        ),
        (
            "annualize_offer_salaries",
            "struct<seq:bigint,id:string,salaire:struct<libelle:string>>",
        ),
        ("market_top_skills", "ReadSchema: struct<id:bigint,dept_code:string>"),
        ("market_by_department", "ReadSchema: struct<dept_code:string>"),
        ("list_skills", "EqualTo(year,2025)"),
        ("search_jobs", "EqualTo(dept_code,75)"),
        ("extract_course_cards", "EqualTo(kind,listing)"),
    ],
)
def test_column_pruning_and_predicate_pushdown(plan_of, name, expected):
    assert expected in plan_of(name)


@pytest.mark.parametrize(
    "name", ["tag_offer_skills", "best_paid_offers", "extract_course_tags"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_search_avoids_global_sort(plan_of):
    plan = plan_of("search_jobs")
    assert plan.count("TakeOrderedAndProject") == 4
    assert "rangepartitioning" not in plan


def test_tagging_uses_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("tag_offer_skills")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_get_respondent_skills_does_not_shuffle_responses(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = physical_plan(
        get_respondent_skills(tables.survey_responses, tables.skill_aliases, [])
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["canonical"]


def test_survey_text_in_many_files_is_never_shuffled(spark, tmp_path):
    (tmp_path / "landed_files.parquet").mkdir()
    for i in range(2 * spark.sparkContext.defaultParallelism):
        arrow_table = make_arrow_table(
            LANDED_FILES, [(f"s{i:03}_2024", "survey_archive", "Country\nSud")]
        )
        pq.write_table(arrow_table, tmp_path / "landed_files.parquet" / f"{i}.parquet")

    records_df = TableInputs(spark, str(tmp_path)).survey("survey_archive").records
    assert "Exchange" not in physical_plan(records_df)
    shuffle_inputs = re.findall(
        r"Exchange \w+partitioning.*\n(.*)",
        physical_plan(survey_schema_drift(spark, str(tmp_path))),
    )
    assert shuffle_inputs and not re.search(
        r"\b(content|record|cells|header)#", "".join(shuffle_inputs)
    )
