"""End-to-end tests for the warehouse refresh: results, metrics, logs, reruns and restarts."""

import pytest

from talentlens.plans import refresh
from talentlens.reports.skills import list_skills
from talentlens.schemas import (
    LATEST_SURVEY_QUESTIONS,
    RAW_OFFERS,
    SKILL_QUESTIONS,
)
from talentlens.sources.inputs import MissingInput
from tests import brute_force
from tests.support import read_records, rows, run_reference_sql, write_tables


def _read_landed_batch(data_dir, staging_dir):
    """Return the landed offer count, the first title per offer ID and the (ID, skill) tags."""
    landed = sorted(
        run_reference_sql("ingest_offer_files", data_dir)[1], key=lambda row: row[:2]
    )
    first_by_id = {
        row[2]: (0, None, None, *row[2:5]) for row in reversed(landed) if row[2]
    }
    inputs = {
        RAW_OFFERS.name: first_by_id.values(),
        "skill_aliases": read_records(data_dir, "skill_aliases"),
    }
    tags = run_reference_sql("tag_offer_skills", write_tables(staging_dir, **inputs))[1]
    return (
        len(landed),
        {offer_id: row[4] or "" for offer_id, row in first_by_id.items()},
        tags,
    )


def _get_unknown_answers(data_dir, kind, questions):
    """Return (year, header, cell, token) for each answer matching no alias, in question order."""
    aliases = brute_force.dictionary(data_dir)
    files = list(brute_force.read_survey_records(data_dir, kind))
    return [
        (year, header, record[header], token)
        for header in map(SKILL_QUESTIONS.get, questions)
        for _, year, records in files
        for record in records
        for token in brute_force.split_answer_tokens(record.get(header) or None)
        if token not in aliases
    ]


def _build_unmatched_log(data_dir, titles, tags):
    aliases = brute_force.dictionary(data_dir)
    tagged = dict(tags)
    latest = _get_unknown_answers(data_dir, "survey_latest", LATEST_SURVEY_QUESTIONS)
    archive = _get_unknown_answers(data_dir, "survey_archive", SKILL_QUESTIONS)
    first_header_by_token = {
        token: header
        for _, header, cell, token in reversed(latest)
        if token and cell != "NA"
    }
    pages = brute_force.tags_by_url(data_dir).values()
    return [
        *(
            ("offers", offer_id, title)
            for offer_id, title in titles.items()
            if offer_id not in tagged
        ),
        *(
            ("survey_latest", header, token)
            for token, header in first_header_by_token.items()
        ),
        *{("survey_archive", str(year), token) for year, _, _, token in archive},
        *(
            ("trainings", slug, tag)
            for slug, page_tags in pages
            for tag in page_tags
            if tag.lower() not in aliases
        ),
    ]


def test_restart_loads_newly_landed_files(spark, make_data, tmp_path):
    def make_offer_file(name):
        return name, "offers", f'{{"resultats": [{{"id": "{name}", "intitule": "a"}}]}}'

    def make_input_dir(*files):
        return make_data(landed_files=files, skill_aliases=[("a", "A")])

    root = str(tmp_path)
    with pytest.raises(MissingInput):
        refresh.refresh_warehouse(
            spark, make_input_dir(make_offer_file("E1")), warehouse_dir=root
        )

    survey_files = [
        (f"{kind}_2025", kind, "Country\nSud")
        for kind in ("survey_latest", "survey_archive")
    ]
    updated_dir = make_input_dir(
        make_offer_file("E1"), make_offer_file("E2"), *survey_files
    )
    assert ("offers", "unique", 2) in rows(
        refresh.load_metrics(spark, updated_dir, warehouse_dir=root)
    )
    assert rows(list_skills(spark, root, stored=True), "name", "job_offer_count") == [
        ("A", 2)
    ]


def test_plan_steps_filters_by_stage_and_source():
    assert refresh.plan_steps() == [*refresh.SOURCES, "summary"]
    assert refresh.plan_steps("extract", "offers") == ["offers"]
    assert refresh.plan_steps("all", "trainings") == ["trainings", "summary"]
    assert refresh.plan_steps("transform") == ["summary"]
    with pytest.raises(ValueError, match="stage"):
        refresh.plan_steps("load")
    with pytest.raises(ValueError, match="source"):
        refresh.plan_steps("all", "radio")
