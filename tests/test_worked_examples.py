"""Boundary cases for each job, checked against hand-calculated expected results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from talentlens.jobs import get_all_jobs
from tests.support import assert_same_rows, rows

START = datetime(2025, 1, 6)
ONE_MICROSECOND = timedelta(microseconds=1)
SKILLS = [(1, "a"), (2, "B"), (3, "C"), (4, "D")]
ALIASES = [("a", "A"), ("aa", "A"), ("b", "B")]


@pytest.fixture
def run(spark, make_data):
    """Return a function that runs a job by name on the given tables and collects its rows."""
    return lambda name, **tables: rows(get_all_jobs()[name](spark, make_data(**tables)))


def day(offset):
    return START + timedelta(days=offset)


def offers(columns, *values):
    """Build job offer rows with the given columns and sequential external IDs (E1, E2, ...)."""
    return [
        {
            "id": row_id,
            "external_id": f"E{row_id}",
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_id, row in enumerate(values, 1)
    ]


def links(*skill_ids):
    """Build bridge table rows from one string of single-digit skill IDs per offer or training."""
    return [
        (row_id, int(skill))
        for row_id, skills in enumerate(skill_ids, 1)
        for skill in skills
    ]


def sightings(columns, *values):
    defaults = {"fetched_at": START, "keyword": "k"}
    return [
        {
            "seq": seq,
            "id": f"E{seq}",
            **defaults,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for seq, row in enumerate(values, 1)
    ]


def responses(columns, *values):
    names = columns.replace("skills", "language_have_worked_with").replace(
        "pay", "converted_comp_yearly"
    )
    return [
        {
            "row_id": row_id,
            "survey_year": 2025,
            **dict(zip(names.split(), row, strict=True)),
        }
        for row_id, row in enumerate(values, 1)
    ]


REPOSTED_OFFERS = offers(
    "company title dept_code published_at",
    ("Acme", "Chef", "75", day(0)),
    (" ACME ", "chef", "75", day(30)),
    ("Acme", "Chef", "75", day(60)),
    ("Acme", "Chef", "75", day(90) + ONE_MICROSECOND),
    ("Acme", "Chef", "69", day(1)),
    ("Acme", " ", "75", day(1)),
    ("Acme", " ", "75", day(2)),
    ("Acme", "Chef", "75", None),
)


def test_repost_after_exactly_720_hours_continues_chain(run):
    chain = [("E1", "E1", 0, 3), ("E2", "E1", 1, 3), ("E3", "E1", 2, 3)]
    singletons = [(f"E{offer_id}", f"E{offer_id}", 0, 1) for offer_id in range(4, 9)]
    assert_same_rows(
        run("offer_repost_chains", job_offers=REPOSTED_OFFERS), chain + singletons
    )


def test_repost_chain_counts_as_one_vacancy(run):
    tables = {
        "job_offers": REPOSTED_OFFERS,
        "skills": SKILLS,
        "job_offer_skills": links("12", "1", "1", "1"),
    }
    assert_same_rows(
        run("vacancy_skill_demand", **tables), [("a", 4, 2, 0.5), ("B", 1, 1, 0.0)]
    )


def test_reverting_to_previous_values_creates_new_version(run):
    records = [
        (1, "x", day(0), "A"),
        (2, "x", day(1), "A"),
        (3, "x", day(3), "A"),
        (4, "x", day(2), None),
    ]
    feed = sightings(
        "seq id fetched_at intitule", *records, records[0], (5, "", day(0), "A")
    )
    expected = [
        ("x", 1, "A", None, None, None, day(0), day(2), 2),
        ("x", 2, None, None, None, None, day(2), day(3), 1),
        ("x", 3, "A", None, None, None, day(3), None, 1),
    ]
    assert_same_rows(run("offer_change_history", raw_offers=feed), expected)


def test_late_row_merges_two_listing_sessions(run):
    feed = sightings(
        "id fetched_at keyword",
        ("x", day(0), "k"),
        ("x", day(14), "k"),
        ("x", day(21) + ONE_MICROSECOND, "k"),
        ("X", day(7), "k"),
        ("x", day(7), "other"),
    )
    expected = [
        ("x", day(0), day(14), 3, 2),
        ("x", day(21) + ONE_MICROSECOND, day(21) + ONE_MICROSECOND, 1, 1),
        ("X", day(7), day(7), 1, 1),
    ]
    assert_same_rows(run("stream_offer_listing_spells", raw_offers=feed), expected)


def test_sliding_window_start_is_inclusive(run):
    feed = sightings(
        "seq lieu_travail", *[(1, {"commune": "2A004"})] * 2, (2, {"commune": ""})
    )
    actual = run(
        "stream_department_activity",
        raw_offers=feed,
        departments=[("2A", "Sud", 500_000)],
    )
    assert_same_rows(
        actual, [(day(-offset).date(), "2A", 1, 2.0) for offset in range(7)]
    )


def test_daily_demand_counts_each_offer_once_per_day_and_skill(run):
    feed = sightings(
        "id fetched_at intitule",
        ("x", day(0), "a aa"),
        ("x", day(1) - ONE_MICROSECOND, "a b"),
        ("x", day(1), "b"),
    )
    expected = [
        (date(2025, 1, 6), "A", 1),
        (date(2025, 1, 6), "B", 1),
        (date(2025, 1, 7), "B", 1),
    ]
    assert_same_rows(
        run("stream_daily_skill_demand", raw_offers=feed, skill_aliases=ALIASES),
        expected,
    )


def test_feed_health(run):
    feed = sightings(
        "seq keyword fetched_at id",
        *[(1, "k", day(1), "x")] * 2,
        (2, "k", day(1), "y"),
        (3, "other", day(0), "x"),
        (4, "other", day(0), None),
    )
    expected = [
        ("k", day(1).date(), 2, 1, 2, 1, 1, 0),
        ("other", day(0).date(), 2, 0, 1, 1, 0, 2),
    ]
    assert_same_rows(run("offer_feed_health", raw_offers=feed), expected)


def test_cube_distinguishes_null_dimensions_from_totals(run):
    job_offers = offers(
        "dept_code company salary_min salary_max",
        ("75", "x", 10_000, 10_001),
        (None, "X", 9_999, 20_000),
    )
    expected = [
        *((grain, "75", None, None, 1, 1, 1, 10_000.5) for grain in range(4)),
        *((grain, None, None, None, 1, 1, 0, None) for grain in range(4)),
        *((grain, None, None, None, 2, 2, 1, 10_000.5) for grain in range(4, 8)),
    ]
    assert_same_rows(run("offer_market_cube", job_offers=job_offers), expected)


def test_detects_one_violation_per_constraint(run):
    limits = {
        "departments": {"dep": 10, "nom": 100},
        "skills": {"name": 100, "category": 50},
        "job_offers": {
            "dept_code": 10,
            "external_id": 50,
            "contract_type": 50,
            "source": 50,
        }
        | {"title": 255, "company": 255, "location": 255},
        "trainings": {
            "domain": 100,
            "level": 100,
            "provider": 100,
            "title": 255,
            "url": 500,
        },
    }
    # Two duplicate rows at the length limits, one row just over them, and one row of nulls.
    tables = {
        table: [
            *(
                {"id": 1}
                | {name: "😀" * (limit + extra) for name, limit in columns.items()}
                for extra in (0, 0, 1)
            ),
            {"id": 1},
        ]
        for table, columns in limits.items()
    }
    skill_links = [(1, 1), (1, 1), (9, 1), (1, 9)]
    survey_stats = [(1, 1, 2025), (2, 1, 2025), (3, 9, None)]
    actual = run(
        "check_warehouse_constraints",
        **tables,
        job_offer_skills=skill_links,
        training_skills=skill_links,
        survey_stats=survey_stats,
    )
    rule_columns = {
        "unique": "skills.name job_offers.external_id trainings.url departments.dep "
        "survey_stats.skill_id+year job_offer_skills.job_offer_id+skill_id "
        "training_skills.training_id+skill_id",
        "not_null": "skills.name survey_stats.year departments.nom",
        "foreign_key": "job_offer_skills.job_offer_id job_offer_skills.skill_id "
        "training_skills.training_id training_skills.skill_id survey_stats.skill_id",
        "length": " ".join(
            f"{table}.{name}" for table in limits for name in limits[table]
        ),
    }
    assert len(actual) == 31
    assert_same_rows(
        actual,
        [
            (rule, name, 1)
            for rule in rule_columns
            for name in rule_columns[rule].split()
        ],
    )


def test_six_month_windows_are_anchored_to_latest_month(run):
    cutoff = datetime(2025, 1, 1)
    dates = [
        datetime(2025, 6, 2),
        *[cutoff] * 3,
        *[cutoff - ONE_MICROSECOND] * 4,
        datetime(2024, 6, 30),
        None,
    ]
    actual = run(
        "rising_skills",
        job_offers=offers("published_at", *zip(dates)),
        skills=SKILLS,
        job_offer_skills=links(*["13"] * 4, *["23"] * 4, "4", "4"),
    )
    expected = [
        ("a", 4, 0, sqrt(8), "rising"),
        ("B", 0, 4, -sqrt(8), "falling"),
        ("C", 4, 4, None, "steady"),
    ]
    assert_same_rows(actual, expected)


def test_monthly_demand_fills_gaps(run):
    dates = [datetime(2024, 1, 31), datetime(2024, 1, 1), datetime(2025, 1, 9), None]
    actual = run(
        "monthly_skill_demand",
        job_offers=offers("published_at", *zip(dates)),
        skills=SKILLS,
        job_offer_skills=links("1", "", "", "2"),
    )
    expected = [
        ("a", date(2024, 1, 1), 1, 0.5, 1.0, None),
        ("a", date(2024, 2, 1), 0, None, 1 / 2, None),
        ("a", date(2024, 3, 1), 0, None, 1 / 3, None),
        *(("a", date(2024, month, 1), 0, None, 0.0, None) for month in range(4, 13)),
        ("a", date(2025, 1, 1), 0, 0.0, 0.0, -1),
    ]
    assert_same_rows(actual, expected)


def test_schema_drift_counts_header_only_files(run):
    landed_files = [
        ("now.csv", "survey_latest", '﻿Old,New\nNA,"a\nb"\nna\n'),
        ("s_2021.csv", "survey_archive", "Old,old\n"),
        ("2020/s.csv", "survey_archive", "Old\nx\n"),
    ]
    expected = [
        ("Old", 2021, 2025, 2, 2, True, 2, 1),
        ("New", 2025, 2025, 1, 1, False, 2, 1),
        ("old", 2021, 2021, 1, 1, False, 0, 0),
    ]
    assert_same_rows(run("survey_schema_drift", landed_files=landed_files), expected)


def test_market_summary_breaks_ties_and_does_not_fall_back_to_second_department(run):
    actual = run(
        "market_top_skills",
        skills=SKILLS,
        job_offers=offers("dept_code", *zip(["75", "2A", "97", "97"])),
        job_offer_skills=[*links("12", "1", "2", "2"), (99, 1)],
        departments=[("75", "Ville", 9), ("2A", "Sud", None)],
        survey_stats=[
            (1, 1, 2025, None, 100.0),
            (2, 2, 2025, 7, 0.0),
            (3, 2, 2024, 8, 5.0),
        ],
        training_skills=[(99, 2)],
    )
    assert actual == [
        ("B", "", 3, 7, None, 1, None, None, None),
        ("a", "", 3, 0, 92.0, 0, "2A", "Sud", None),
    ]


def test_departments_are_filtered_after_top_twenty_limit(run):
    codes = [f"{number:02}" for number in range(1, 22)]
    departments = [
        ("01", "Un", 8_000_000),
        ("02", "Vide", 0),
        ("20", "Vingt", 1_000_000),
        ("21", "Hors", 5),
    ]
    actual = run(
        "market_by_department",
        job_offers=offers("dept_code", *zip(codes)),
        departments=departments,
    )
    assert actual == [
        ("01", "Un", 8_000_000, 1, 0.12),
        ("20", "Vingt", 1_000_000, 1, 1.0),
    ]


def test_location_density_rounds_half_up_and_sorts_nulls_last(run):
    job_offers = offers(
        "dept_code location dept_population",
        (None, "x", 0),
        ("75", "ville", 4_000_000),
        ("75", "VILLE", 4_000_000),
        ("75", "VILLE", None),
    )
    expected = [
        ("75", "VILLE", 4_000_000, 1, 0.3),
        ("75", "ville", 4_000_000, 1, 0.3),
        (None, "x", 0, 1, None),
    ]
    assert run("location_density", job_offers=job_offers) == expected


def test_salary_ties_are_ordered_lexicographically_by_external_id(run):
    job_offers = offers("salary_min", *zip([5] * 11 + [None]))
    actual = run(
        "best_paid_offers",
        job_offers=job_offers,
        skills=SKILLS,
        job_offer_skills=links(*["19"] * 12),
    )
    ranked_ids = [1, 10, 11, 2, 3, 4, 5, 6, 7, 8]
    assert_same_rows(
        [row[:3] for row in actual],
        [("a", rank, f"E{n}") for rank, n in enumerate(ranked_ids, 1)],
    )


def test_skills_are_ranked_by_rounded_salary(run):
    job_offers = offers(
        "salary_min salary_max", *[(3, 2)] * 3, *[(3, 3)] * 3, (9, None)
    )
    skill_links = links("23", "23", "2", "1", "1", "1", "3")
    actual = run(
        "best_paid_skills",
        job_offers=job_offers,
        skills=SKILLS,
        job_offer_skills=skill_links,
    )
    assert actual == [("B", 3, 3), ("a", 3, 3)]


def test_demand_counts_distinct_offers_including_orphaned_links(run):
    actual = run(
        "most_demanded_skills", skills=SKILLS, job_offer_skills=links("1123", "39")
    )
    assert actual == [("C", None, 2), ("B", None, 1), ("a", None, 1)]


def test_null_usage_sorts_first(run):
    survey_stats = [
        (1, 1, 2025, 5, 2.5),
        (2, 2, 2025, 5, 0.0),
        (3, 3, 2025, None, None),
        (4, 9, 2025, 8, 1.0),
    ]
    actual = run("top_survey_skills", skills=SKILLS, survey_stats=survey_stats)
    assert actual == [
        ("C", None, 2025, None, None),
        ("B", None, 2025, 5, 0.0),
        ("a", None, 2025, 5, 3.0),
    ]


def test_supply_gaps_compare_shares(run):
    actual = run(
        "skill_supply_gap",
        skills=SKILLS[:3],
        job_offer_skills=links("12", "1", "19"),
        training_skills=links("13"),
        survey_stats=[(1, 1, 2025, 1), (2, 2, 2025, 3), (3, 3, 2024, 9)],
    )
    expected = [
        ("a", 3, 1, 1, 3.0, 1.5, False),
        ("B", 1, 0, 3, 1 / 3, None, True),
        ("C", 0, 1, 0, None, 0.0, False),
    ]
    assert_same_rows(actual, expected)


def test_alias_audit_finds_redundant_and_unmatchable_entries(run):
    actual = run(
        "alias_usage_audit",
        skill_aliases=[("a", "A"), ("a b", "A"), ("a.b", "A")],
        raw_offers=sightings("intitule description", ("A", "bis"), ("a.b", None)),
        survey_responses=responses("skills", ("a.b; A.B",)),
    )
    expected = [
        ("a", "A", True, 2, 1, 0),
        ("a b", "A", True, 1, 0, 0),
        ("a.b", "A", False, 0, 0, 2),
    ]
    assert_same_rows(actual, expected)


def test_alias_suggestions_enforce_min_length_and_max_edit_distance(run):
    actual = run(
        "suggest_aliases",
        skill_aliases=[("plizo", "P"), ("plaza", "Z")],
        survey_responses=responses("skills", ("pliza;PLIZA;lpizo;pliz;lpioz;plizo",)),
    )
    assert_same_rows(
        actual, [("pliza", "plaza", "Z", 1, 2), ("lpizo", "plizo", "P", 2, 1)]
    )


def test_skill_candidates_require_three_offers_and_three_respondents(run):
    actual = run(
        "mine_skill_candidates",
        skill_aliases=ALIASES,
        raw_offers=sightings(
            "intitule", *zip(["neo neo xy duo a", "(neo) xy duo", "NEO xy"])
        ),
        survey_responses=responses("skills", *[("neo;neo;xy;duo",)] * 3),
    )
    assert actual == [("neo", 3, 2, 3)]


def test_frequent_unmatched_answers_exclude_na_and_empty_values(run):
    survey_rows = responses(
        "skills", (";".join(["x"] * 298 + ["y", "Y ", "z", "a", "NA", ""]),)
    )
    actual = run(
        "approx_frequent_unmatched", skill_aliases=ALIASES, survey_responses=survey_rows
    )
    assert_same_rows(actual, [("x", 298, 301), ("y", 2, 301)])


def test_company_profiles_group_by_exact_name(run):
    job_offers = offers(
        "company dept_code contract_type published_at",
        ("Acme", "75", "CDI", day(1)),
        ("Acme", None, "cdi", None),
        ("ACME", None, None, None),
        (None, "75", "CDI", day(0)),
    )
    actual = run(
        "company_hiring_profile",
        job_offers=job_offers,
        skills=SKILLS,
        job_offer_skills=links("1", "29"),
    )
    expected = [
        ("Acme", 2, 1, day(1), day(1), 0.5, 2, "B"),
        ("ACME", 1, 0, None, None, 0.0, 0, None),
    ]
    assert_same_rows(actual, expected)


def test_fuzzy_matching_applies_only_to_long_company_names(run):
    matched = ["Nord-Data SAS", "norddate", "Norddates"]
    unmatched = ["Sudcode", "Sudcoda", "SAS", "sarl"]
    job_offers = offers("company", *zip([*matched, "norddate", *unmatched]))
    expected = [(name, "norddate", 3, 4) for name in matched] + [
        (name, name, 1, 1) for name in unmatched
    ]
    assert_same_rows(run("resolve_company_names", job_offers=job_offers), expected)


def test_specialization_requires_three_offers(run):
    actual = run(
        "department_skill_specialization",
        job_offers=offers("dept_code", *zip(["97"] * 3 + ["75"] * 2 + [None])),
        skills=SKILLS,
        job_offer_skills=links("12", "1", "1", "12", "2", "1"),
    )
    assert_same_rows(actual, [("97", None, 1, "a", 3, 3 * 7 / (4 * 4))])


def test_towns_use_most_frequent_label(run):
    towns = [
        ("75001", "ville"),
        ("75001", "Ville"),
        ("75001", None),
        ("75002", None),
        ("", "x"),
    ]
    feed = sightings(
        "lieu_travail",
        *(({"commune": code, "libelle": label},) for code, label in towns),
    )
    actual = run("offers_by_town", raw_offers=feed, departments=[("75", "Centre", 1)])
    expected = [
        ("75001", "Ville", 2, "75", "Centre", 3, 0.75),
        ("75002", None, 0, "75", "Centre", 1, 0.25),
    ]
    assert_same_rows(actual, expected)


TRAINING_TABLES = {
    "skills": SKILLS,
    "job_offers": offers("", *[()] * 4),
    "job_offer_skills": links("123", "3", "4", "9"),
    "trainings": [
        {"id": row_id, "url": url, "duration_months": months}
        for row_id, (url, months) in enumerate(
            [("a", None), ("c", 9), ("b", 9), ("d", 1)], 1
        )
    ],
    "training_skills": links("12", "12", "12", "3", "1234"),
}


def test_training_match_breaks_ties_by_duration_then_url(run):
    expected = [("E1", 3, "b", 2), ("E2", 1, "d", 1), ("E3", 1, None, 0)]
    assert_same_rows(run("match_offers_to_trainings", **TRAINING_TABLES), expected)


def test_cover_plan_stops_at_zero_marginal_gain(run):
    expected = [(1, "d", None, 2, 0.4), (2, "b", None, 2, 0.8)]
    assert_same_rows(run("training_cover_plan", **TRAINING_TABLES), expected)


def test_cooccurrence_requires_three_shared_offers(run):
    actual = run(
        "skill_cooccurrence",
        skills=SKILLS,
        job_offer_skills=links("123", "123", "12", "1", "4", "9"),
    )
    assert_same_rows(actual, [("B", "a", 3, 4, 3, 1.25, 0.75)])


def test_skill_family_ten_percent_overlap_threshold_is_inclusive(run):
    skill_links = links(*["12"] * 3, *["1"] * 27, *["34"] * 3, *["3"] * 28)
    expected = [("a", "B", 2), ("B", "B", 2), ("C", "C", 1), ("D", "D", 1)]
    assert_same_rows(
        run("skill_families", skills=SKILLS, job_offer_skills=skill_links), expected
    )


def test_frequent_skill_stacks_require_five_offers(run):
    actual = run(
        "frequent_skill_stacks",
        skills=SKILLS,
        job_offer_skills=links(*["1234"] * 4, "123", "12", "9"),
    )
    expected = [
        ("B;a", 2, 6, 1.0),
        ("B;C", 2, 5, 5 / 6),
        ("C;a", 2, 5, 5 / 6),
        ("B;C;a", 3, 5, 5 / 6),
    ]
    assert_same_rows(actual, expected)


def test_quartiles_are_interpolated(run):
    salary_ranges = [
        (10_000, 10_000),
        (20_000, 20_000),
        (10_000, 30_000),
        (50_000, 50_000),
        (30_000, 20_000),
    ]
    actual = run(
        "skill_salary_benchmark",
        job_offers=offers("salary_min salary_max", *salary_ranges),
        skills=SKILLS,
        job_offer_skills=links("12", "12", "1", "1", "12"),
        survey_stats=[(1, 1, 2025, 1, 10_000.0)],
    )
    assert_same_rows(
        actual, [("a", 4, 17_500.0, 20_000.0, 27_500.0, 9_200.0, 200 / 92)]
    )


def test_experience_bands(run):
    answers = [
        ("6", "1e1"),
        ("10", "20"),
        ("007", "40"),
        ("9", "130"),
        ("8", "0"),
        ("11", "5"),
        ("6 ans", "5"),
    ]
    survey_rows = responses(
        "skills years_code pay", *(("a;aa", *answer) for answer in answers)
    )
    actual = run(
        "survey_pay_by_experience", survey_responses=survey_rows, skill_aliases=ALIASES
    )
    assert_same_rows(actual, [("A", 2025, "6-10", 4, 30.0, 50.0)])


def test_share_trend_looks_back_exactly_one_year(run):
    survey_rows = responses(
        "survey_year skills", (2022, "b"), (2023, "a"), (2024, "a;aa;b"), (2024, None)
    )
    expected = [
        ("B", 2022, 1, 1, 1.0, None, 1),
        ("A", 2023, 1, 1, 1.0, None, 1),
        ("A", 2024, 2, 1, 0.5, 1.0, 1),
        ("B", 2024, 1, 1, 0.5, None, 1),
    ]
    assert_same_rows(
        run("survey_share_trend", survey_responses=survey_rows, skill_aliases=ALIASES),
        expected,
    )


def test_mentions_keep_empty_items(run):
    survey_rows = responses("skills pay", (" AA;NA;", "1.2e5"))
    actual = run(
        "survey_skill_mentions", survey_responses=survey_rows, skill_aliases=ALIASES
    )
    items = [(0, "aa", "A"), (1, "na", None), (2, "", None)]
    assert_same_rows(
        actual, [(1, 2025, "language", *item, 120_000.0) for item in items]
    )


def test_duplicate_responses_reference_first_occurrence(run):
    survey_rows = responses(
        "survey_year skills",
        (2025, "a"),
        (2024, "a"),
        (2025, "A"),
        (2025, "a"),
        (2025, "a"),
    )
    assert_same_rows(
        run("resent_survey_responses", survey_responses=survey_rows),
        [(4, 2025, 1), (5, 2025, 1)],
    )


def test_untagged_status_uses_only_first_record_per_offer(run):
    feed = sightings("id intitule", ("x", None), ("x", "a"), ("y", "b"), ("", "rien"))
    assert run("list_untagged_offers", raw_offers=feed, skill_aliases=ALIASES) == [
        ("x", "")
    ]


def test_preview_returns_parsed_offer_fields(spark, make_data):
    salary = {"libelle": "Annuel de 41000.9 Euros à 46000.0 Euros"}
    feed = sightings(
        "salaire lieu_travail date_creation",
        (salary, {"commune": "2A004"}, "2025-01-06T00:00:00+02:00"),
    )
    data_dir = make_data(raw_offers=feed, departments=[("2A", "Sud", 7)])
    preview = get_all_jobs()["preview_offer_fields"](spark, data_dir)
    actual = rows(
        preview,
        "title",
        "salary_min",
        "salary_max",
        "dept_code",
        "dept_population",
        "published_at",
    )
    assert actual == [("", 41_000, 46_000, "2A", 7, START)]
