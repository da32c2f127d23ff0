"""Tests for model accuracy on held-out rows, data leakage and invariance to irrelevant inputs."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from talentlens.models import (
    ambiguity,
    categories,
    forecast,
    pay,
    profiles,
    recommendations,
    themes,
)
from talentlens.models.ridge import fit_ridge
from talentlens.operators.sizing import create_local_dataframe
from tests import awkward, brute_force
from tests.support import assert_same_rows, read_records, rows

JULY = datetime(2025, 7, 1)


def solve_ridge_weights(examples, penalty):
    """Solve the ridge normal equations for (features, label) pairs; the intercept is unpenalized."""
    feature_names = sorted({name for features, _ in examples for name in features})
    design = np.array(
        [[name in features for name in feature_names] for features, _ in examples],
        dtype=float,
    )
    design -= design.mean(axis=0)
    labels = np.array([label for _, label in examples])
    weights = (
        np.linalg.pinv(design.T @ design + penalty * np.eye(len(feature_names)))
        @ design.T
        @ labels
    )
    return dict(zip(feature_names, weights.tolist()))


@pytest.mark.parametrize("max_direct_traits", [100, 0], ids=["direct", "iterative"])
def test_ridge_solvers_match_closed_form_solution(spark, max_direct_traits):
    rng = random.Random(1)
    examples = [
        (["all", *rng.sample("abcd", rng.randint(0, 3))], rng.gauss(9, 3))
        for _ in range(40)
    ]
    train_df = create_local_dataframe(
        spark, examples, "traits array<string>, label double"
    ).coalesce(1)
    model = fit_ridge(train_df, 10, max_direct_traits=max_direct_traits)
    assert model.weights == pytest.approx(solve_ridge_weights(examples, 10), abs=1e-6)


def test_salary_premiums_match_ridge_solution(spark, data_dir):
    examples, user_counts = [], Counter()
    for respondent in brute_force.respondents(data_dir):
        if (
            1000
            <= (salary := brute_force.annual_salary_usd(respondent) or 0)
            <= 1000000
        ):
            covariates = {
                f"in {respondent['survey_year']}",
                f"from {respondent['country']!r}",
            }
            examples.append(({*respondent["skills"], *covariates}, math.log(salary)))
            user_counts.update(respondent["skills"])
    weights = solve_ridge_weights(examples, 10)
    expected = [
        (skill, count, math.exp(weights[skill])) for skill, count in user_counts.items()
    ]
    assert_same_rows(rows(pay.skill_salary_premiums(spark, data_dir)), expected)


def salary_label(offer):
    low = offer["salary_min"] or 0
    high = offer["salary_max"] or 0
    return (low + high) / 2 if 10000 <= low <= high else None


def is_salary_example(offer):
    return salary_label(offer) is not None and (offer["published_at"] or JULY) < JULY


def test_salary_predictions_beat_median_baseline_on_held_out_offers(spark, sample_dir):
    offers = read_records(sample_dir, "job_offers")
    median = statistics.median(map(salary_label, filter(is_salary_example, offers)))

    predictions = rows(pay.predict_offer_salary(spark, sample_dir))

    held_out = itertools.filterfalse(is_salary_example, offers)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(row["external_id"], salary_label(row)) for row in held_out],
    )
    errors = [
        (abs(actual - predicted), abs(actual - median))
        for _, actual, predicted in predictions
        if actual
    ]
    assert sum(model_error for model_error, _ in errors) <= 0.8 * sum(
        baseline_error for _, baseline_error in errors
    )


def test_salary_predictions_have_no_target_leakage(spark, awkward_dir, make_data):
    tables = awkward.tables()
    for offer in itertools.filterfalse(is_salary_example, tables["job_offers"]):
        offer.update(salary_min=None, salary_max=None)
    with_labels, without_labels = (
        dict(
            rows(
                pay.predict_offer_salary(spark, input_dir),
                "external_id",
                "predicted_salary",
            )
        )
        for input_dir in (awkward_dir, make_data(**tables))
    )
    assert all(0 < predicted < math.inf for predicted in with_labels.values())
    assert without_labels == pytest.approx(with_labels)


@pytest.mark.parametrize(
    ("published_at", "estimate"), [(JULY, None), (datetime(2025, 1, 1), 40000.0)]
)
def test_salary_predictions_with_zero_or_one_training_row(
    spark, make_data, published_at, estimate
):
    example = {"id": 1, "external_id": "E1", "salary_min": 40000, "salary_max": 40000}
    data_dir = make_data(
        job_offers=[example | {"published_at": published_at}, (2, "E2")]
    )
    result_df = pay.predict_offer_salary(spark, data_dir).filter("external_id = 'E2'")
    assert_same_rows(rows(result_df), [("E2", None, estimate)])


def test_category_predictions_meet_accuracy_threshold(spark, sample_dir):
    predictions = rows(categories.predict_skill_category(spark, sample_dir))
    labelled = [(label, predicted) for _, label, predicted in predictions if label]
    assert len(predictions) == len(read_records(sample_dir, "skills"))
    assert {predicted for _, _, predicted in predictions} <= {
        label for label, _ in labelled
    }
    assert sum(label == predicted for label, predicted in labelled) >= 0.6 * len(
        labelled
    )


def test_category_predictions_have_no_target_leakage(spark, make_data):
    skills = [(1, "Labelled", "tool"), (2, "Companion", "unknown"), (3, "Unused", None)]
    data_dir = make_data(skills=skills, job_offer_skills=[(1, 1), (1, 2)])
    expected = [
        ("Labelled", "tool", None),
        ("Companion", None, "tool"),
        ("Unused", None, "tool"),
    ]
    assert_same_rows(rows(categories.predict_skill_category(spark, data_dir)), expected)


def test_profile_distances_are_measured_from_cluster_centroids(spark, data_dir):
    skills_by_id = {
        row["row_id"]: row["skills"]
        for row in brute_force.respondents(data_dir)
        if row["skills"]
    }
    skill_names = sorted(set().union(*skills_by_id.values()))

    row_ids, counts, clusters, distances = zip(
        *rows(profiles.cluster_developer_profiles(spark, data_dir))
    )

    vectors = np.array(
        [[name in skills_by_id[row_id] for name in skill_names] for row_id in row_ids],
        dtype=float,
    )
    centroids = np.array(
        [vectors[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(8)]
    )
    assert sorted(row_ids) == sorted(skills_by_id)
    assert list(counts) == vectors.sum(axis=1).tolist()
    assert distances == pytest.approx(
        ((vectors - centroids[list(clusters)]) ** 2).sum(axis=1)
    )
    assert len(np.unique(np.c_[vectors, clusters], axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    assert sum(distances) <= 0.93 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    respondents = brute_force.respondents(sample_dir)
    user_counts = Counter(
        skill
        for row in respondents
        if row["survey_year"] < 2025
        for skill in row["skills"]
    )
    ranked_skills = sorted(user_counts, key=lambda skill: (-user_counts[skill], skill))
    test_rows = [
        row
        for row in respondents
        if row["survey_year"] == 2025 and len(row["skills"]) > 1
    ]

    rankings = defaultdict(dict)
    for row_id, held_out, rank, skill in rows(
        recommendations.recommend_next_skills(spark, sample_dir)
    ):
        rankings[row_id, held_out][skill] = rank

    hits = baseline_hits = 0
    for row in test_rows:
        held_out = row["skills"][row["row_id"] % len(row["skills"])]
        candidates = [
            skill
            for skill in ranked_skills
            if skill == held_out or skill not in row["skills"]
        ]
        recommended = rankings[row["row_id"], held_out]
        assert sorted(recommended.values()) == [1, 2, 3, 4, 5]
        assert set(recommended) <= set(candidates)
        hits += held_out in recommended
        baseline_hits += held_out in candidates[:5]
    assert len(rankings) == len(test_rows)
    assert hits >= 1.5 * baseline_hits


def test_only_skills_from_training_years_are_recommended(spark, make_data):
    answers = [(1, 2024, "a;b"), (-4, 2025, "a;b;c"), (3, 2025, "c"), (4, 2026, "a;d")]
    data_dir = make_data(
        skill_aliases=[(letter, letter) for letter in "abcd"],
        survey_responses=[
            {
                "row_id": row_id,
                "survey_year": year,
                "language_have_worked_with": languages,
            }
            for row_id, year, languages in [*answers, (5, 2025, "b;c")]
        ],
    )
    assert rows(recommendations.recommend_next_skills(spark, data_dir)) == [
        (5, "c", 1, "a")
    ]


def test_recommender_handles_thousands_of_rare_skills(spark):
    train_df = spark.range(2100).selectExpr(
        "array(concat('a', id), concat('b', id)) AS skills"
    )
    all_skills = [f"{prefix}{i}" for prefix in "ab" for i in range(2100)]
    queries = [(1, ["a2099"]), (2, all_skills[11:]), (3, ["unknown"])]
    queries_df = create_local_dataframe(
        spark, queries, "row_id bigint, skills array<string>"
    )

    actual = rows(
        recommendations.recommend(
            recommendations.fit_recommender(train_df), queries_df, 5
        )
    )

    assert Counter(row_id for row_id, _, _ in actual) == {1: 5, 2: 5, 3: 5}
    assert (1, 1, "b2099") in actual
    assert {skill for row_id, _, skill in actual if row_id == 2} < set(all_skills[:11])


def test_forecasts_beat_historical_mean_baseline(spark, large_sample_dir):
    monthly_counts = Counter()
    train_counts = Counter()
    for offer in brute_force.offers_with_skills(large_sample_dir):
        if published := offer["published_at"]:
            monthly_counts.update(
                (skill, published.date().replace(day=1)) for skill in offer["skills"]
            )
            train_counts.update(
                offer["skills"] if datetime(2024, 1, 1) <= published < JULY else ()
            )

    forecasts = rows(forecast.forecast_skill_demand(spark, large_sample_dir))

    expected_keys = itertools.product(
        train_counts, [date(2025, month, 1) for month in (7, 8, 9)]
    )
    assert sorted(row[:3] for row in forecasts) == sorted(
        (*key, monthly_counts[key]) for key in expected_keys
    )
    model_error = sum(abs(actual - predicted) for _, _, actual, predicted in forecasts)
    assert model_error <= 0.7 * sum(
        abs(actual - train_counts[skill] / 18) for skill, _, actual, _ in forecasts
    )


def test_forecasts_do_not_use_future_data(spark, awkward_dir, make_data):
    tables = awkward.tables()
    tables["job_offers"] = [
        row for row in tables["job_offers"] if (row["published_at"] or JULY) < JULY
    ]
    with_future, without_future = (
        rows(forecast.forecast_skill_demand(spark, input_dir).drop("actual_count"))
        for input_dir in (awkward_dir, make_data(**tables))
    )
    assert with_future and all(
        0 <= predicted < math.inf for _, _, predicted in with_future
    )
    assert_same_rows(with_future, without_future)


def test_text_models_handle_dirty_offers(spark, awkward_dir):
    offer_ids = {
        row["id"] for row in read_records(awkward_dir, "raw_offers") if row["id"]
    }
    theme_rows = themes.discover_job_themes(spark, awkward_dir).collect()
    assert sum(row.offer_count for row in theme_rows) == len(offer_ids)

    predictions = ambiguity.tag_ambiguous_skills(spark, awkward_dir).collect()
    assert (
        len({(row.external_id, row.term) for row in predictions})
        == len(predictions)
        > 0
    )
    assert all(
        row.external_id in offer_ids and 0 <= row.probability <= 1
        for row in predictions
    )


@pytest.mark.parametrize(
    "model",
    [
        ambiguity.tag_ambiguous_skills,
        forecast.forecast_skill_demand,
        pay.skill_salary_premiums,
        profiles.cluster_developer_profiles,
        recommendations.recommend_next_skills,
        themes.discover_job_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, make_data, model):
    assert rows(model(spark, make_data())) == []


def test_single_distinct_profile_or_text_forms_one_cluster(spark, make_data):
    data_dir = make_data(
        skill_aliases=[("a", "A")],
        survey_responses=[
            {"row_id": row_id, "language_have_worked_with": "a"} for row_id in (1, 2)
        ],
        raw_offers=sightings([("Analyste", None)]),
    )
    actual = rows(profiles.cluster_developer_profiles(spark, data_dir))
    assert sorted(actual) == [(1, 1, 0, 0.0), (2, 1, 0, 0.0)]
    assert rows(themes.discover_job_themes(spark, data_dir)) == [
        (0, 1, 1.0, "Analyste", "analyste", None)
    ]


def sightings(texts):
    """Build raw offer rows from synthetic (title, description) pairs."""
    return [(seq, JULY, "k", f"E{seq}", *text) for seq, text in enumerate(texts)]


def test_themes_recover_synthetic_job_clusters(spark, make_data):
    rng = random.Random(2)
    words_by_skill = {
        "Velmora": "flux entrepôt ingestion référentiels lac",
        "Plizo": "maquettes composants pages écrans accessibilité",
        "Zindrel": "audits intrusion accès conformité alertes",
        "Yorvel": "grappes sauvegardes supervision déploiements serveurs",
    }
    texts = [
        (f"Poste {skill}", f"Vous aimez {' et '.join(rng.sample(words.split(), 4))}.")
        for skill, words in list(words_by_skill.items()) * 30
    ]
    data_dir = make_data(
        raw_offers=sightings(texts),
        skill_aliases=[(name.lower(), name) for name in words_by_skill],
    )

    theme_rows = themes.discover_job_themes(
        spark, data_dir, themes=4, terms=6
    ).collect()

    assert {row.typical_skills for row in theme_rows} == set(words_by_skill)
    for row in theme_rows:
        skill = row.typical_skills
        assert (row.offer_count, row.share, row.typical_title) == (
            30,
            0.25,
            f"Poste {skill}",
        )
        assert set(row.typical_words.split(", ")) == {
            skill.lower(),
            *words_by_skill[skill].split(),
        }


def test_themes_are_robust_to_title_variants_and_partitioning(
    spark, make_data, configured
):
    rng = random.Random(4)
    words = [
        "".join(letters)
        for letters in itertools.product("bdfgk", "aeiou", "lmnr", "aeiou")
    ]
    rng.shuffle(words)
    theme_words = np.reshape(words[:80], (8, 10))
    titles = np.reshape(words[80:128], (8, 3, 2))
    noise_words = words[128:160]
    texts = [
        (
            " ".join(rng.choice(list(titles[theme]))),
            " ".join(
                [*rng.sample(list(theme_words[theme]), 5), *rng.sample(noise_words, 4)]
            ),
        )
        for theme in range(8)
        for _ in range(30 + 10 * theme)
    ]
    data_dir = make_data(raw_offers=sightings(texts))

    theme_rows = themes.discover_job_themes(spark, data_dir).collect()
    assert sorted(row.offer_count for row in theme_rows) == [
        30 + 10 * theme for theme in range(8)
    ]
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(themes.discover_job_themes(spark, data_dir).collect()) == sorted(
        theme_rows
    )


def test_context_disambiguates_skills_from_common_words(spark, make_data):
    skill_names = ["Velmora", "Plizo", "Zindrel"]
    unambiguous = [
        (
            "Chef de projet",
            f"Vous les aimez et vous en vivez bien. Atouts : {first}, {second}.",
        )
        for first, second in list(itertools.permutations(skill_names, 2)) * 10
    ]
    cases = {
        ("Analyste", "Atouts : Y, Plizo."): ("y", "missed"),
        ("Analyste", "Vous y vivez bien."): ("y", "ignored"),
        ("Analyste", "Atouts : Plizo, Pilote."): ("pilote", "confirmed"),
        ("Pilote de projet", "Vous les aimez."): ("pilote", "wrong"),
    }
    aliases = [
        ("langage y", "Y"),
        *((name.lower(), name) for name in [*skill_names, "Pilote"]),
    ]
    data_dir = make_data(
        raw_offers=sightings([*cases] * 3 + unambiguous), skill_aliases=aliases
    )

    actual = rows(
        ambiguity.tag_ambiguous_skills(spark, data_dir),
        "external_id",
        "term",
        "verdict",
    )

    assert_same_rows(
        actual, [(f"E{seq}", *case) for seq, case in enumerate([*cases.values()] * 3)]
    )
