"""Compare approximate and iterative analytics against exact brute-force results."""

import bisect
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from talentlens.analytics import employers, network, pay
from tests import brute_force
from tests.support import assert_same_rows, read_records, rows


def test_approx_employer_counts_are_within_tolerance(spark, data_dir):
    companies = defaultdict(list)
    for offer in brute_force.offers_with_skills(data_dir):
        if offer["company"] is not None and (published := offer["published_at"]):
            periods = ("all", f"{published.year}-Q{(published.month + 2) // 3}")
            for group in itertools.product(offer["skills"], periods):
                companies[group].append(offer["company"])

    actual = rows(employers.approx_employers_per_skill(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(names)) for key, names in companies.items()
    )
    for skill, period, _, estimate in actual:
        assert estimate == pytest.approx(len(set(companies[skill, period])), rel=0.03)


def test_approx_salary_quantiles_are_within_rank_error(spark, data_dir):
    salaries_by_group = defaultdict(list)
    for respondent in brute_force.respondents(data_dir):
        salary = brute_force.annual_salary_usd(respondent) or 0
        for skill in respondent["skills"] if salary > 0 else ():
            bisect.insort(salaries_by_group[skill, respondent["survey_year"]], salary)

    actual = rows(pay.approx_survey_salary_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(salaries)) for key, salaries in salaries_by_group.items()
    )
    for skill, year, count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = [
                rank
                for rank, salary in enumerate(salaries_by_group[skill, year], 1)
                if salary == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_centrality_matches_closed_form_pagerank(spark, data_dir):
    names = [row["name"] for row in read_records(data_dir, "skills")]
    offer_skills = brute_force.skills_by_offer_id(data_dir).values()
    incidence = np.array(
        [[name in skills for name in names] for skills in offer_skills], dtype=float
    )
    cooccurrence = incidence.T @ incidence
    np.fill_diagonal(cooccurrence, 0)
    transition = np.where(cooccurrence.any(axis=0), cooccurrence, 1.0)
    transition /= transition.sum(axis=0)
    teleport = np.full(len(names), 0.15 / len(names))
    scores = np.linalg.pinv(np.eye(len(names)) - 0.85 * transition) @ teleport

    expected = zip(
        names, np.count_nonzero(cooccurrence, axis=0).tolist(), scores.tolist()
    )
    assert_same_rows(rows(network.skill_centrality(spark, data_dir)), list(expected))


def check_neighbour_recall(data_dir, actual):
    """Validate cosine similarities and ranks, and return recall against the exact top five."""
    offers = [
        offer for offer in brute_force.offers_with_skills(data_dir) if offer["skills"]
    ]
    offer_counts = Counter(
        offer["company"] for offer in offers if offer["company"] is not None
    )
    company_index = {
        name: i
        for i, name in enumerate(
            name for name in offer_counts if offer_counts[name] >= 5
        )
    }
    skill_index = {
        row["name"]: i for i, row in enumerate(read_records(data_dir, "skills"))
    }
    profiles = np.zeros((len(company_index), len(skill_index)))
    for offer in offers:
        if offer["company"] in company_index:
            profiles[
                company_index[offer["company"]],
                [skill_index[skill] for skill in offer["skills"]],
            ] += 1
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = profiles @ profiles.T
    np.fill_diagonal(similarities, 0)
    exact_top_scores = np.sort(similarities, axis=1)[:, -5:]

    scores_by_company = defaultdict(list)
    for company, neighbour, rank, similarity in sorted(actual, key=lambda row: row[2]):
        assert (
            0
            < similarity
            == pytest.approx(
                similarities[company_index[company], company_index[neighbour]]
            )
        )
        scores_by_company[company_index[company]].append(similarity)
        assert rank == len(scores_by_company[company_index[company]]) <= 5
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_company.values()
    )
    hits = sum(
        score >= exact_top_scores[i, 0] - 1e-9
        for i, scores in scores_by_company.items()
        for score in scores
    )
    return hits / np.count_nonzero(exact_top_scores)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_similar_employers_recall_is_at_least_90_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = rows(employers.similar_employers(spark, data_dir))
    assert check_neighbour_recall(data_dir, actual) >= 0.9


def test_similar_employers_handles_empty_input(spark, make_data):
    assert (
        rows(employers.similar_employers(spark, make_data()), "company", "rank") == []
    )
