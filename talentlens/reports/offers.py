"""Searches and rankings of stored offers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, broadcast, col, desc, desc_nulls_last, lit

from talentlens.jobs import job
from talentlens.operators.links import (
    join_links_to_offers,
    filter_links_by_skill_pattern,
    select_skill_names,
)
from talentlens.operators.merging import drop_orphans
from talentlens.operators.ranking import top_per_group
from talentlens.operators.sizing import BROADCAST_ROWS, has_at_most_rows
from talentlens.reports import EXAMPLE_DEPARTMENT, EXAMPLE_SKILL_PATTERN
from talentlens.schemas import OFFER_COLUMNS
from talentlens.sources.tables import Tables

MAX_SEARCH_RESULTS = 200


@dataclass(frozen=True)
class OfferSearch:
    """Search criteria for the latest offers. Filters that are None or empty are ignored."""

    skill: str | None = None
    department: str | None = None
    limit: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_SEARCH_RESULTS:
            raise ValueError(
                f"The limit must be from 1 to {MAX_SEARCH_RESULTS}, not {self.limit}"
            )


def search_latest_offers(
    offers: DataFrame,
    links: DataFrame,
    skills: DataFrame,
    searches: Mapping[str, OfferSearch],
) -> DataFrame:
    """Return each search's results with ``request`` and ``rank``, newest first, null dates last."""
    newest_first = [desc_nulls_last("published_at"), asc("external_id")]

    def run_search(request_name: str, search: OfferSearch) -> DataFrame:
        matches = offers
        if search.department:
            matches = matches.filter(col("dept_code") == search.department)
        if search.skill:
            matching_links = filter_links_by_skill_pattern(links, skills, search.skill)
            matches = matches.join(
                matching_links.select(col("job_offer_id").alias("id")),
                "id",
                "left_semi",
            )
        labelled = matches.select(lit(request_name).alias("request"), *OFFER_COLUMNS)
        return labelled.orderBy(*newest_first).limit(search.limit)

    results = reduce(
        DataFrame.unionByName, (run_search(*item) for item in searches.items())
    )
    ranked = top_per_group(results, ["request"], newest_first, MAX_SEARCH_RESULTS)
    return ranked.select("request", "rank", *OFFER_COLUMNS)


def top_offers_by_salary(
    offers: DataFrame, links: DataFrame, skills: DataFrame, limit: int
) -> DataFrame:
    """Return each skill's top offers by stored ``salary_min``, then lowest ``external_id``."""
    output_columns = [
        "external_id",
        "title",
        "company",
        "location",
        "salary_min",
        "salary_max",
    ]
    offers_with_salary = offers.dropna(subset="salary_min")
    # Shuffle only the ranking columns, then join the few top rows back to the full offers.
    candidates = join_links_to_offers(
        drop_orphans(links, skills, "skill_id"),
        offers_with_salary,
        "external_id",
        "salary_min",
    )
    ranked = top_per_group(
        candidates, ["skill_id"], [desc("salary_min"), "external_id"], limit
    )
    top_offers = ranked.join(select_skill_names(skills), "skill_id").select(
        "skill", "rank", "external_id"
    )
    if has_at_most_rows(skills, BROADCAST_ROWS // max(limit, 1)):
        top_offers = broadcast(top_offers)
    return offers_with_salary.join(top_offers, "external_id").select(
        "skill", "rank", *output_columns
    )


@job
def search_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    skill: str = EXAMPLE_SKILL_PATTERN,
    department: str = EXAMPLE_DEPARTMENT,
    limit: int = 50,
) -> DataFrame:
    """Find the latest offers overall, by skill pattern, by department, and by both."""
    searches = {
        "all": OfferSearch(None, None, limit),
        "skill": OfferSearch(skill, None, limit),
        "dept": OfferSearch(None, department, limit),
        "both": OfferSearch(skill, department, limit),
    }
    tables = Tables(spark, data_dir)
    return search_latest_offers(
        tables.job_offers, tables.job_offer_skills, tables.skills, searches
    )


@job
def best_paid_offers(
    spark: SparkSession, data_dir: str, *, skill: str | None = None, limit: int = 10
) -> DataFrame:
    """List the highest-paying offers per skill, optionally filtered by exact skill name."""
    tables = Tables(spark, data_dir)
    skills = tables.skills.filter(col("name") == skill) if skill else tables.skills
    return top_offers_by_salary(
        tables.job_offers, tables.job_offer_skills, skills, limit
    )
