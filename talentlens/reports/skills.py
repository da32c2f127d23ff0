"""Lists, lookups and rankings of skills. Ties are broken by name, in ascending code point order.

With ``stored``, a job reads the warehouse's precomputed summary instead of recomputing it.
This is fast regardless of the number of offers, but excludes data loaded since the last rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    when,
)

from talentlens.functions.salaries import salary_midpoint
from talentlens.functions.text import name_matches
from talentlens.jobs import job
from talentlens.operators.links import join_links_to_offers, select_skill_names
from talentlens.operators.ranking import first_per_group
from talentlens.plans.summary import (
    SKILL_COUNTS,
    SKILL_MEASURES,
    SUMMARY_MEASURES,
    skill_measures,
    with_top_department,
)
from talentlens.schemas import LATEST_SURVEY_YEAR
from talentlens.sources.tables import Tables

EXAMPLE_LOOKUPS = ("velmora", "qrx%", "PLIZO", "kyr_", "ÉVERZO", "velm")


def current_measures(tables: Tables, year: int = LATEST_SURVEY_YEAR) -> DataFrame:
    """Recompute every skill's measures so that they are never stale after a load or purge."""
    return skill_measures(
        tables.skills,
        tables.job_offer_skills,
        tables.survey_stats,
        tables.training_skills,
        year,
    )


def stored_measures(tables: Tables) -> DataFrame:
    """Return each skill's stored summary row. Skills added since the last rebuild get 0 counts."""
    summary = select_skill_names(tables.skills, "category").join(
        tables.market_summary, "skill_id", "left"
    )
    return summary.withColumn("is_new", isnull("job_offer_count")).fillna(
        0, list(SKILL_COUNTS)
    )


def _demand_sort_order(name_column: str) -> list[Column]:
    return [desc("job_offer_count"), asc(name_column)]


def build_skill_profiles(measures: DataFrame) -> DataFrame:
    """Select each skill's ``name``, category and measures, filling null categories with ''."""
    profiles = measures.select(col("skill").alias("name"), "category", *SKILL_MEASURES)
    return profiles.fillna("", "category")


def look_up_skills(profiles: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the matching skill with the most offers per pattern, omitting unmatched patterns."""
    match_exprs = [
        when(name_matches(col("name"), pattern), pattern) for pattern in patterns
    ]
    matched_patterns = array_compact(array(*match_exprs).cast("array<string>"))
    matches = profiles.select(explode(matched_patterns).alias("pattern"), "*")
    return first_per_group(matches, ["pattern"], _demand_sort_order("name"))


def top_by_demand(summary: DataFrame, limit: int) -> DataFrame:
    """Return summary rows for the top skills by offer count, excluding skills with no offers."""
    return (
        summary.filter(col("job_offer_count") > 0)
        .select("skill", "category", *SUMMARY_MEASURES)
        .fillna("", "category")
        .orderBy(*_demand_sort_order("skill"))
        .limit(limit)
    )


def top_by_offers(skills: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Return the top skills by distinct linked offers, including offers that no longer exist."""
    return (
        links.groupBy("skill_id")
        .agg(count_distinct("job_offer_id").alias("nb_offres"))
        .join(select_skill_names(skills, "category"), "skill_id")
        .select(col("skill").alias("name"), "category", "nb_offres")
        .orderBy(desc("nb_offres"), "name")
        .limit(limit)
    )


def top_by_salary(
    skills: DataFrame, links: DataFrame, offers: DataFrame, min_offers: int, limit: int
) -> DataFrame:
    """Return the top skills by their offers' mean salary midpoint, using amounts as stored."""
    offers_with_salary = offers.dropna(subset=["salary_min", "salary_max"])
    return (
        join_links_to_offers(
            links, offers_with_salary, salary_midpoint().alias("midpoint")
        )
        .groupBy("skill_id")
        .agg(
            count("*").alias("nb_offres"),
            F.round(avg("midpoint")).cast("bigint").alias("salaire_moyen_eur"),
        )
        .filter(col("nb_offres") >= min_offers)
        .join(select_skill_names(skills), "skill_id")
        .select(col("skill").alias("name"), "nb_offres", "salaire_moyen_eur")
        .orderBy(desc("salaire_moyen_eur"), "name")
        .limit(limit)
    )


@job
def list_skills(
    spark: SparkSession, data_dir: str, *, stored: bool = False
) -> DataFrame:
    """List every skill with its demand, usage, salary and training count, highest demand first."""
    measures = (stored_measures if stored else current_measures)(
        Tables(spark, data_dir)
    )
    # Skills missing from the stored summary sort after summarized skills with zero offers.
    new_skills_last = ["is_new"] if stored else []
    return build_skill_profiles(
        measures.orderBy(*new_skills_last, *_demand_sort_order("skill"))
    )


@job
def get_skill(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = EXAMPLE_LOOKUPS,
    stored: bool = False,
) -> DataFrame:
    """Look up skills by name or pattern, returning the match with the most offers for each."""
    measures = (stored_measures if stored else current_measures)(
        Tables(spark, data_dir)
    )
    return look_up_skills(build_skill_profiles(measures), patterns)


@job
def market_top_skills(
    spark: SparkSession, data_dir: str, *, limit: int = 20, stored: bool = False
) -> DataFrame:
    """Show the most in-demand skills with their full market summary."""
    tables = Tables(spark, data_dir)
    if stored:
        return top_by_demand(stored_measures(tables), limit)
    # Select the top skills first so that only their links are joined to offers.
    top_skills = (
        current_measures(tables).orderBy(*_demand_sort_order("skill")).limit(limit)
    )
    links = tables.job_offer_skills.join(
        top_skills.select("skill_id"), "skill_id", "left_semi"
    )
    summary = with_top_department(
        top_skills, links, tables.job_offers, tables.departments
    )
    return top_by_demand(summary, limit)


@job
def most_demanded_skills(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank the top skills by offer count."""
    tables = Tables(spark, data_dir)
    return top_by_offers(tables.skills, tables.job_offer_skills, limit)


@job
def best_paid_skills(
    spark: SparkSession, data_dir: str, *, min_offers: int = 3, limit: int = 10
) -> DataFrame:
    """Rank the skills with the highest mean advertised salary."""
    tables = Tables(spark, data_dir)
    return top_by_salary(
        tables.skills, tables.job_offer_skills, tables.job_offers, min_offers, limit
    )
