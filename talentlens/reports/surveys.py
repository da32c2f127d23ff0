"""Usage and salary reports from the stored yearly survey statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, try_divide

from talentlens.functions.text import name_matches
from talentlens.jobs import job
from talentlens.operators.links import select_skill_names
from talentlens.reports import EXAMPLE_SKILL_PATTERN
from talentlens.schemas import LATEST_SURVEY_YEAR
from talentlens.sources.tables import Tables


def get_stats_with_skill_names(skills: DataFrame, survey_stats: DataFrame) -> DataFrame:
    """Inner join statistics to skill names, rounding salaries to whole dollars (HALF_UP)."""
    return survey_stats.join(select_skill_names(skills, "category"), "skill_id").select(
        col("skill").alias("name"),
        "category",
        "year",
        "usage_count",
        F.round("avg_salary_usd").alias("avg_salary_usd"),
    )


def compute_usage_trend(statistics: DataFrame) -> DataFrame:
    """Compute each skill's year-over-year usage ratio, or null if the previous year is missing."""
    previous_year_window = (
        Window.partitionBy("name").orderBy("year").rangeBetween(-1, -1)
    )
    ratio = try_divide("usage_count", F.max("usage_count").over(previous_year_window))
    return statistics.select(
        col("name").alias("skill"),
        "year",
        "usage_count",
        col("avg_salary_usd").alias("salaire_moyen_usd"),
        ratio.alias("usage_ratio"),
    ).orderBy("skill", "year")


@job
def skill_history(
    spark: SparkSession, data_dir: str, *, pattern: str = EXAMPLE_SKILL_PATTERN
) -> DataFrame:
    """Show yearly survey usage and salary for the skills that match a name pattern."""
    tables = Tables(spark, data_dir)
    matching_skills = tables.skills.filter(name_matches(col("name"), pattern))
    return get_stats_with_skill_names(matching_skills, tables.survey_stats).orderBy(
        "year", "name"
    )


@job
def top_survey_skills(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LATEST_SURVEY_YEAR,
    limit: int = 50,
) -> DataFrame:
    """Show the most used skills in a survey year. Null counts sort first."""
    tables = Tables(spark, data_dir)
    statistics = get_stats_with_skill_names(
        tables.skills, tables.survey_stats.filter(col("year") == year)
    )
    return statistics.orderBy(desc_nulls_first("usage_count"), "name").limit(limit)


@job
def skill_trend(
    spark: SparkSession, data_dir: str, *, skill: str | None = None
) -> DataFrame:
    """Show yearly survey usage and salary trends, optionally filtered by exact skill name."""
    tables = Tables(spark, data_dir)
    skills = tables.skills.filter(col("name") == skill) if skill else tables.skills
    return compute_usage_trend(get_stats_with_skill_names(skills, tables.survey_stats))
