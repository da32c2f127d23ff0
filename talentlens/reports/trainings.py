"""Lists and searches of the training catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from talentlens.jobs import job
from talentlens.operators.links import filter_links_by_skill_pattern
from talentlens.reports import EXAMPLE_SKILL_PATTERN
from talentlens.schemas import TRAINING_COLUMNS
from talentlens.sources.tables import Tables


def training_list(trainings: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort trainings with nulls last, then fill null domain, level and provider with ''."""
    return (
        trainings.select(*TRAINING_COLUMNS)
        .orderBy(*(asc_nulls_last(name) for name in sort_columns))
        .fillna("", ["domain", "level", "provider"])
    )


def find_trainings_by_skill(
    trainings: DataFrame, links: DataFrame, skills: DataFrame, pattern: str
) -> DataFrame:
    """Return each training once per linked skill whose name matches ``pattern``."""
    matching_links = filter_links_by_skill_pattern(links, skills, pattern)
    return trainings.join(matching_links.select(col("training_id").alias("id")), "id")


@job
def list_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full training catalog, sorted by domain and title."""
    return training_list(Tables(spark, data_dir).trainings, "domain", "title", "url")


@job
def trainings_for_skill(
    spark: SparkSession, data_dir: str, *, pattern: str = EXAMPLE_SKILL_PATTERN
) -> DataFrame:
    """Find the trainings that teach the skills matching a name pattern."""
    tables = Tables(spark, data_dir)
    matches = find_trainings_by_skill(
        tables.trainings, tables.training_skills, tables.skills, pattern
    )
    return training_list(matches, "domain", "url")
