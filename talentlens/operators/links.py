"""Joins across the tables that link offers and trainings to skills.

A link may reference a row that no longer exists. An offer or training has at most one link per
skill, so after dropping links to missing skills, its link count is bounded by the number of skills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, sort_array

from talentlens.functions.text import name_matches
from talentlens.operators.merging import drop_orphans


def select_skill_names(skills: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``id`` as ``skill_id`` and ``name`` as ``skill``, for joining to a link table."""
    return skills.select(
        col("id").alias("skill_id"), col("name").alias("skill"), *extra_columns
    )


def count_links_by_skill(links: DataFrame, output_column: str) -> DataFrame:
    """Count links per ``skill_id``, including orphaned links."""
    return links.groupBy("skill_id").agg(count("*").alias(output_column))


def join_links_to_offers(
    links: DataFrame, offers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join links to offers, adding the given offer ``columns``."""
    return links.join(
        offers.select(col("id").alias("job_offer_id"), *columns), "job_offer_id"
    )


def filter_links_by_skill_pattern(
    links: DataFrame, skills: DataFrame, pattern: str
) -> DataFrame:
    """Keep the links to skills whose name matches a pattern."""
    return drop_orphans(
        links, skills.filter(name_matches(col("name"), pattern)), "skill_id"
    )


def collect_offer_skill_sets(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Collect the ids of each offer's existing skills into the sorted array ``items``."""
    skill_ids = sort_array(collect_set("skill_id")).alias("items")
    return (
        drop_orphans(links, skills, "skill_id").groupBy("job_offer_id").agg(skill_ids)
    )
