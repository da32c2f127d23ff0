"""Match the training catalog to the skills that offers require.

Ties between trainings are broken by shortest duration (nulls last), then by ascending URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from talentlens.jobs import job
from talentlens.operators.itemsets import best_overlaps
from talentlens.operators.links import count_links_by_skill, select_skill_names
from talentlens.operators.merging import drop_orphans
from talentlens.operators.sequences import with_sort_key
from talentlens.operators.sizing import create_local_dataframe
from talentlens.operators.skew import join_groups
from talentlens.scratch import materialize, materialize_with_metrics, staged
from talentlens.sources.tables import Tables

_MAX_SMALLINT = 32_767


def _training_sort_order() -> list[Column]:
    return [asc_nulls_last("duration_months"), asc("url")]


def _index_skills(skills: DataFrame, training_links: DataFrame) -> DataFrame:
    """Index skills as ``item`` by ascending training count, negating those with no training.

    Every shuffled skill set holds these indices, so they use smallint when the skill count allows.
    ``is_repeat`` flags every row after the first for a duplicated ``skill_id``.
    """
    frequency_window = Window.orderBy("taught", "skill_id")
    row_num = row_number().over(frequency_window)
    training_counts = select_skill_names(skills).join(
        count_links_by_skill(training_links, "taught"), "skill_id", "left"
    )
    indexed = training_counts.select(
        "skill_id",
        when(col("taught").isNull(), -row_num).otherwise(row_num).alias("item"),
        (lag("skill_id").over(frequency_window) == col("skill_id")).alias("is_repeat"),
    )
    skill_index, metrics = materialize_with_metrics(indexed, skills=count("*"))
    index_type = "smallint" if metrics["skills"] <= _MAX_SMALLINT else "int"
    return skill_index.withColumn("item", col("item").cast(index_type))


def select_best_trainings(
    offers: DataFrame,
    offer_links: DataFrame,
    trainings: DataFrame,
    training_links: DataFrame,
    skills: DataFrame,
) -> DataFrame:
    """Match each offer that has skills to the training that covers the most of them, if any."""
    skill_index = _index_skills(skills, training_links)

    def with_skill_sets(
        entities: DataFrame, links: DataFrame, foreign_key: str
    ) -> DataFrame:
        linked_items = collect_set("item")
        duplicate_items = collect_set(when(col("is_repeat"), col("item")))
        skill_sets = (
            links.join(skill_index, "skill_id")
            .groupBy(col(foreign_key).alias("id"))
            .agg(
                sort_array(F.filter(linked_items, lambda item: item > 0)).alias(
                    "items"
                ),
                (size(linked_items) - size(duplicate_items))
                .cast("bigint")
                .alias("skill_count"),
            )
        )
        return entities.join(skill_sets, "id")

    catalog = trainings.select("id", "url", "duration_months")
    candidates = with_sort_key(
        with_skill_sets(catalog, training_links, "training_id"),
        _training_sort_order(),
        "candidate",
    )
    offer_skills = materialize(
        with_skill_sets(offers.select("id", "external_id"), offer_links, "job_offer_id")
    )
    skill_set_counts = offer_skills.groupBy("items").agg(count("*").alias("members"))
    best_matches = best_overlaps(
        skill_set_counts, candidates.select("items", "candidate")
    )
    matched_trainings = best_matches.join(
        candidates.select("candidate", "url"), "candidate"
    )
    return join_groups(
        offer_skills, materialize(matched_trainings), "items", "id", "left"
    ).select(
        "external_id",
        col("skill_count").alias("skills_needed"),
        col("url").alias("training_url"),
        coalesce("shared", lit(0)).cast("bigint").alias("skills_covered"),
    )


def _marginal_gain(covered_ids: set[int]) -> Column:
    """Sum the demand for the skills in a training's ``lessons`` that are not yet covered."""
    uncovered = F.filter(
        "lessons", lambda lesson: ~lesson["skill_id"].isin(covered_ids)
    )
    return aggregate(uncovered["demand"], lit(0).cast("bigint"), lambda acc, x: acc + x)


def greedy_set_cover(
    trainings: DataFrame, training_links: DataFrame, demand: DataFrame, limit: int
) -> DataFrame:
    """Greedily select up to ``limit`` trainings, maximizing newly covered ``demand`` at each step.

    Each step is a single scan with no shuffle, and collects only the top row to the driver.
    """
    lessons = collect_set(struct("skill_id", "demand")).alias("lessons")
    by_training = training_links.join(demand, "skill_id").groupBy(
        col("training_id").alias("id")
    )
    candidates = trainings.select("id", "url", "title", "duration_months").join(
        by_training.agg(lessons), "id"
    )
    total_demand = demand.agg(F.sum("demand")).first()[0]

    selected = []
    covered_ids = set()
    covered_demand = 0
    with staged(candidates) as catalog:
        for step in range(1, limit + 1):
            scored = catalog.withColumn("gain", _marginal_gain(covered_ids)).filter(
                col("gain") > 0
            )
            best = scored.orderBy(desc("gain"), *_training_sort_order()).first()
            if best is None:
                break
            covered_ids.update(lesson.skill_id for lesson in best.lessons)
            covered_demand += best.gain
            selected.append(
                (step, best.url, best.title, best.gain, covered_demand / total_demand)
            )
    schema = "step int, url string, title string, gain bigint, covered_share double"
    return create_local_dataframe(trainings.sparkSession, selected, schema)


@job
def match_offers_to_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the training that covers the most required skills for each offer."""
    tables = Tables(spark, data_dir)
    return select_best_trainings(
        tables.job_offers,
        tables.job_offer_skills,
        tables.trainings,
        tables.training_skills,
        tables.skills,
    )


@job
def training_cover_plan(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Select trainings greedily to maximize their combined coverage of skill demand."""
    tables = Tables(spark, data_dir)
    demand = drop_orphans(
        count_links_by_skill(tables.job_offer_skills, "demand"),
        tables.skills,
        "skill_id",
    )
    return greedy_set_cover(
        tables.trainings, tables.training_skills, materialize(demand), limit
    )
