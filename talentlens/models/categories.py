"""Skill category prediction from survey usage and co-occurrence in offers.

A skill's features (the ``clue`` column) are the survey questions it is mentioned under and the
skills it co-occurs with in offers. Each feature votes for the categories of the other skills that
share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, nullif, when

from talentlens.jobs import job
from talentlens.operators.cooccurrence import count_pairs
from talentlens.operators.links import select_skill_names, collect_offer_skill_sets
from talentlens.operators.mentions import explode_answers, with_matched_skill
from talentlens.operators.ranking import first_per_group
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.schemas import UNKNOWN_CATEGORY
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables

# Total weight per feature type. Integer weights let a skill's own vote be subtracted exactly.
_QUESTION_WEIGHT = 1_000_000
_COOCCURRENCE_WEIGHT = 500_000


def _normalize_weights(counts: DataFrame, total_weight: int) -> DataFrame:
    share = col("count") / F.sum("count").over(Window.partitionBy("skill_id"))
    return counts.select("skill_id", "clue", ceil(share * total_weight).alias("weight"))


def build_usage_features(
    skills: DataFrame, aliases: DataFrame, responses: DataFrame, offer_skills: DataFrame
) -> DataFrame:
    """Return one row per ``skill_id`` and feature, with the feature's ``weight``.

    All skills share a low-weight bias feature, so unused skills default to the majority category.
    """
    question_counts = (
        with_matched_skill(explode_answers(responses, []), aliases)
        .groupBy("skill", col("question").alias("clue"))
        .count()
        .join(select_skill_names(skills), "skill")
    )
    pair_counts = (
        count_pairs(collect_offer_skill_sets(offer_skills, skills))
        .filter(col("item") != col("other"))
        .withColumns({"skill_id": col("item"), "clue": col("other").cast("string")})
    )
    bias = select_skill_names(skills).select("skill_id", lit("is a skill"), lit(1))
    question_weights = _normalize_weights(question_counts, _QUESTION_WEIGHT)
    return question_weights.union(
        _normalize_weights(pair_counts, _COOCCURRENCE_WEIGHT)
    ).union(bias)


def predict_categories_by_vote(skills: DataFrame, features: DataFrame) -> DataFrame:
    """Predict categories by leave-one-out voting, so labelled skills can be used for evaluation."""
    known_category = nullif("category", lit(UNKNOWN_CATEGORY)).alias("known_category")
    labels = select_skill_names(skills, "category").select(
        "skill_id", "skill", known_category
    )
    skill_features = materialize(features.join(labels, "skill_id"))
    votes = (
        skill_features.dropna(subset="known_category")
        .groupBy("clue", col("known_category").alias("predicted_category"))
        .agg(F.sum("weight").alias("votes"))
    )
    own_vote = when(col("known_category") == col("predicted_category"), col("weight"))
    vote_share = col("votes") / F.sum("votes").over(
        Window.partitionBy("skill_id", "clue")
    )
    scores = (
        skill_features.join(votes, "clue")
        .withColumn("votes", col("votes") - own_vote.otherwise(0))
        .filter(col("votes") > 0)
        .repartition("skill_id")
        .withColumn("support", (col("weight") * vote_share).cast("decimal(18,9)"))
        .groupBy("skill_id", "predicted_category")
        .agg(F.sum("support").alias("score"))
    )
    predictions = first_per_group(
        scores, ["skill_id"], [desc("score"), "predicted_category"]
    )
    return labels.join(predictions, "skill_id", "left").drop("skill_id", "score")


@job
def predict_skill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from how skills are used in surveys and offers."""
    tables = Tables(spark, data_dir)
    responses = ensure_min_partitions(tables.survey_responses)
    features = build_usage_features(
        tables.skills, tables.skill_aliases, responses, tables.job_offer_skills
    )
    return predict_categories_by_vote(tables.skills, features)
