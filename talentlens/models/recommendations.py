"""Item-based skill recommendations from the skills developers already use.

The model is a table of item-to-item weights: how much more likely a developer is to use one skill
given that they use another. Scoring joins it to each developer's skills and sums the weights, so
it supports any number of skills.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
)

from talentlens.jobs import job
from talentlens.operators.cooccurrence import count_pairs
from talentlens.operators.mentions import build_respondent_profiles
from talentlens.operators.ranking import top_per_group
from talentlens.operators.sequences import with_running_total
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.operators.skew import join_lookup
from talentlens.schemas import LATEST_SURVEY_YEAR
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables

# Smoothing pseudo-count: extra users per skill, assumed to follow the overall skill distribution.
_PRIOR_USERS = 20


class Recommender(NamedTuple):
    """A fitted item-to-item recommender.

    ``weights`` holds the positive association weights from a ``used`` skill to another ``skill``.
    ``popularity`` holds the zero-based rank (``place``) of each ``skill``, used to break ties.
    """

    weights: DataFrame
    popularity: DataFrame


def fit_recommender(profiles: DataFrame) -> Recommender:
    """Fit a recommender on rows with an array of distinct ``skills``."""
    pair_counts = materialize(
        count_pairs(profiles.select(col("skills").alias("items")))
    )
    user_counts = pair_counts.filter("item = other").select(
        col("item").alias("skill"), "count"
    )
    ranked = user_counts.withColumns({"rarity": -col("count"), "one": lit(1)})
    ranked = with_running_total(ranked, [], ["rarity", "skill"], "one")
    popularity = materialize(
        ranked.select("skill", "count", "before").toDF("skill", "users", "place")
    )

    expected_count = col("users") / lit(max(profiles.count(), 1)) * col("used_by")
    weight = (col("together") - expected_count) / (col("used_by") + _PRIOR_USERS)
    weights = (
        pair_counts.toDF("used", "skill", "together")
        .filter("used != skill")
        .join(user_counts.toDF("used", "used_by"), "used")
        .join(popularity, "skill")
        # Decimal sums are order-independent, which keeps rankings deterministic across runs.
        .select("used", "skill", "place", weight.cast("decimal(8, 7)").alias("weight"))
        .filter("weight > 0")
    )
    return Recommender(materialize(weights), popularity.drop("users"))


def recommend(model: Recommender, profiles: DataFrame, limit: int) -> DataFrame:
    """Return ``skill`` and ``rank`` rows for each ``row_id``, excluding its existing ``skills``.

    The most popular skills are always included as fallback candidates to fill every list.
    """
    used_skills = profiles.select("row_id", explode("skills").alias("used"))
    related = join_lookup(used_skills, model.weights, "used", "row_id").drop("used")
    ranks = explode(sequence(lit(0), size("skills") + limit)).alias("place")
    popular = join_lookup(
        profiles.select("row_id", ranks), model.popularity, "place", "row_id"
    )
    scores = (
        related.unionByName(popular.withColumn("weight", lit(0).cast("decimal(8, 7)")))
        .groupBy("row_id", "skill", "place")
        .agg(F.sum("weight").alias("score"))
        .join(profiles, "row_id")
        .filter(~array_contains("skills", col("skill")))
    )
    top_skills = top_per_group(scores, ["row_id"], [desc("score"), "place"], limit)
    return top_skills.select(*profiles.drop("skills").columns, "rank", "skill")


def hold_out_one_skill(profiles: DataFrame) -> DataFrame:
    """Hold out a ``hidden_skill``, chosen by row ID, from each profile with at least two skills."""
    holdout_index = pmod("row_id", size("skills")).cast("int")
    return (
        profiles.filter(size("skills") >= 2)
        .select("row_id", get("skills", holdout_index).alias("hidden_skill"), "skills")
        .withColumn("skills", array_remove("skills", col("hidden_skill")))
    )


@job
def recommend_next_skills(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LATEST_SURVEY_YEAR,
    limit: int = 5,
) -> DataFrame:
    """Recommend skills to one survey year's developers using a model trained on earlier years.

    One skill per developer is held out so that the recommendations can be evaluated against it.
    """
    tables = Tables(spark, data_dir)
    responses = ensure_min_partitions(
        tables.survey_responses.filter(col("survey_year") <= year)
    )
    profiles = materialize(
        build_respondent_profiles(responses, tables.skill_aliases, "survey_year")
    )
    model = fit_recommender(profiles.filter(col("survey_year") < year))
    return recommend(
        model, hold_out_one_skill(profiles.filter(col("survey_year") == year)), limit
    )
