"""Looking after the alias dictionary: what it finds and misses, and what an edit would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    size,
    when,
)

from talentlens.functions.text import tokenize
from talentlens.jobs import job
from talentlens.operators.mentions import all_answer_tokens, count_token_mentions
from talentlens.operators.ranking import first_per_group
from talentlens.operators.sizing import overall, ensure_min_partitions
from talentlens.operators.spelling import join_within_edit_distance
from talentlens.operators.tagging import find_aliases, is_matchable
from talentlens.scratch import materialize
from talentlens.sources.inputs import TableInputs
from talentlens.sources.lookups import read_aliases
from talentlens.sources.offers import extract_offer_texts
from talentlens.sources.surveys import NO_ANSWER
from talentlens.sources.tables import Tables


def _filter_unknown_tokens(tokens: DataFrame, aliases: DataFrame) -> DataFrame:
    return tokens.join(
        aliases.select(col("alias").alias("token")), "token", "left_anti"
    )


def _find_alias_matches(texts: DataFrame, aliases: DataFrame) -> DataFrame:
    return find_aliases(texts, aliases).dropna(subset="alias")


def count_unknown_answers(responses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each normalized survey ``value`` with no exact alias match."""
    return _filter_unknown_tokens(
        count_token_mentions(ensure_min_partitions(responses)), aliases
    ).withColumnRenamed("token", "value")


def diff_skill_links(
    texts: DataFrame, old_aliases: DataFrame, new_aliases: DataFrame
) -> DataFrame:
    """Return offer-skill links gained or lost between two dictionaries, in one tagging pass."""
    all_aliases = old_aliases.withColumn("is_new", lit(False)).unionByName(
        new_aliases.withColumn("is_new", lit(True))
    )
    change = when(bool_and("is_new"), "gained").when(~bool_or("is_new"), "lost")
    return (
        _find_alias_matches(texts, materialize(all_aliases))
        .groupBy("external_id", col("canonical").alias("skill"))
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def count_alias_contributions(
    aliases: DataFrame, texts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each alias's matched offers, those with no matching synonym, and survey mentions."""
    offer_hits = (
        _find_alias_matches(texts, aliases)
        .groupBy("external_id", "canonical")
        .agg(collect_set("alias").alias("spellings"))
        .withColumn("alias", explode("spellings"))
        .groupBy("alias")
        .agg(
            count("*").alias("offer_hits"),
            count_if(size("spellings") == 1).alias("sole_hits"),
        )
    )
    survey_hits = count_token_mentions(ensure_min_partitions(responses)).toDF(
        "alias", "survey_hits"
    )
    return (
        aliases.withColumn("matchable", is_matchable(col("alias")))
        .join(offer_hits, "alias", "left")
        .join(survey_hits, "alias", "left")
        .fillna(0)
    )


def find_nearest_aliases(
    value_counts: DataFrame, aliases: DataFrame, max_distance: int
) -> DataFrame:
    """Match each value to its nearest alias within ``max_distance``, breaking ties lexically."""
    matches = join_within_edit_distance(
        value_counts, aliases.withColumnRenamed("alias", "word"), max_distance
    )
    return first_per_group(matches, ["value"], ["distance", "word"]).select(
        "value", col("word").alias("alias"), "canonical", "distance", "mentions"
    )


def find_skill_candidates(
    texts: DataFrame,
    responses: DataFrame,
    aliases: DataFrame,
    min_length: int,
    min_count: int,
) -> DataFrame:
    """Find unknown tokens used by at least ``min_count`` offers and ``min_count`` respondents.

    Both sides are aggregated by token before the join, so it scales to any number of candidates.
    """
    answer_tokens = ensure_min_partitions(responses).select(
        explode(array_distinct(all_answer_tokens())).alias("token")
    )
    respondent_counts = (
        answer_tokens.filter(length("token") >= min_length)
        .groupBy("token")
        .agg(count("*").alias("respondent_count"))
        .filter(col("respondent_count") >= min_count)
    )

    # Map-side partial aggregation prevents the most frequent tokens from causing skew.
    texts = materialize(texts)
    tagged_ids = _find_alias_matches(texts, aliases).select("external_id").distinct()
    untagged = texts.join(tagged_ids, "external_id", "left_anti").withColumn(
        "untagged", lit(True)
    )
    combined = texts.withColumn("untagged", lit(False)).union(untagged)
    return (
        combined.select(
            "untagged", explode(array_distinct(tokenize("text"))).alias("token")
        )
        .filter(length("token") >= min_length)
        .groupBy("token")
        .agg(
            count_if(~col("untagged")).alias("offer_count"),
            count_if("untagged").alias("untagged_count"),
        )
        .filter(col("offer_count") >= min_count)
        .join(_filter_unknown_tokens(respondent_counts, aliases), "token")
    )


def filter_frequent_values(value_counts: DataFrame, min_share: float) -> DataFrame:
    """Keep values that account for at least ``min_share`` of total mentions."""
    counts = materialize(value_counts)
    with_total = counts.withColumn("total", overall(counts, F.sum("mentions")))
    return with_total.filter(col("mentions") / col("total") >= min_share)


@job
def retag_after_dictionary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offer-skill links that the latest landed dictionary would add or remove."""
    tables = Tables(spark, data_dir)
    new_aliases = read_aliases(TableInputs(spark, data_dir).files("aliases"))
    return diff_skill_links(
        extract_offer_texts(tables.raw_offers), tables.skill_aliases, new_aliases
    )


@job
def alias_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit alias usage to identify unused, redundant and unmatchable entries."""
    tables = Tables(spark, data_dir)
    texts = extract_offer_texts(tables.raw_offers)
    return count_alias_contributions(
        tables.skill_aliases, texts, tables.survey_responses
    )


@job
def suggest_aliases(
    spark: SparkSession, data_dir: str, *, min_length: int = 5, max_distance: int = 2
) -> DataFrame:
    """Suggest dictionary entries for misspelled survey answers, using the closest known alias."""
    tables = Tables(spark, data_dir)
    value_counts = count_unknown_answers(tables.survey_responses, tables.skill_aliases)
    candidates = value_counts.filter(length("value") >= min_length)
    return find_nearest_aliases(candidates, tables.skill_aliases, max_distance)


@job
def mine_skill_candidates(
    spark: SparkSession, data_dir: str, *, min_length: int = 3, min_count: int = 3
) -> DataFrame:
    """Find candidate skills: unknown tokens that appear in both offers and survey answers."""
    tables = Tables(spark, data_dir)
    texts = extract_offer_texts(tables.raw_offers)
    responses = tables.survey_responses
    return find_skill_candidates(
        texts, responses, tables.skill_aliases, min_length, min_count
    )


@job
def approx_frequent_unmatched(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent unmatched survey answers to prioritize dictionary additions.

    The counts are exact. Tokenizing the answers costs far more than aggregating them, and a sketch
    would need a second tokenization pass to verify its candidates.
    """
    tables = Tables(spark, data_dir)
    value_counts = count_unknown_answers(tables.survey_responses, tables.skill_aliases)
    return filter_frequent_values(
        value_counts.filter(~col("value").isin("", NO_ANSWER.lower())), min_share
    )
