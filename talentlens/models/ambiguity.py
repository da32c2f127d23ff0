"""Context-based disambiguation of skill mentions in job offers.

The alias dictionary excludes single-letter skill names, which would match everywhere, and tags
common words regardless of context. Improving on it needs no labelled data: nearly all alias
occurrences refer to a skill and nearly all other words don't, so alias matches can serve as weak
labels for a naive Bayes model trained on the offers themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from talentlens.functions.offers import offer_raw_text
from talentlens.functions.text import WHITE_SPACE_CLASS, text_join_condition
from talentlens.jobs import job
from talentlens.operators.skew import (
    fits_broadcast,
    join_with_hot_key_salting,
    join_lookup,
)
from talentlens.operators.tagging import tag_documents
from talentlens.scratch import materialize, materialize_with_metrics
from talentlens.sources.offers import get_first_sightings
from talentlens.sources.tables import Tables

# A token is a word or one punctuation mark. Punctuation is kept because it signals skill lists.
_PUNCTUATION = "-/;,.:()[]"
_TOKEN_PATTERN = (
    rf"[^{re.escape(_PUNCTUATION)}{WHITE_SPACE_CLASS}]+|[{re.escape(_PUNCTUATION)}]"
)

# A word's features are the tokens at these offsets and whether it contains an uppercase letter.
_CONTEXT_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}
_FEATURE_NAMES = (*_CONTEXT_OFFSETS, "shape")

# Minimum count and share of non-skill occurrences for an alias to be treated as a common word.
_MIN_EVERYDAY_USES, _MIN_EVERYDAY_SHARE = 3, 0.15

# Pseudo-count added to each feature value, split between the classes by the overall skill rate.
_SMOOTHING = 2.0


def _candidate_terms(aliases: DataFrame) -> DataFrame:
    """Map each candidate ``term`` (an alias or a single-letter skill name) to its ``skill``."""
    alias_terms = aliases.select("alias", "canonical", lit(True)).toDF(
        "term", "skill", "is_alias"
    )
    single_letter_terms = aliases.filter(length("canonical") == 1).select(
        lower("canonical"), "canonical", lit(False)
    )
    best = F.max(struct("is_alias", "skill")).alias("best")
    return (
        alias_terms.union(single_letter_terms)
        .groupBy("term")
        .agg(best)
        .select("term", "best.*")
    )


def _words_in_context(documents: DataFrame, terms: DataFrame) -> DataFrame:
    def token_at_offset(offset: int) -> Column:
        return coalesce(get("lowered", col("place") + offset), lit(""))

    token_columns = {
        "pieces": regexp_extract_all("prose", lit(_TOKEN_PATTERN), 0),
        "lowered": regexp_extract_all(lower("prose"), lit(_TOKEN_PATTERN), 0),
    }
    shape = when(get("pieces", "place") == col("term"), "lower").otherwise("capital")
    words = (
        documents.withColumns(token_columns)
        .select("*", posexplode_outer("lowered").alias("place", "term"))
        .withColumns(
            {name: token_at_offset(offset) for name, offset in _CONTEXT_OFFSETS.items()}
        )
        .withColumn("shape", shape)
        .filter(~col("term").isin(*_PUNCTUATION))
        .select("external_id", "term", *_FEATURE_NAMES)
    )
    lookup = terms.withColumnRenamed("term", "listed")
    return join_lookup(
        words, lookup, text_join_condition("term", "listed"), "external_id", "left"
    )


def _log_odds(positives: Column, negatives: Column) -> Column:
    return log(positives) - log(negatives)


def score_uses(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate the ``probability`` that each occurrence of a candidate ``term`` is a skill."""
    words = _words_in_context(documents, materialize(_candidate_terms(aliases)))
    counts, metrics = materialize_with_metrics(
        words.unpivot(["is_alias"], list(_FEATURE_NAMES), "clue", "value")
        .groupBy("clue", "value")
        .agg(count_if("is_alias").alias("skills"), count("*").alias("members")),
        rate=(F.sum("skills") + 1) / (F.sum("members") + 2),
    )
    rate = lit(metrics["rate"] or 0.5)
    positives = col("skills")
    negatives = col("members") - col("skills")
    smoothed = _log_odds(
        positives + _SMOOTHING * rate, negatives + _SMOOTHING * (1 - rate)
    )
    prior = _log_odds(rate, 1 - rate)

    # Frequent context tokens, such as commas, skew the join. The counts identify the keys to salt.
    mentions = words.dropna(subset="skill").withColumn("log_odds", prior)
    can_broadcast = fits_broadcast(counts)
    for feature in _FEATURE_NAMES:
        evidence = counts.filter(col("clue") == feature).select(
            "value", "members", smoothed - prior
        )
        evidence = evidence.toDF(feature, "members", "evidence")
        if can_broadcast:
            mentions = mentions.join(broadcast(evidence), feature)
        else:
            mentions = join_with_hot_key_salting(
                mentions, evidence, feature, "external_id"
            )
        scored = mentions.withColumn("log_odds", col("log_odds") + col("evidence"))
        mentions = scored.drop("members", "evidence")
    return mentions.withColumn("probability", 1 / (1 + exp(-col("log_odds"))))


def classify_ambiguous_terms(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Classify each raw offer's ambiguous terms by their highest-probability occurrence.

    Ambiguous terms are single-letter names and aliases that are also common words. ``verdict``
    compares the result with dictionary tagging: 'confirmed' or 'wrong' if the dictionary tags the
    skill, and 'missed' or 'ignored' if it doesn't.
    """
    documents = materialize(
        offers.select("id", offer_raw_text()).toDF("external_id", "prose")
    )
    mentions = materialize(score_uses(documents, aliases))
    threshold = greatest(lit(_MIN_EVERYDAY_USES), count("*") * _MIN_EVERYDAY_SHARE)
    ambiguous_terms = materialize(
        mentions.groupBy("term")
        .agg((count_if(col("probability") < 0.5) >= threshold).alias("is_everyday"))
        .filter(col("is_everyday") | (length("term") == 1))
    )
    context = concat_ws(" ", "second_before", "before", "term", "after", "second_after")
    top_mentions = (
        mentions.join(ambiguous_terms, "term", "left_semi")
        .groupBy("external_id", "term", "skill")
        .agg(F.max(struct("probability", trim(context).alias("context"))).alias("best"))
        .select("external_id", "term", "skill", "best.context", "best.probability")
    )
    texts = documents.join(top_mentions, "external_id", "left_semi").select(
        "external_id", lower("prose").alias("text")
    )
    tagged = tag_documents(texts, aliases).withColumn("tagged", lit(True))
    is_skill = col("probability") >= 0.5
    verdict = when(
        col("tagged"), when(is_skill, "confirmed").otherwise("wrong")
    ).otherwise(when(is_skill, "missed").otherwise("ignored"))
    return top_mentions.join(tagged, ["external_id", "skill"], "left").select(
        *top_mentions.columns, is_skill.alias("is_skill"), verdict.alias("verdict")
    )


@job
def tag_ambiguous_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use context to decide whether single-letter names and common words in offers are skills."""
    tables = Tables(spark, data_dir)
    return classify_ambiguous_terms(
        get_first_sightings(tables.raw_offers), tables.skill_aliases
    )
