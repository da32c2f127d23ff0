"""Job theme discovery by clustering TF-IDF vectors of offer texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from talentlens.functions.offers import offer_text
from talentlens.functions.text import empty_as_null
from talentlens.jobs import job
from talentlens.operators.clustering import fit_centroids, with_cluster
from talentlens.operators.ranking import most_frequent, concat_by_rank, top_per_group
from talentlens.operators.skew import join_lookup
from talentlens.operators.tagging import with_skills
from talentlens.scratch import materialize, materialize_with_metrics
from talentlens.sources.offers import get_first_sightings
from talentlens.sources.tables import Tables

_WORD_PATTERN = r"\p{L}{3,}"

# Down-weight words that appear in the title, since one type of job can have many different titles.
_TITLE_WEIGHT = 0.2

# Document frequency bounds. Rarer words are names or typos, and more common ones are boilerplate.
_MIN_WORD_SHARE, _MAX_WORD_SHARE = 0.01, 0.35


def extract_offer_features(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extract the ``title``, distinct ``words`` and ``skills`` of each raw offer."""
    texts = offers.select("id", empty_as_null("intitule"), offer_text()).toDF(
        "id", "title", "text"
    )
    words = array_distinct(regexp_extract_all("text", lit(_WORD_PATTERN), 0)).alias(
        "words"
    )
    return with_skills(texts, aliases).join(texts.select("id", words), "id")


def _build_idf_vocabulary(offer_features: DataFrame) -> tuple[DataFrame, int]:
    """Return the indexed, IDF-weighted vocabulary, filtered by document frequency, and its size.

    The size is at most the mean number of distinct words per offer divided by ``_MIN_WORD_SHARE``.
    """
    doc_freq = col("count") / lit(offer_features.count())
    word_counts = (
        offer_features.select(explode("words").alias("word")).groupBy("word").count()
    )
    indexed_words = word_counts.filter(
        doc_freq.between(_MIN_WORD_SHARE, _MAX_WORD_SHARE)
    ).select(
        "word",
        (row_number().over(Window.orderBy("word")) - 1).alias("index"),
        (-log(doc_freq)).alias("rarity"),
    )
    vocabulary, metrics = materialize_with_metrics(indexed_words, words=count("*"))
    return vocabulary, metrics["words"]


def _build_tfidf_vectors(offer_features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    title_words = regexp_extract_all(lower("title"), lit(_WORD_PATTERN), 0).alias(
        "title_words"
    )
    words = offer_features.select("id", title_words, "words").withColumn(
        "word", explode("words")
    )
    term_weight = when(
        array_contains("title_words", col("word")), _TITLE_WEIGHT
    ).otherwise(1.0)
    entry = struct("index", (col("rarity") * term_weight).alias("weight"))
    l2_norm = sqrt(aggregate("entries.weight", lit(0.0), lambda acc, x: acc + x * x))
    return (
        join_lookup(words, vocabulary, "word", "id")
        .groupBy("id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn("length", l2_norm)
        .select(
            "id",
            xxhash64("entries", "length").alias("key"),
            col("entries.index").alias("indices"),
            transform("entries.weight", lambda x: x / col("length")).alias("values"),
        )
    )


def assign_themes(offer_features: DataFrame, themes: int) -> DataFrame:
    """Add each offer's TF-IDF cluster as ``theme``, or 0 if it has no words in the vocabulary.

    The result is deterministic regardless of how the offers are partitioned.
    """
    vocabulary, vocab_size = _build_idf_vocabulary(offer_features)
    if not vocab_size:
        return offer_features.withColumn("theme", lit(0))
    vectors = materialize(_build_tfidf_vectors(offer_features, vocabulary))
    assignments = with_cluster(vectors, fit_centroids(vectors, themes, vocab_size))
    clustered_offers = offer_features.join(
        assignments.select("id", col("cluster").alias("theme")), "id", "left"
    )
    return clustered_offers.fillna({"theme": 0})


def _top_distinctive_terms(
    clustered_offers: DataFrame, sizes: DataFrame, terms: str, limit: int
) -> DataFrame:
    """List the terms that are frequent in each theme and overrepresented relative to all offers."""
    theme_freq = col("count") / col("offer_count")
    corpus_freq = F.sum("count").over(Window.partitionBy("term")) / col("all_offers")
    scored = (
        clustered_offers.select("theme", explode(terms).alias("term"))
        .groupBy("theme", "term")
        .count()
        .join(sizes, "theme")
        .withColumn("score", theme_freq * log(theme_freq / corpus_freq))
    )
    top_terms = top_per_group(
        scored, ["theme"], [desc("score"), desc("count"), "term"], limit
    )
    return top_terms.groupBy("theme").agg(
        concat_by_rank("term").alias(f"typical_{terms}")
    )


def describe_themes(clustered_offers: DataFrame, limit: int) -> DataFrame:
    """Return each theme's size, most frequent title and most distinctive words and skills."""
    sizes = materialize(
        clustered_offers.groupBy("theme", "title")
        .count()
        .groupBy("theme")
        .agg(
            F.sum("count").alias("offer_count"),
            most_frequent("title", "count").alias("title"),
        )
        .withColumn("all_offers", F.sum("offer_count").over(Window.partitionBy()))
    )
    return (
        sizes.join(
            _top_distinctive_terms(clustered_offers, sizes, "words", limit),
            "theme",
            "left",
        )
        .join(
            _top_distinctive_terms(clustered_offers, sizes, "skills", limit),
            "theme",
            "left",
        )
        .select(
            "theme",
            "offer_count",
            (col("offer_count") / col("all_offers")).alias("share"),
            col("title").alias("typical_title"),
            "typical_words",
            "typical_skills",
        )
    )


@job
def discover_job_themes(
    spark: SparkSession, data_dir: str, *, themes: int = 8, terms: int = 8
) -> DataFrame:
    """Cluster offer texts into job themes and report the typical words and skills of each."""
    tables = Tables(spark, data_dir)
    offers = get_first_sightings(tables.raw_offers)
    offer_features = materialize(extract_offer_features(offers, tables.skill_aliases))
    return describe_themes(materialize(assign_themes(offer_features, themes)), terms)
