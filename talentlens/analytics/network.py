"""Skill co-occurrence network analysis for job offers.

An offer here is any id in the link table that is linked to an existing skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from talentlens.jobs import job
from talentlens.operators.cooccurrence import count_pairs
from talentlens.operators.graphs import connected_components, pagerank
from talentlens.operators.itemsets import frequent_itemsets
from talentlens.operators.links import select_skill_names, collect_offer_skill_sets
from talentlens.operators.sizing import overall, ensure_min_partitions
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables


def compute_skill_pairs(
    baskets: DataFrame, skills: DataFrame, min_offers: int
) -> DataFrame:
    """Compute lift and Jaccard index per unordered skill pair in at least ``min_offers`` offers."""
    item, other = col("item"), col("other")
    pair_counts = materialize(count_pairs(baskets))
    skill_counts = (
        pair_counts.filter(item == other)
        .join(select_skill_names(skills), item == col("skill_id"))
        .select("item", "skill", "count")
    )
    count_a = col("offers_a")
    count_b = col("offers_b")
    count_both = col("count")
    total_offers = overall(baskets, count("*").cast("double"))
    return (
        pair_counts.filter(count_both >= min_offers)
        .join(skill_counts.toDF("item", "skill_a", "offers_a"), "item")
        .join(skill_counts.toDF("other", "skill_b", "offers_b"), "other")
        .filter(col("skill_a") < col("skill_b"))
        .select(
            "skill_a",
            "skill_b",
            count_a,
            count_b,
            count_both.alias("offers_both"),
            (count_both * total_offers / (count_a.cast("double") * count_b)).alias(
                "lift"
            ),
            (count_both / (count_a + count_b - count_both)).alias("jaccard"),
        )
    )


def compute_centrality_scores(baskets: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's degree and its PageRank weighted by co-occurrence count."""
    pairs = count_pairs(baskets).filter(col("item") != col("other"))
    edges = materialize(pairs.toDF("source", "target", "weight"))
    nodes = select_skill_names(skills).withColumnRenamed("skill_id", "node")
    return (
        nodes.join(edges.groupBy(col("source").alias("node")).count(), "node", "left")
        .join(pagerank(nodes.select("node"), edges), "node")
        .select("skill", coalesce("count", lit(0)).alias("degree"), "score")
    )


def find_skill_families(edges: DataFrame, skills: DataFrame) -> DataFrame:
    """Label each skill with the smallest skill name in its connected component."""
    components = connected_components(edges.select("skill_a", "skill_b")).toDF(
        "skill", "family"
    )
    return (
        select_skill_names(skills)
        .join(components, "skill", "left")
        .select("skill", coalesce("family", "skill").alias("family"))
        .withColumn("family_size", count("*").over(Window.partitionBy("family")))
    )


def find_frequent_skill_sets(
    baskets: DataFrame, skills: DataFrame, min_offers: int, one_in: int, max_size: int
) -> DataFrame:
    """Find skill sets in at least ``min_offers`` offers with support of at least ``1 / one_in``."""
    weighted_baskets = materialize(
        baskets.groupBy("items").agg(count("*").alias("weight"))
    )
    total_offers = weighted_baskets.agg(F.sum("weight")).first()[0] or 1
    itemsets = frequent_itemsets(
        ensure_min_partitions(weighted_baskets),
        max(min_offers, total_offers / one_in),
        max_size,
    )
    return (
        itemsets.withColumn("skill_id", explode("items"))
        .join(select_skill_names(skills), "skill_id")
        .groupBy("items", "count")
        .agg(array_join(sort_array(collect_list("skill")), ";").alias("stack"))
        .select(
            "stack",
            size("items").alias("size"),
            col("count").alias("offer_count"),
            (col("count") / total_offers).alias("support"),
        )
    )


@job
def skill_cooccurrence(
    spark: SparkSession, data_dir: str, *, min_offers: int = 3
) -> DataFrame:
    """Find skill pairs that co-occur in offers, with their lift and Jaccard index."""
    tables = Tables(spark, data_dir)
    baskets = collect_offer_skill_sets(tables.job_offer_skills, tables.skills)
    return compute_skill_pairs(baskets, tables.skills, min_offers)


@job
def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score skills by their centrality in the co-occurrence graph."""
    tables = Tables(spark, data_dir)
    return compute_centrality_scores(
        collect_offer_skill_sets(tables.job_offer_skills, tables.skills), tables.skills
    )


@job
def skill_families(
    spark: SparkSession, data_dir: str, *, min_offers: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster skills into families connected by strong co-occurrence in offers."""
    pairs = skill_cooccurrence(spark, data_dir, min_offers=min_offers)
    return find_skill_families(
        pairs.filter(col("jaccard") >= min_jaccard), Tables(spark, data_dir).skills
    )


@job
def frequent_skill_stacks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_offers: int = 5,
    one_in: int = 500,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent skill itemsets from job offers."""
    tables = Tables(spark, data_dir)
    baskets = collect_offer_skill_sets(tables.job_offer_skills, tables.skills)
    return find_frequent_skill_sets(
        baskets, tables.skills, min_offers, one_in, max_size
    )
