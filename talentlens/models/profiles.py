"""K-means segmentation of surveyed developers by the skills they use."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
)

from talentlens.jobs import job
from talentlens.models.encoding import fit_presence_encoder
from talentlens.operators.mentions import build_respondent_profiles
from talentlens.operators.ranking import concat_by_rank, top_per_group
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables

log = logging.getLogger(__name__)

_SEED = 1


def assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the multi-hot encoded ``skills`` arrays."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    vectors = fit_presence_encoder(profiles, "skills").transform(profiles)
    kmeans = KMeans(
        k=clusters, predictionCol="cluster", maxIter=10, tol=0.01, seed=_SEED
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``size`` and the ``share`` of its members with each ``skill``."""
    # Each member has exactly one skill at position 0, so counting those rows gives the cluster size.
    return (
        members.select("cluster", posexplode("skills").alias("place", "skill"))
        .groupBy("cluster", "skill")
        .agg(
            count("*").alias("users"), count_if(col("place") == 0).alias("first_places")
        )
        .withColumn("size", F.sum("first_places").over(Window.partitionBy("cluster")))
        .select("cluster", "size", "skill", (col("users") / col("size")).alias("share"))
    )


def with_centroid_distance(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each member's squared Euclidean distance to its cluster centroid.

    For a centroid m, this is |m|^2 plus the sum of 1 - 2 * m[i] over the member's skills i.
    """
    share = col("share")
    centroids_with_norms = centroids.withColumn(
        "length", F.sum(share * share).over(Window.partitionBy("cluster"))
    )
    squared_distance = greatest(F.max("length") + F.sum(1 - 2 * share), lit(0.0))
    return (
        members.withColumn("skill", explode("skills"))
        .join(centroids_with_norms, ["cluster", "skill"])
        .groupBy("row_id", "cluster")
        .agg(
            count("*").alias("skill_count"), squared_distance.alias("squared_distance")
        )
        .select("row_id", "skill_count", "cluster", "squared_distance")
    )


def describe_clusters(centroids: DataFrame, limit: int = 5) -> DataFrame:
    """Return each cluster's size and most common skills."""
    top_skills = top_per_group(centroids, ["cluster"], [desc("share"), "skill"], limit)
    return top_skills.groupBy("cluster", "size").agg(
        concat_by_rank("skill").alias("common_skills")
    )


@job
def cluster_developer_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Cluster surveyed developers with at least one skill and log a summary of each cluster."""
    tables = Tables(spark, data_dir)
    profiles = build_respondent_profiles(
        ensure_min_partitions(tables.survey_responses), tables.skill_aliases
    )
    non_empty_profiles = materialize(profiles.filter(F.size("skills") > 0))
    members = materialize(assign_clusters(non_empty_profiles, clusters))
    centroids = materialize(compute_centroids(members))
    for cluster, size, skills in sorted(describe_clusters(centroids).collect()):
        log.info(
            "Profile %d has %d developers, who mostly use %s", cluster, size, skills
        )
    return with_centroid_distance(members, centroids)
