"""Employer analytics: hiring profiles, company name resolution and competitor similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    lower,
    posexplode,
    quarter,
    regexp_replace,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    year,
)

from talentlens.jobs import job
from talentlens.operators.graphs import connected_components
from talentlens.operators.links import (
    join_links_to_offers,
    select_skill_names,
    collect_offer_skill_sets,
)
from talentlens.operators.neighbours import nearest_neighbours
from talentlens.operators.ranking import most_frequent
from talentlens.operators.spelling import build_single_edit_edges
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables, write_table

PERMANENT_CONTRACT = "CDI"
LEGAL_FORMS = ("sas", "sarl")

# Below this length, names one edit apart too often belong to different companies.
MIN_FUZZY_MATCH_LENGTH = 8

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_PRECISION = 14


def build_hiring_profiles(
    offers: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Summarize each company's offer volume, departments, date range and most requested skill."""
    skill_stats = (
        join_links_to_offers(links, offers.dropna(subset="company"), "company")
        .groupBy("company", "skill_id")
        .count()
        .join(select_skill_names(skills), "skill_id")
        .groupBy("company")
        .agg(
            F.count("*").alias("skill_count"),
            most_frequent("skill", "count").alias("top_skill"),
        )
    )
    permanent_count = count_if(col("contract_type") == PERMANENT_CONTRACT)
    return (
        offers.dropna(subset="company")
        .groupBy("company")
        .agg(
            F.count("*").alias("offer_count"),
            count_distinct("dept_code").alias("dept_count"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            (permanent_count / F.count("*")).alias("permanent_share"),
        )
        .join(skill_stats, "company", "left")
        .fillna(0, "skill_count")
    )


def company_key(company: Column | str) -> Column:
    """Normalize a name to lowercase alphanumerics without its legal suffix, preserving accents."""
    normalized = trim(regexp_replace(lower(company), r"[^\p{L}\p{N}]+", " "))
    return regexp_replace(normalized, rf"(?:\A| )(?:{'|'.join(LEGAL_FORMS)})\z| ", "")


def canonicalize_company_names(offers: DataFrame) -> DataFrame:
    """Cluster company names whose keys are equal or transitively linked by single edits.

    Each ``company`` gets its cluster's most frequent spelling as ``employer``, plus cluster counts.
    """
    spellings = materialize(
        offers.dropna(subset="company")
        .groupBy("company")
        .count()
        .withColumn("node", company_key("company"))
    )
    long_keys = spellings.filter(length("node") >= MIN_FUZZY_MATCH_LENGTH).select(
        "node"
    )
    components = connected_components(
        build_single_edit_edges(long_keys.distinct().toDF("word"))
    )
    # Names with an empty key are singletons. Keys have no spaces, so the prefix avoids collisions.
    cluster_key = when(col("node") == "", concat(lit(" "), "company")).otherwise(
        coalesce("component", "node")
    )
    clustered = spellings.join(components, "node", "left").withColumn(
        "group", cluster_key
    )
    employers = clustered.groupBy("group").agg(
        most_frequent("company", "count").alias("employer"),
        F.count("*").alias("spelling_count"),
        F.sum("count").alias("offer_count"),
    )
    return (
        clustered.select("company", "group")
        .join(materialize(employers), "group")
        .drop("group")
    )


def build_skill_vectors(
    offers: DataFrame, links: DataFrame, skills: DataFrame, min_offers: int
) -> DataFrame:
    """Build L2-normalized skill count vectors for companies with enough linked offers."""
    index = (row_number().over(Window.orderBy("id")) - 1).alias("index")
    norm = col("length")
    # Each offer has exactly one skill at position 0, so counting those rows gives the offer count.
    return (
        join_links_to_offers(
            collect_offer_skill_sets(links, skills),
            offers.dropna(subset="company"),
            "company",
        )
        .select("company", posexplode("items").alias("place", "id"))
        .groupBy("company", "id")
        .agg(
            F.count("*").alias("count"),
            count_if(col("place") == 0).alias("first_places"),
        )
        .join(skills.select("id", index), "id")
        .groupBy(col("company").alias("key"))
        .agg(
            sort_array(collect_list(struct("index", "count"))).alias("entries"),
            sqrt(F.sum(F.pow("count", 2))).alias("length"),
            F.sum("first_places").alias("offers"),
        )
        .filter(col("offers") >= min_offers)
        .select(
            "key",
            col("entries.index").alias("indices"),
            transform("entries.count", lambda count: count / norm).alias("values"),
        )
    )


def employer_sketches(
    offers: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of companies per skill and quarter."""
    published_at = col("published_at")
    period = concat_ws("-Q", year(published_at), quarter(published_at)).alias("period")
    # Hash the name because sketches ignore empty strings. This also makes the join much narrower.
    company_hash = xxhash64("company").alias("company")
    return (
        join_links_to_offers(
            links,
            offers.dropna(subset=["company", "published_at"]),
            period,
            company_hash,
        )
        .groupBy("skill_id", "period")
        .agg(
            F.count("*").alias("offer_count"),
            hll_sketch_agg("company", _SKETCH_PRECISION).alias("sketch"),
        )
        .join(select_skill_names(skills), "skill_id")
        .select("skill", "period", "offer_count", "sketch")
    )


def estimate_employer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employers per sketch, adding a merged 'all' period for each skill."""
    skill_totals = sketches.groupBy("skill").agg(
        lit("all").alias("period"),
        F.sum("offer_count").alias("offer_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    all_sketches = sketches.unionByName(skill_totals)
    return all_sketches.withColumn("employers", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


@job
def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each employer's hiring volume, locations, date range and most requested skill."""
    tables = Tables(spark, data_dir)
    return build_hiring_profiles(
        tables.job_offers, tables.job_offer_skills, tables.skills
    )


@job
def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve employer name variants that differ by case, punctuation, legal form or typos."""
    return canonicalize_company_names(Tables(spark, data_dir).job_offers)


@job
def similar_employers(
    spark: SparkSession, data_dir: str, *, min_offers: int = 5, limit: int = 5
) -> DataFrame:
    """Find each employer's closest competitors by similarity of requested skills."""
    tables = Tables(spark, data_dir)
    vectors = build_skill_vectors(
        tables.job_offers, tables.job_offer_skills, tables.skills, min_offers
    )
    return nearest_neighbours(vectors, limit).withColumnRenamed("key", "company")


@job
def approx_employers_per_skill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct employers per skill, by quarter and overall, using HyperLogLog sketches."""
    tables = Tables(spark, data_dir)
    sketches = employer_sketches(
        tables.job_offers, tables.job_offer_skills, tables.skills
    )
    return estimate_employer_counts(
        write_table(sketches, output_dir, "employer-sketches")
    )
