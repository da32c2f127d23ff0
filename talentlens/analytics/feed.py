"""Offer lifecycle analytics: version history, repost detection and feed health."""

from __future__ import annotations

import operator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from talentlens.functions.offers import has_offer_id, poll_date
from talentlens.functions.text import digest, normalize
from talentlens.jobs import job
from talentlens.operators.links import join_links_to_offers, select_skill_names
from talentlens.operators.sequences import with_runs
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables, write_table

REPOST_WINDOW = timedelta(days=30)


def build_offer_versions(raw_offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per offer and run of unchanged tracked fields."""
    tracked_fields = struct(
        col("intitule").alias("title"),
        col("entreprise.nom").alias("company"),
        col("salaire.libelle").alias("salary_label"),
        col("type_contrat").alias("contract_type"),
    )
    sightings = (
        raw_offers.filter(has_offer_id())
        .select(
            col("id").alias("external_id"),
            "fetched_at",
            "seq",
            tracked_fields.alias("tracked"),
        )
        .distinct()
    )
    runs = with_runs(
        sightings, ["external_id"], ["fetched_at", "seq"], "tracked", operator.eq
    )

    # Also assign each version's first row to the previous version, to supply its valid_to.
    run = col("run")
    versions = when(col("opens_run") & (run > 1), array(run, run - 1)).otherwise(
        array(run)
    )
    in_version = col("version") == run
    return (
        runs.withColumn("version", explode(versions.cast("array<int>")))
        .groupBy("external_id", "version")
        .agg(
            any_value(when(in_version, col("tracked")), True).alias("tracked"),
            F.min(when(in_version, col("fetched_at"))).alias("valid_from"),
            F.min(when(~in_version, col("fetched_at"))).alias("valid_to"),
            count_if(in_version).alias("sightings"),
        )
        .select(
            "external_id", "version", "tracked.*", "valid_from", "valid_to", "sightings"
        )
    )


def find_repost_chains(
    offers: DataFrame, max_gap: timedelta = REPOST_WINDOW
) -> DataFrame:
    """Chain successive offers that share a department, company and title, up to ``max_gap`` apart.

    An offer missing any of these fields or a publication date forms its own chain.
    """
    has_key = (
        col("dept_code").isNotNull() & (col("company") != "") & (col("title") != "")
    )
    vacancy_key = when(has_key, array("dept_code", "company", "title")).otherwise(
        array(col("id").cast("string"))
    )
    order_cols = ["published_at", "external_id", "id"]
    normalized = offers.withColumns(
        {name: normalize(name) for name in ("company", "title")}
    )
    posts = materialize(
        with_runs(
            normalized.select(digest(vacancy_key).alias("vacancy"), *order_cols),
            keys=["vacancy"],
            order=order_cols,
            state="published_at",
            continues=lambda previous, current: current <= previous + lit(max_gap),
        )
    )
    # Aggregate and join back per slice, so long chains don't cause skew.
    slice_keys = ["vacancy", "run", "slice"]
    chain_window = Window.partitionBy("vacancy", "run")
    chains = (
        posts.groupBy(*slice_keys)
        .agg(
            F.min(struct("place", "external_id")).alias("first"),
            count("*").alias("size"),
        )
        .withColumns(
            {
                "first": F.min("first").over(chain_window),
                "size": F.sum("size").over(chain_window),
            }
        )
    )
    return posts.join(chains, slice_keys).select(
        "id",
        "external_id",
        col("first.external_id").alias("first_external_id"),
        (col("place") - col("first.place")).alias("repost_number"),
        col("size").alias("chain_size"),
    )


def demand_by_vacancy(
    offers: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Count offers and distinct repost chains per skill, ignoring orphaned links."""
    chains = materialize(find_repost_chains(offers).select("id", "first_external_id"))
    vacancy_count = count_distinct("first_external_id")
    return (
        join_links_to_offers(links, chains, "first_external_id")
        .groupBy("skill_id")
        .agg(
            count("*").alias("offer_count"),
            vacancy_count.alias("vacancy_count"),
            (1 - vacancy_count / count("*")).alias("repost_share"),
        )
        .join(select_skill_names(skills), "skill_id")
        .select("skill", "offer_count", "vacancy_count", "repost_share")
    )


def _count_deliveries(sightings: DataFrame) -> DataFrame:
    """Count sightings, duplicates and late-arriving rows per keyword and day.

    A row is late if any row from a later day arrived before it. This only requires each day's
    minimum ``seq``, so the unpartitioned window has one row per day rather than per sighting.
    """
    later_days_window = Window.orderBy(desc("poll_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    late_cutoffs = (
        sightings.groupBy("poll_date")
        .agg(F.min("seq").alias("first_seq"))
        .select(
            "poll_date",
            F.min("first_seq").over(later_days_window).alias("overtaken_at"),
        )
    )
    return (
        sightings.join(late_cutoffs, "poll_date")
        .groupBy("keyword", "poll_date")
        .agg(
            count("*").alias("sightings"),
            F.sum(col("count") - 1).alias("copies"),
            count_if(col("seq") > col("overtaken_at")).alias("late_rows"),
        )
    )


def _count_offers(sightings: DataFrame) -> DataFrame:
    """Count distinct, new and exclusive offers per keyword and day.

    Pre-aggregation limits each offer's window partition to one row per keyword and day.
    """
    offer_window = Window.partitionBy("id")
    return (
        sightings.filter(has_offer_id())
        .groupBy("id", "keyword", "poll_date")
        .agg(F.min(struct("fetched_at", "seq")).alias("earliest"))
        .withColumns(
            {
                "is_new": col("earliest") == F.min("earliest").over(offer_window),
                "is_exclusive": F.min("keyword").over(offer_window)
                == F.max("keyword").over(offer_window),
            }
        )
        .groupBy("keyword", "poll_date")
        .agg(
            count("*").alias("offer_count"),
            count_if("is_new").alias("new_offers"),
            count_if("is_exclusive").alias("exclusive_offers"),
        )
    )


def compute_daily_keyword_stats(raw_offers: DataFrame) -> DataFrame:
    """Compute daily delivery and offer counts for each search keyword."""
    sightings = materialize(
        raw_offers.groupBy("seq", "fetched_at", "keyword", "id")
        .count()
        .withColumn("poll_date", poll_date())
    )
    join_keys = ["keyword", "poll_date"]
    offer_count_cols = ["offer_count", "new_offers", "exclusive_offers"]
    return (
        _count_deliveries(sightings)
        .join(_count_offers(sightings), join_keys, "left")
        .fillna(0, offer_count_cols)
        .select(*join_keys, "sightings", "copies", *offer_count_cols, "late_rows")
    )


@job
def offer_change_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each offer's version history across polls, with validity intervals."""
    versions = build_offer_versions(Tables(spark, data_dir).raw_offers)
    return write_table(versions, output_dir, "offer-history")


@job
def offer_repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link offers that repost a vacancy under new ids, so demand can be counted by vacancy."""
    return find_repost_chains(Tables(spark, data_dir).job_offers).drop("id")


@job
def vacancy_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vacancies per skill and report the share of offers that are reposts."""
    tables = Tables(spark, data_dir)
    return demand_by_vacancy(tables.job_offers, tables.job_offer_skills, tables.skills)


@job
def offer_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed metrics per keyword: new and exclusive offers, duplicates and late rows."""
    return compute_daily_keyword_stats(Tables(spark, data_dir).raw_offers)
