"""Streaming per-skill aggregations over survey responses and offer-skill links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from talentlens.functions.numbers import decimal_mean
from talentlens.jobs import job
from talentlens.operators.links import select_skill_names
from talentlens.operators.mentions import get_respondent_skills, annual_salary_usd
from talentlens.operators.sizing import broadcast_if_small
from talentlens.plans.summary import TOP_DEPARTMENT, top_departments
from talentlens.schemas import (
    JOB_OFFER_SKILLS,
    LATEST_SURVEY_QUESTIONS,
    MARKET_SUMMARY,
    SURVEY_RESPONSES,
    Table,
)
from talentlens.sources.tables import Tables
from talentlens.streaming.feeds import (
    DEFAULT_BATCHES,
    read_backlog_feed,
    process_available_data,
    read_committed_feed,
    write_stream_to_store,
    make_upsert_sink,
)
from talentlens.warehouse.changes import replace_rows
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Store, Transaction

LIVE_SURVEY_STATS = Table(
    "live_survey_stats",
    {
        "skill": "string",
        "survey_year": "int",
        "usage_count": "bigint",
        "avg_salary_usd": "double",
    },
    key=("skill", "survey_year"),
)

# Links whose offer is missing or has no department are counted under a null ``dept_code``.
LIVE_DEPARTMENT_LINKS = Table(
    "live_department_links",
    {"skill_id": "bigint", "dept_code": "string", "links": "bigint"},
)
LIVE_SUMMARY = Table(
    "live_market_summary",
    {
        "skill_id": "bigint",
        "skill": "string",
        **{
            name: MARKET_SUMMARY.columns[name]
            for name in ("job_offer_count", *TOP_DEPARTMENT)
        },
    },
    key=("skill_id",),
)


def survey_stats_query(
    feed: DataFrame, aliases: DataFrame, store: Store
) -> DataStreamWriter:
    """Build the streaming query for respondent count and mean salary per skill and year."""
    with_salary = feed.withColumn("pay", annual_salary_usd())
    statistics = (
        get_respondent_skills(
            with_salary, aliases, ["survey_year", "pay"], LATEST_SURVEY_QUESTIONS
        )
        .groupBy(*LIVE_SURVEY_STATS.key)
        .agg(
            count("*").alias("usage_count"),
            decimal_mean(col("pay")).alias("avg_salary_usd"),
        )
    )
    return write_stream_to_store(
        statistics, store, LIVE_SURVEY_STATS.name, make_upsert_sink(LIVE_SURVEY_STATS)
    )


def market_summary_query(
    feed: DataFrame,
    offers: DataFrame,
    skills: DataFrame,
    departments: DataFrame,
    store: Store,
) -> DataStreamWriter:
    """Build the streaming query that maintains each linked skill's offer count and top department.

    The only state is one count per skill and department. Ids increase with every load, so a batch
    reads only the row groups within its id range, and shuffles them only if the batch is large.
    """
    group_keys = ["skill_id", "dept_code"]
    offer_departments = offers.select(col("id").alias("job_offer_id"), "dept_code")

    def process_batch(txn: Transaction, links: DataFrame) -> None:
        min_id, max_id = links.agg(F.min("job_offer_id"), F.max("job_offer_id")).first()
        offers_in_range = offer_departments.filter(
            col("job_offer_id").between(lit(min_id), lit(max_id))
        )
        offer_ids = broadcast_if_small(links.select("job_offer_id"))
        enriched_links = links.join(
            offers_in_range.join(offer_ids, "job_offer_id", "left_semi"),
            "job_offer_id",
            "left",
        )
        combined = txn.read(LIVE_DEPARTMENT_LINKS).union(
            enriched_links.select(*group_keys, lit(1))
        )
        counts = txn.overwrite(
            LIVE_DEPARTMENT_LINKS,
            combined.groupBy(*group_keys).agg(F.sum("links").alias("links")),
        )
        affected_skill_ids = links.select("skill_id").distinct()
        affected_counts = counts.join(affected_skill_ids, "skill_id", "left_semi")
        summary = (
            affected_counts.groupBy("skill_id")
            .agg(F.sum("links").alias("job_offer_count"))
            .join(select_skill_names(skills), "skill_id")
            .join(top_departments(affected_counts, departments), "skill_id", "left")
        )
        replace_rows(txn, LIVE_SUMMARY, summary, replaced=affected_skill_ids)

    return write_stream_to_store(feed, store, LIVE_SUMMARY.name, process_batch)


@job
def stream_survey_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update per-skill usage and mean salary from the survey response stream."""
    store = Warehouse.open(spark, data_dir, warehouse_dir).market
    feed = read_backlog_feed(store, data_dir, SURVEY_RESPONSES, batches)
    process_available_data(
        spark, survey_stats_query(feed, Tables(spark, data_dir).skill_aliases, store)
    )
    return store.read(LIVE_SURVEY_STATS)


@job
def stream_market_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each skill's offer count and top department from the link stream."""
    tables = Tables(spark, data_dir)
    store = Warehouse.open(spark, data_dir, warehouse_dir).market
    if source := tables.commit_of(JOB_OFFER_SKILLS):
        outputs = (LIVE_SUMMARY, LIVE_DEPARTMENT_LINKS)
        feed = read_committed_feed(
            store, LIVE_SUMMARY.name, outputs, source, JOB_OFFER_SKILLS, batches
        )
    else:
        feed = read_backlog_feed(store, data_dir, JOB_OFFER_SKILLS, batches)
    query = market_summary_query(
        feed, tables.job_offers, tables.skills, tables.departments, store
    )
    process_available_data(spark, query)
    return store.read(LIVE_SUMMARY).drop("skill_id")
