"""Streaming aggregations over the offer feed, by skill, department and listing session.

Late data is never dropped, so these queries have no watermark and their state grows with the feed.
State is keyed by sighting or by offer, which avoids skew. On a cluster it is stored in RocksDB.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from talentlens.functions.numbers import per_million
from talentlens.functions.offers import (
    department_code,
    has_offer_id,
    offer_text,
    poll_date,
)
from talentlens.jobs import job
from talentlens.operators.tagging import tag_documents
from talentlens.schemas import RAW_OFFERS, Table
from talentlens.sources.tables import Tables
from talentlens.streaming.feeds import (
    DEFAULT_BATCHES,
    read_backlog_feed,
    process_available_data,
    write_stream_to_store,
    make_upsert_sink,
)
from talentlens.warehouse.changes import append_row_versions
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Store, Transaction

SESSION_GAP = timedelta(days=7)

DAILY_SKILL_DEMAND = Table(
    "daily_skill_demand",
    {"poll_date": "date", "skill": "string", "offer_count": "bigint"},
    key=("poll_date", "skill"),
)
DEPARTMENT_ACTIVITY = Table(
    "department_activity",
    {"window_start": "date", "dept_code": "string", "sightings": "bigint"},
    key=("window_start", "dept_code"),
)
LISTING_SESSIONS = Table(
    "listing_spells",
    {
        "external_id": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "sightings": "bigint",
        "keywords": "array<string>",
        "version": "bigint",
    },
    key=("external_id", "first_seen"),
    versioned_by=("external_id",),
)


def daily_demand_query(
    feed: DataFrame, aliases: DataFrame, store: Store
) -> DataStreamWriter:
    """Build the query that counts distinct offers per day and skill."""
    texts = feed.filter(has_offer_id()).select(
        poll_date().alias("poll_date"), "id", offer_text().alias("text")
    )
    counts = (
        tag_documents(texts, aliases)
        .groupBy(*DAILY_SKILL_DEMAND.key)
        .agg(count("*").alias("offer_count"))
    )
    return write_stream_to_store(
        counts, store, DAILY_SKILL_DEMAND.name, make_upsert_sink(DAILY_SKILL_DEMAND)
    )


def department_activity_query(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Build the query that counts sightings per department over a 7-day window sliding daily."""
    counts = (
        feed.filter(has_offer_id())
        .select(
            "seq",
            "fetched_at",
            department_code("lieu_travail.commune").alias("dept_code"),
        )
        .dropna(subset="dept_code")
        .dropDuplicates(["seq"])
        .groupBy(window("fetched_at", "7 days", "1 day"), "dept_code")
        .agg(count("*").alias("sightings"))
        .select(
            col("window.start").cast("date").alias("window_start"),
            "dept_code",
            "sightings",
        )
    )
    return write_stream_to_store(
        counts, store, DEPARTMENT_ACTIVITY.name, make_upsert_sink(DEPARTMENT_ACTIVITY)
    )


def with_rate_per_million(activity: DataFrame, departments: DataFrame) -> DataFrame:
    """Add sightings ``per_million`` inhabitants, using current populations; null where unknown."""
    populated_departments = departments.filter(col("population") > 0)
    rate = per_million(col("sightings"), col("population")).alias("per_million")
    joined = activity.join(
        populated_departments, col("dept_code") == col("dep"), "left"
    )
    return joined.select(*activity.columns, rate)


def merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Merge each offer's time spans into sessions, split at gaps longer than ``SESSION_GAP``."""
    offer_window = Window.partitionBy("external_id").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        offer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("returns", col("first_seen") > previous_end + lit(SESSION_GAP))
        .withColumn("spell", count_if("returns").over(offer_window))
        .groupBy("external_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            array_distinct(flatten(collect_set("keywords"))).alias("keywords"),
        )
        .drop("spell")
    )


def listing_sessions_query(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Build the query that maintains the sessions during which each offer stays listed.

    Without a watermark, Spark's session windows would have to re-emit all sessions on every batch.
    Instead, only the offers in a batch get a new version of their sessions, in which a late row may
    merge two sessions. Gaps within a day never exceed ``SESSION_GAP``, so each batch is
    pre-aggregated to one span per offer and day.
    """

    def sink(txn: Transaction, sightings: DataFrame) -> None:
        daily_spans = sightings.groupBy("external_id", poll_date().alias("day")).agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("sightings"),
            collect_set("keyword").alias("keywords"),
        )
        existing_sessions = txn.look_up(
            LISTING_SESSIONS, sightings.select("external_id")
        )
        spans = daily_spans.drop("day").unionByName(
            existing_sessions.drop("version", "_file")
        )
        append_row_versions(txn, LISTING_SESSIONS, merge_spans_into_sessions(spans))

    sightings = feed.filter(has_offer_id()).select(
        "seq", col("id").alias("external_id"), "keyword", "fetched_at"
    )
    return write_stream_to_store(
        sightings.dropDuplicates(["seq"]), store, LISTING_SESSIONS.name, sink
    )


@job
def stream_daily_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Tag offers as they arrive and maintain a daily count of listed offers per skill."""
    store = Warehouse.open(spark, data_dir, warehouse_dir).market
    feed = read_backlog_feed(store, data_dir, RAW_OFFERS, batches)
    process_available_data(
        spark, daily_demand_query(feed, Tables(spark, data_dir).skill_aliases, store)
    )
    return store.read(DAILY_SKILL_DEMAND)


@job
def stream_department_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track offer sightings per department over a 7-day sliding window, relative to population."""
    warehouse = Warehouse.open(spark, data_dir, warehouse_dir)
    feed = read_backlog_feed(warehouse.market, data_dir, RAW_OFFERS, batches)
    process_available_data(spark, department_activity_query(feed, warehouse.market))
    activity = warehouse.market.read(DEPARTMENT_ACTIVITY)
    return with_rate_per_million(activity, warehouse.departments())


@job
def stream_offer_listing_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize the feed to track how long each offer stays listed and when it is relisted."""
    store = Warehouse.open(spark, data_dir, warehouse_dir).market
    process_available_data(
        spark,
        listing_sessions_query(
            read_backlog_feed(store, data_dir, RAW_OFFERS, batches), store
        ),
    )
    sessions = store.read(LISTING_SESSIONS).withColumn(
        "keyword_count", size("keywords").cast("bigint")
    )
    return sessions.drop("keywords", "version")
