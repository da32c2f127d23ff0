"""Streaming upserts of job offers and their skill links from the offer feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from talentlens.functions.dates import utc_now
from talentlens.functions.offers import has_offer_id
from talentlens.jobs import job
from talentlens.plans.offers import (
    UPDATABLE_COLUMNS,
    INSERT_ONLY_COLUMNS,
    read_departments_or_empty,
    deduplicate_sightings,
    merge_offers,
)
from talentlens.schemas import JOB_OFFER_SKILLS, JOB_OFFERS, RAW_OFFERS, Table
from talentlens.scratch import staged
from talentlens.sources.tables import Tables
from talentlens.streaming.feeds import (
    DEFAULT_BATCHES,
    read_backlog_feed,
    process_available_data,
    write_stream_to_store,
)
from talentlens.threads import concurrently
from talentlens.warehouse.changes import append_row_versions
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Transaction
from talentlens.warehouse.views import with_skill_count

# The minimum and maximum ``seq`` merged into each offer. ``first_seen`` is null for an offer stored
# before it appeared in the feed; the feed must never change that offer's insert-only columns.
FEED_POSITIONS = Table(
    "offer_feed_positions",
    {
        "external_id": "string",
        "first_seen": "bigint",
        "last_seen": "bigint",
        "version": "bigint",
    },
    key=("external_id",),
    versioned_by=("external_id",),
)


def reconcile_offers(
    batch: DataFrame, offers: DataFrame, positions: DataFrame
) -> DataFrame:
    """Choose between incoming and stored column values for each offer in a deduplicated batch.

    Insert-only columns are overwritten only by an earlier sighting and updatable columns only by a
    later one, so the merge is idempotent and independent of arrival order. Each row also includes
    the existing offer as ``stored`` and a ``moves`` flag that is true if its feed position changes.
    """
    incoming = col("arrived")
    stored = col("stored")
    position = col("seen")
    is_earlier = stored.isNull() | (incoming["first_seen"] < position["first_seen"])
    is_later = position.isNull() | (incoming["last_seen"] > position["last_seen"])

    def resolve_columns(
        names: Sequence[str], condition: Column, fallback: Column
    ) -> list[Column]:
        return [
            when(condition, incoming[name]).otherwise(fallback[name]).alias(name)
            for name in names
        ]

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("external_id", struct("*").alias(name))

    return (
        to_struct(batch, "arrived")
        .join(to_struct(offers, "stored"), "external_id", "left")
        .join(to_struct(positions, "seen"), "external_id", "left")
        .select(
            "external_id",
            "arrived.skills",
            "stored",
            (coalesce(is_earlier, lit(False)) | is_later).alias("moves"),
            *resolve_columns(INSERT_ONLY_COLUMNS, is_earlier, stored),
            *resolve_columns(UPDATABLE_COLUMNS, is_later, stored),
            *resolve_columns(["first_seen"], is_earlier, position),
            *resolve_columns(["last_seen"], is_later, position),
        )
    )


def merge_sightings(txn: Transaction, batch: DataFrame, now: datetime) -> None:
    """Merge a batch from ``deduplicate_sightings`` into the offer, skill and link tables."""
    external_ids = batch.select("external_id")
    stored, positions = (
        txn.look_up(table, external_ids) for table in (JOB_OFFERS, FEED_POSITIONS)
    )
    with staged(reconcile_offers(batch, stored, positions)) as reconciled:
        existing = reconciled.filter(isnotnull("stored")).select("stored.*")
        concurrently(
            batch.sparkSession,
            lambda: merge_offers(
                txn, reconciled, now, INSERT_ONLY_COLUMNS + UPDATABLE_COLUMNS, existing
            ),
            lambda: append_row_versions(
                txn, FEED_POSITIONS, reconciled.filter("moves")
            ),
        )


def offer_upsert_query(
    feed: DataFrame, aliases: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build the streaming query that upserts raw offers into a warehouse."""

    def process_batch(txn: Transaction, sightings: DataFrame) -> None:
        departments = read_departments_or_empty(warehouse)
        with staged(
            deduplicate_sightings(sightings, col("seq"), aliases, departments)
        ) as batch:
            merge_sightings(txn, batch, utc_now())

    offers_with_id = feed.filter(has_offer_id())
    return write_stream_to_store(
        offers_with_id, warehouse.market, "offer_upserts", process_batch, cache=False
    )


@job
def stream_offer_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the offer feed in micro-batches and return all offers with their skill counts."""
    warehouse = Warehouse.open(spark, data_dir, warehouse_dir)
    feed = read_backlog_feed(warehouse.market, data_dir, RAW_OFFERS, batches)
    process_available_data(
        spark,
        offer_upsert_query(feed, Tables(spark, data_dir).skill_aliases, warehouse),
    )
    return with_skill_count(warehouse.market.snapshot(), JOB_OFFER_SKILLS)
