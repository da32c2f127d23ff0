"""Retention: offers are deleted a fixed number of months after their publication."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from talentlens.functions.dates import months_before, timestamp, utc_now
from talentlens.jobs import job
from talentlens.operators.merging import find_new_rows
from talentlens.operators.sizing import BROADCAST_ROWS
from talentlens.plans.context import Run
from talentlens.plans.summary import (
    prepare_summary,
    store_summary,
    stored_summary,
    summarize,
)
from talentlens.schemas import (
    JOB_OFFER_SKILLS,
    JOB_OFFERS,
    LATEST_SURVEY_YEAR,
    MARKET_SUMMARY,
    SKILLS,
    Table,
)
from talentlens.scratch import materialize, materialize_with_metrics, staged
from talentlens.threads import concurrently
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Transaction

log = logging.getLogger(__name__)

RETENTION_MONTHS = 6

# Fixed so the cutoff never implicitly depends on the clock. The purge command passes its own time.
DEFAULT_RUN_TIME = datetime(2025, 12, 31, 12)


def is_expired(run_time: datetime, months: int = RETENTION_MONTHS) -> Column:
    """Check if an offer was published strictly before the cutoff. Undated offers never expire."""
    if months < 0:
        raise ValueError("The retention period can't be negative")
    published_at = col("published_at")
    return published_at.isNotNull() & (
        published_at < months_before(timestamp(run_time), months)
    )


def purge_offers(
    txn: Transaction, run_time: datetime, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Delete expired offers and their skill links, and return the deleted links."""
    expired = is_expired(run_time, months)
    metric_exprs = {"rows": count("*"), "files": collect_set("_file")}
    expired_offers, offer_metrics = materialize_with_metrics(
        txn.look_up(JOB_OFFERS, expired).select(
            col("id").alias("job_offer_id"), "_file"
        ),
        **metric_exprs,
    )
    ids = expired_offers.select("job_offer_id")
    expired_links, link_metrics = materialize_with_metrics(
        txn.look_up(JOB_OFFER_SKILLS, ids, offer_metrics["rows"] <= BROADCAST_ROWS),
        **metric_exprs,
    )
    log.info("Deleting %d expired offers", offer_metrics["rows"])

    def delete_rows(
        table: Table, metrics: dict, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        if metrics["rows"]:
            txn.rewrite(
                table, txn.part_with(table, metrics["files"]), filter_fn, checked=True
            )

    # Parquet statistics let the scan skip files for fully expired months.
    concurrently(
        txn.store.spark,
        lambda: delete_rows(JOB_OFFERS, offer_metrics, lambda df: df.filter(~expired)),
        lambda: delete_rows(
            JOB_OFFER_SKILLS,
            link_metrics,
            lambda df: find_new_rows(df, ids, ids.columns),
        ),
    )
    return expired_links


def purge_and_update_summary(
    warehouse: Warehouse,
    run_time: datetime,
    months: int = RETENTION_MONTHS,
    year: int = LATEST_SURVEY_YEAR,
) -> DataFrame:
    """Purge expired offers and recompute the summary for affected skills only, in one transaction.

    Returns the affected skills: those with at least one deleted link.
    """
    with warehouse.market.transaction() as txn:
        skill_ids = purge_offers(txn, run_time, months).select(
            col("skill_id").alias("id")
        )
        affected_skills = materialize(
            txn.read(SKILLS).join(skill_ids.distinct(), "id", "left_semi")
        )
        with staged(
            summarize(txn, warehouse.departments(), year, only=affected_skills)
        ) as summary:
            store_summary(txn, summary, utc_now())
    return affected_skills


@job
def purge_expired_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Delete expired offers and their links, and return the remaining offers with link counts."""
    with Warehouse.open(spark, data_dir, warehouse_dir).market.transaction() as txn:
        purge_offers(txn, run_time, months)
    link_counts = (
        txn.read(JOB_OFFER_SKILLS).groupBy(col("job_offer_id").alias("id")).count()
    )
    return (
        txn.read(JOB_OFFERS)
        .join(link_counts, "id", "left")
        .select(
            "external_id", "published_at", coalesce("count", lit(0)).alias("link_count")
        )
    )


@job
def update_summary_after_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Purge offers, update the summary, and return each affected skill's old and new metrics."""
    run = Run.on_tables(spark, data_dir, warehouse_dir)
    old_snapshot = run.warehouse.market.snapshot()
    if not old_snapshot.paths.get(MARKET_SUMMARY.name):
        old_snapshot = prepare_summary(run).commit()
    affected_skills = purge_and_update_summary(run.warehouse, run_time, months)
    return (
        stored_summary(run.warehouse.market.snapshot())
        .alias("new")
        .join(
            affected_skills.select(col("id").alias("skill_id")), "skill_id", "left_semi"
        )
        .join(old_snapshot.read(MARKET_SUMMARY).alias("old"), "skill_id", "left")
        .select(
            "skill",
            col("old.job_offer_count").alias("old_offer_count"),
            col("new.job_offer_count").alias("new_offer_count"),
            col("old.top_dept").alias("old_top_dept"),
            col("new.top_dept").alias("new_top_dept"),
        )
    )
