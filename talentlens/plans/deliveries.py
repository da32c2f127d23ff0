"""Incremental loading of offer deliveries, with per-month change metrics for each load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from talentlens.jobs import job
from talentlens.operators.sequences import with_running_total
from talentlens.plans.context import Run
from talentlens.plans.maintenance import import_tables
from talentlens.plans.offers import prepare_offers
from talentlens.schemas import (
    DEPARTMENTS,
    JOB_OFFER_SKILLS,
    JOB_OFFERS,
    OFFER_MONTH,
    SKILLS,
)
from talentlens.scratch import new_scratch_path
from talentlens.sources.inputs import TableInputs
from talentlens.sources.tables import Tables
from talentlens.warehouse.layout import Warehouse


def load_offer_delivery(run: Run, files: DataFrame) -> DataFrame:
    """Load a batch of offer files in one commit and return metrics per publication ``month``.

    Reports the post-load ``offer_count``, the offers ``inserted`` and ``updated``, the
    ``links_added``, and whether any of the month's offers or links were ``written``, based on the
    newly written data files.
    """
    load = prepare_offers(run, files)
    with load.store.transaction() as transaction:
        merged, _ = load.write(transaction)

    def join_to_offers(links: DataFrame) -> DataFrame:
        return links.join(merged.rows, col("job_offer_id") == col("id"))

    metric_sources = {
        "offer_count": [transaction.read(JOB_OFFERS)],
        "inserted": [merged.rows.filter("action = 'inserted'")],
        "updated": [merged.rows.filter("action = 'updated'")],
        "links_added": [join_to_offers(merged.links)],
        "written": [
            transaction.written(JOB_OFFERS),
            join_to_offers(transaction.written(JOB_OFFER_SKILLS)),
        ],
    }
    labelled = (
        offers.select(expr(OFFER_MONTH).alias("month"), lit(name).alias("measure"))
        for name, sources in metric_sources.items()
        for offers in sources
    )
    totals = (count_if(col("measure") == name).alias(name) for name in metric_sources)
    monthly_metrics = reduce(DataFrame.union, labelled).groupBy("month").agg(*totals)
    return monthly_metrics.withColumn("written", col("written") > 0)


def _split_files_in_half(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into two halves in path order, rounding the first half up."""
    numbered = with_running_total(
        files.select("path", lit(1).alias("one")), [], ["path"], "one"
    )
    median_path = (
        numbered.filter("2 * before < total").agg(F.max("path")).first()[0] or ""
    )
    return files.filter(col("path") <= median_path), files.filter(
        col("path") > median_path
    )


@job
def load_offers_incrementally(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed offers in two batches, replay the second, and report each run by month.

    The replay demonstrates idempotency: a batch with no changes writes nothing.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.at(
        spark, warehouse_dir or new_scratch_path(spark, "warehouse")
    )
    seed_tables = (DEPARTMENTS, SKILLS, JOB_OFFERS, JOB_OFFER_SKILLS)
    import_tables(warehouse, {table: tables.read(table) for table in seed_tables})

    run = Run(warehouse, TableInputs(spark, data_dir))
    first_batch, second_batch = _split_files_in_half(run.inputs.files("offers"))
    reports = (
        load_offer_delivery(run, files).select(lit(run_number).alias("run"), "*")
        for run_number, files in enumerate((first_batch, second_batch, second_batch), 1)
    )
    return reduce(DataFrame.unionByName, reports)
