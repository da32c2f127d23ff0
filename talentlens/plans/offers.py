"""Load job offers from landed search responses or from the backlog of daily polls."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from talentlens.functions.dates import iso_timestamp
from talentlens.functions.offers import (
    department_code,
    has_offer_id,
    offer_text,
    poll_date,
)
from talentlens.functions.salaries import salary_bounds
from talentlens.functions.text import digest, empty_as_null
from talentlens.jobs import job
from talentlens.operators.ranking import first_per_group
from talentlens.operators.sizing import is_small, create_local_dataframe
from talentlens.operators.tagging import with_skills
from talentlens.plans.context import PreparedLoad, Run, materialize_counting
from talentlens.schemas import DEPARTMENTS, JOB_OFFER_SKILLS, JOB_OFFERS, OFFER_COLUMNS
from talentlens.scratch import materialize
from talentlens.sources.offers import OFFER_FIELDS, decode_responses
from talentlens.sources.tables import Tables
from talentlens.warehouse.changes import MergeResult, log_unmatched, merge_with_skills
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Transaction
from talentlens.warehouse.views import with_skill_count

log = logging.getLogger(__name__)

OFFER_SOURCE = "job_board"

# Columns that an upsert updates on an existing offer. The rest are insert-only, so a relocated
# offer keeps its original department code but gets the new department's population.
UPDATABLE_COLUMNS = ("title", "dept_population", "salary_min", "salary_max")
INSERT_ONLY_COLUMNS = tuple(
    name for name in OFFER_COLUMNS if name not in (*JOB_OFFERS.key, *UPDATABLE_COLUMNS)
)


def read_departments_or_empty(warehouse: Warehouse) -> DataFrame:
    """Read the population table, falling back to an empty one so that offers can still load."""
    try:
        departments = warehouse.departments()
        departments.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.warning("Populations are unavailable and will be null: %s", error)
        return create_local_dataframe(warehouse.market.spark, [], DEPARTMENTS.ddl)
    return departments


def flatten_offers(raw_offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten raw fields into warehouse columns, plus the ``text`` to tag and ``keep`` columns."""
    salary_min, salary_max = salary_bounds(col("salaire.libelle"))
    return raw_offers.select(
        col("id").alias("external_id"),
        coalesce("intitule", lit("")).alias("title"),
        col("entreprise.nom").alias("company"),
        col("lieu_travail.libelle").alias("location"),
        department_code("lieu_travail.commune").alias("dept_code"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        col("type_contrat").alias("contract_type"),
        lit(OFFER_SOURCE).alias("source"),
        iso_timestamp("date_creation").alias("published_at"),
        offer_text().alias("text"),
        *keep,
    )


def with_population(offers: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the ``dept_population`` of each offer's department; null if the code is unknown."""
    populations = departments.select("dep", "population").toDF(
        "dept_code", "dept_population"
    )
    return offers.join(populations, "dept_code", "left")


def build_landed_batch(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the first landed record for each offer, with its ``skills`` and ``sightings`` count.

    Records without an id are grouped into one row with a null ``external_id``, which also counts
    the ``unreadable_files``. This lets a single scan account for every file.
    """
    aggregated = (
        decode_responses(files)
        .withColumn("id", empty_as_null("id"))
        .groupBy("id")
        .agg(
            min_by(struct(*OFFER_FIELDS[1:]), struct("path", "pos")).alias("first"),
            count("pos").alias("sightings"),
            count_if(~col("readable")).alias("unreadable_files"),
        )
    )
    count_columns = ["sightings", "unreadable_files"]
    flattened = flatten_offers(
        aggregated.select("id", "first.*", *count_columns), keep=count_columns
    )
    return with_skills(flattened, aliases)


def build_untagged_entries(batch: DataFrame) -> DataFrame:
    """Build unmatched-value log entries for the offers that match no alias."""
    untagged = batch.filter(col("external_id").isNotNull() & (size("skills") == 0))
    return untagged.select(
        col("external_id").alias("context"), col("title").alias("value")
    )


def merge_offers(
    txn: Transaction,
    batch: DataFrame,
    now: datetime,
    update_columns: Sequence[str] = UPDATABLE_COLUMNS,
    existing: DataFrame | None = None,
) -> MergeResult:
    """Upsert tagged offers, and insert any new skills and offer-skill links."""
    offers = batch.select(*OFFER_COLUMNS, "skills")
    return merge_with_skills(
        txn, JOB_OFFER_SKILLS, offers, update_columns, now, existing
    )


def prepare_offers(run: Run, files: DataFrame | None = None) -> PreparedLoad:
    """Prepare to merge the offers in ``files`` (default: all landed) and log the untagged ones."""
    tagged = build_landed_batch(
        run.inputs.files("offers") if files is None else files, run.aliases
    )
    has_id = col("external_id").isNotNull()
    batch, counts = materialize_counting(
        with_population(tagged, read_departments_or_empty(run.warehouse)),
        raw=F.sum("sightings"),
        unique=count_if(has_id),
        enriched=count_if(has_id & col("dept_population").isNotNull()),
        links=F.sum(when(has_id, size("skills"))),
        untagged=count_if(has_id & (size("skills") == 0)),
        unreadable_files=F.sum("unreadable_files"),
    )
    if unreadable_count := counts.pop("unreadable_files"):
        log.warning(
            "Skipped %d offer file(s) that can't be read as JSON", unreadable_count
        )
    offers = batch.filter(has_id)
    writes = (
        lambda txn: merge_offers(txn, offers, run.now),
        lambda txn: log_unmatched(
            txn, "offers", build_untagged_entries(batch), run.now
        ),
    )
    return PreparedLoad("offers", run.warehouse.market, offers, counts, writes)


def deduplicate_sightings(
    sightings: DataFrame,
    order_by: Column,
    aliases: DataFrame | None,
    departments: DataFrame,
) -> DataFrame:
    """Deduplicate sightings to one row per offer, as if upserted in ``order_by`` order.

    Insert-only columns come from the first sighting and updatable columns from the last.
    ``skills`` is the union across all sightings. ``first_seen`` and ``last_seen`` are values of
    ``order_by``. Identical sightings are tagged only once. If ``aliases`` is None, the input must
    already have a ``skills`` column.
    """
    tracking_columns = ["first_seen", "last_seen", "sightings"]
    skill_columns = ["skills"] if aliases is None else []
    fields = struct(*OFFER_FIELDS[1:], *skill_columns)
    versions = sightings.groupBy("id", digest(fields)).agg(
        first(fields).alias("offer"),
        F.min(order_by).alias("first_seen"),
        F.max(order_by).alias("last_seen"),
        count("*").alias("sightings"),
    )
    offers = flatten_offers(
        versions.select("id", "offer.*", *tracking_columns),
        [*tracking_columns, *skill_columns],
    )
    enriched = with_population(offers, departments)
    tagged = enriched if aliases is None else with_skills(enriched, aliases)
    return (
        tagged.select("*", posexplode_outer("skills").alias("place", "skill"))
        .groupBy("external_id")
        .agg(
            min_by(struct(*INSERT_ONLY_COLUMNS, "first_seen"), "first_seen").alias(
                "first"
            ),
            max_by(struct(*UPDATABLE_COLUMNS, "last_seen"), "last_seen").alias("last"),
            F.sum(when(col("place") > 0, 0).otherwise(col("sightings"))).alias(
                "sightings"
            ),
            collect_set("skill").alias("skills"),
        )
        .select("external_id", "first.*", "last.*", "sightings", "skills")
    )


def build_backlog_batch(
    raw_offers: DataFrame, aliases: DataFrame, departments: DataFrame
) -> DataFrame:
    """Reduce daily polls to one row per offer, using only its earliest sighting in each poll.

    Descriptions make up most of the data and are only needed for skill tagging, so they are tagged
    map-side and never shuffled. If the dictionary is too large to broadcast, tagging itself
    shuffles every token, so the texts are deduplicated first.
    """

    def deduplicate_per_poll(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["id", "run"], ["seq"]).drop("seq")

    # Wrap the poll date in a struct to make the join key null-safe.
    sightings = raw_offers.filter(has_offer_id()).withColumn("run", struct(poll_date()))
    if not is_small(aliases):
        return deduplicate_sightings(
            deduplicate_per_poll(sightings), poll_date(), aliases, departments
        )

    skills = with_skills(
        sightings.select("id", "run", "seq", offer_text().alias("text")), aliases
    )
    fields = sightings.withColumn("description", lit(""))
    tagged = deduplicate_per_poll(fields).join(
        deduplicate_per_poll(skills), ["id", "run"], "left"
    )
    # With only one row per offer per day left, a single shuffle by id serves all remaining steps.
    return deduplicate_sightings(
        tagged.repartition("id"), poll_date(), None, departments
    )


def with_run_count(offers: DataFrame, batch: DataFrame, merged: DataFrame) -> DataFrame:
    """Add ``run_count`` from a backlog batch to stored offers that are partitioned by ``id``.

    The counts are keyed by the ids in ``merged``, so the join doesn't reshuffle the offers.
    """
    run_counts = batch.select("external_id", col("sightings").alias("run_count"))
    counts_by_id = run_counts.join(
        merged.select("external_id", "id").distinct(), "external_id"
    )
    counts_by_id = counts_by_id.withColumnsRenamed(
        {"id": "_id", "external_id": "_seen"}
    )
    # BETWEEN keeps external_id out of the join key; an equality would reshuffle the offers.
    join_condition = expr("id = _id AND external_id BETWEEN _seen AND _seen")
    with_id = (
        offers.filter("id IS NOT NULL")
        .join(counts_by_id, join_condition, "left")
        .drop("_id", "_seen")
    )
    without_id = offers.filter("id IS NULL").join(run_counts, "external_id", "left")
    return with_id.unionByName(without_id).fillna(0, "run_count")


@job
def load_job_offers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load landed search responses, and return all stored offers with their skill counts."""
    snapshot = prepare_offers(Run.on_tables(spark, data_dir, warehouse_dir)).commit()
    return with_skill_count(snapshot, JOB_OFFER_SKILLS)


@job
def backfill_offer_runs(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill months of daily polls in one merge, with the same result as loading day by day.

    Returns all stored offers, with the number of daily runs each appeared in and its skill count.
    """
    run = Run.on_tables(spark, data_dir, warehouse_dir)
    departments = read_departments_or_empty(run.warehouse)
    batch = materialize(
        build_backlog_batch(
            Tables(spark, data_dir).raw_offers, run.aliases, departments
        )
    )
    with run.warehouse.market.transaction() as txn:
        merge_result = merge_offers(txn, batch, run.now)
    offers = with_skill_count(txn, JOB_OFFER_SKILLS, keep_id=True)
    offers_with_counts = with_run_count(offers, batch, merge_result.rows)
    return offers_with_counts.select(*OFFER_COLUMNS, "run_count", "skill_count")
