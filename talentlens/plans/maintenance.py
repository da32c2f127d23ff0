"""Jobs that initialize, audit and repair the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, lower

from talentlens.jobs import job
from talentlens.operators.links import count_links_by_skill, select_skill_names
from talentlens.operators.merging import find_new_rows, drop_orphans
from talentlens.operators.ranking import first_per_group
from talentlens.plans.offers import with_population
from talentlens.schemas import (
    JOB_OFFER_SKILLS,
    JOB_OFFERS,
    MARKET_SUMMARY,
    MARKET_TABLES,
    SKILLS,
    SURVEY_STATS,
    TRAINING_SKILLS,
    UNKNOWN_CATEGORY,
    Table,
)
from talentlens.scratch import materialize, new_scratch_path
from talentlens.sources.tables import Tables
from talentlens.threads import concurrently
from talentlens.warehouse.changes import LAST_IDS_METADATA_KEY
from talentlens.warehouse.constraints import count_violations
from talentlens.warehouse.layout import STORE_TABLES, Warehouse
from talentlens.warehouse.store import Transaction, with_parent_cluster
from talentlens.warehouse.views import count_rows_by_table


def import_tables(warehouse: Warehouse, sources: Mapping[Table, DataFrame]) -> None:
    """Copy source tables unchanged into the warehouse, skipping tables already written."""
    for name, store in warehouse.stores.items():
        with store.transaction(check_keys=False) as txn:
            copy_tasks = [
                partial(
                    txn.append,
                    table,
                    with_parent_cluster(sources[table], table, sources.get),
                )
                for table in STORE_TABLES[name]
                if table in sources and not txn.paths.get(table.name)
            ]
            if copy_tasks:
                txn.notes.pop(LAST_IDS_METADATA_KEY, None)
            concurrently(store.spark, *copy_tasks)


def count_copy_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row counting target rows and rows unmatched on either side (null-safe)."""
    combined = source.withColumn("_side", lit(-1)).unionByName(
        target.withColumn("_side", lit(1))
    )
    row_counts = combined.groupBy(*source.columns).agg(
        count_if(col("_side") > 0).alias("_written"),
        F.abs(F.sum("_side")).alias("_surplus"),
    )
    totals = row_counts.agg(
        F.sum("_written").alias("row_count"), F.sum("_surplus").alias("rows_differing")
    )
    return totals.fillna(0)


def delete_skills(txn: Transaction, condition: Column) -> None:
    """Delete matching skills, then all orphan rows whose skill, offer or training doesn't exist."""
    txn.overwrite(SKILLS, txn.read(SKILLS).filter(~condition.eqNullSafe(True)))
    for table in MARKET_TABLES:
        if table.parents and txn.paths.get(table.name):
            df = txn.read(table)
            for foreign_key, parent in reversed(table.parents.items()):
                df = drop_orphans(df, txn.read(parent), foreign_key)
            txn.overwrite(table, df)


def find_duplicate_skills(skills: DataFrame) -> DataFrame:
    """Map each case-insensitive duplicate's ``skill_id`` to the lowest id, its ``survivor_id``."""
    normalized = skills.select(
        lower("name").alias("folded"), col("id").alias("skill_id")
    )
    survivors = normalized.groupBy("folded").agg(F.min("skill_id").alias("survivor_id"))
    id_mapping = normalized.join(survivors, "folded").drop("folded")
    return id_mapping.filter(col("skill_id") != col("survivor_id"))


def _remap_skill_ids(df: DataFrame, id_mapping: DataFrame, table: Table) -> DataFrame:
    """Remap rows to survivor ids. On a key conflict, keep the row with the lowest original id."""
    remapped = df.join(id_mapping, "skill_id", "left").withColumns(
        {"former_id": col("skill_id"), "skill_id": coalesce("survivor_id", "skill_id")}
    )
    return first_per_group(remapped, table.key, ["former_id"])


def merge_skills(txn: Transaction, id_mapping: DataFrame) -> None:
    """Reassign links and statistics from ``skill_id`` to ``survivor_id`` and delete the duplicates.

    The survivors' summary rows are stale until the summary is rebuilt.
    """
    for table in (JOB_OFFER_SKILLS, TRAINING_SKILLS, SURVEY_STATS):
        txn.overwrite(table, _remap_skill_ids(txn.read(table), id_mapping, table))
    duplicate_ids = id_mapping.select("skill_id", col("skill_id").alias("id"))
    txn.overwrite(SKILLS, find_new_rows(txn.read(SKILLS), duplicate_ids, ["id"]))
    if txn.paths.get(MARKET_SUMMARY.name):
        summary = find_new_rows(txn.read(MARKET_SUMMARY), duplicate_ids, ["skill_id"])
        txn.overwrite(MARKET_SUMMARY, summary)


def repair_populations(txn: Transaction, departments: DataFrame) -> DataFrame:
    """Update each offer's population from its department, and return the offers that changed."""

    def update_population(offers: DataFrame) -> DataFrame:
        renamed = offers.withColumnRenamed("dept_population", "old_population")
        return with_population(renamed, departments)

    stale_offers = materialize(
        update_population(txn.read(JOB_OFFERS))
        .withColumnRenamed("dept_population", "new_population")
        .filter(~col("old_population").eqNullSafe(col("new_population")))
        .select("external_id", "dept_code", "old_population", "new_population")
    )
    if not stale_offers.isEmpty():
        txn.rewrite(JOB_OFFERS, stale_offers.select("external_id"), update_population)
    return stale_offers


@job
def init_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Create both stores, import the tables in ``data_dir``, and verify each by reading it back.

    Previously written tables are skipped, unless ``reset`` first recreates them empty.
    """
    sources = Tables(spark, data_dir).stored()
    warehouse = Warehouse.at(
        spark, warehouse_dir or new_scratch_path(spark, "warehouse")
    )
    warehouse.create(reset)
    import_tables(warehouse, sources)
    # create() must be idempotent; the comparison below verifies this.
    warehouse.create()

    targets = warehouse.read_all()
    reports = []
    for store, tables in STORE_TABLES.items():
        for table in tables:
            diff_counts = count_copy_differences(
                sources.get(table, targets[table]), targets[table]
            )
            label_columns = lit(store).alias("store"), lit(table.name).alias(
                "table_name"
            )
            reports.append(diff_counts.select(*label_columns, "*"))
    return reduce(DataFrame.unionByName, reports)


@job
def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored tables against their unique, not-null, foreign-key and length constraints."""
    return count_violations(Tables(spark, data_dir).stored())


@job
def delete_skills_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    where: str = f"category = '{UNKNOWN_CATEGORY}'",
) -> DataFrame:
    """Delete the skills that match a SQL condition, then delete all orphan rows.

    Returns each affected table's row count before and after the delete.
    """
    market = Warehouse.open(spark, data_dir, warehouse_dir).market
    with market.transaction(check_keys=False) as txn:
        delete_skills(txn, expr(where))
    affected = (SKILLS, JOB_OFFER_SKILLS, TRAINING_SKILLS, SURVEY_STATS)
    before = count_rows_by_table(
        {table: txn.base.read(table) for table in affected}, "rows_before"
    )
    after = count_rows_by_table(
        {table: txn.read(table) for table in affected}, "rows_after"
    )
    deleted = (col("rows_before") - col("rows_after")).alias("rows_deleted")
    return before.join(after, "table_name").select(
        *before.columns, deleted, "rows_after"
    )


@job
def merge_duplicate_skills(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge skills whose names differ only in case, and return counts for each remaining skill."""
    with Warehouse.open(spark, data_dir, warehouse_dir).market.transaction() as txn:
        id_mapping = materialize(find_duplicate_skills(txn.read(SKILLS)))
        if not id_mapping.isEmpty():
            merge_skills(txn, id_mapping)
    metric_sources = {
        "merged_count": id_mapping.select(col("survivor_id").alias("skill_id")),
        "offer_count": txn.read(JOB_OFFER_SKILLS),
        "training_count": txn.read(TRAINING_SKILLS),
        "year_count": txn.read(SURVEY_STATS),
    }
    survivors = select_skill_names(txn.read(SKILLS))
    for metric, df in metric_sources.items():
        survivors = survivors.join(count_links_by_skill(df, metric), "skill_id", "left")
    return survivors.select("skill", *metric_sources).fillna(0)


@job
def refresh_offer_populations(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the denormalized populations on stored offers, and return the offers that changed."""
    warehouse = Warehouse.open(spark, data_dir, warehouse_dir)
    with warehouse.market.transaction(check_keys=False) as txn:
        return repair_populations(txn, warehouse.departments())
