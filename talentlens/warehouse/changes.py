"""Write operations on warehouse tables: upserts, skill registration and link inserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from talentlens.functions.dates import timestamp
from talentlens.operators.links import select_skill_names
from talentlens.operators.merging import find_new_rows, upsert, with_new_ids
from talentlens.operators.sizing import broadcast_if_small, is_small, overall
from talentlens.schemas import (
    MARKET_TABLES,
    SKILLS,
    UNKNOWN_CATEGORY,
    UNMATCHED_VALUES,
    Table,
)
from talentlens.scratch import materialize_with_metrics
from talentlens.threads import concurrently
from talentlens.warehouse.constraints import validate_batch
from talentlens.warehouse.store import CLUSTER, Transaction

# Commit metadata key for the highest assigned id by table name, so loads don't have to scan for it.
LAST_IDS_METADATA_KEY = "last_ids"


class MergeResult(NamedTuple):
    """A batch's ``rows`` as stored, each with its ``action``, and the newly inserted ``links``.

    The action is 'inserted', 'updated' or 'same'.
    """

    rows: DataFrame
    links: DataFrame


def _max_used_id(txn: Transaction, table: Table) -> Column:
    """Return the highest id in use, including ids in orphaned links, which must not be reused."""
    if table.name in txn.notes.get(LAST_IDS_METADATA_KEY, {}):
        return lit(txn.notes[LAST_IDS_METADATA_KEY][table.name]).cast("bigint")
    used_ids = [txn.read(table).select("id")] + [
        txn.read(child).select(col(column).alias("id"))
        for child in MARKET_TABLES
        for column, parent in child.parents.items()
        if parent is table and txn.paths.get(child.name)
    ]
    return overall(reduce(DataFrame.union, used_ids), coalesce(F.max("id"), lit(0)))


def _prepare_inserts(
    txn: Transaction, table: Table, rows: DataFrame, now: datetime
) -> DataFrame:
    if "id" in table.columns:
        rows = with_new_ids(rows, table.key, _max_used_id(txn, table))
    return rows.withColumn("created_at", timestamp(now))


def upsert_rows(
    txn: Transaction,
    table: Table,
    batch: DataFrame,
    update_columns: Sequence[str],
    now: datetime,
) -> None:
    """Upsert a batch into a small, bounded table. Existing rows keep ``id`` and ``created_at``."""

    def add_generated_columns(rows: DataFrame) -> DataFrame:
        return _prepare_inserts(txn, table, rows, now)

    # The batch is small enough to merge in a single partition, which avoids a shuffle.
    batch = batch.coalesce(1)
    validate_batch(table, batch)
    merged = upsert(
        txn.read(table), batch, table.key, update_columns, add_generated_columns
    )
    txn.overwrite(table, merged, checked=True)


def replace_rows(
    txn: Transaction, table: Table, batch: DataFrame, replaced: DataFrame | None = None
) -> None:
    """Delete stored rows matching the batch's keys, or ``replaced`` if given, and insert the batch.

    Unclustered tables are assumed to be bounded in size and are rewritten in full.
    """
    keys = batch.select(*table.key) if replaced is None else replaced

    def replace_matching(stored: DataFrame) -> DataFrame:
        return find_new_rows(stored, keys, keys.columns).unionByName(
            table.conform(batch)
        )

    if table.cluster_by:
        txn.rewrite(table, keys, replace_matching, checked=True)
    else:
        txn.overwrite(table, replace_matching(txn.read(table)), checked=True)


def append_row_versions(txn: Transaction, table: Table, rows: DataFrame) -> None:
    """Append new row versions to a versioned table without rewriting existing files."""
    txn.append(table, rows.withColumn("version", lit(txn.version)), checked=True)


def register_skills(txn: Transaction, names: DataFrame, now: datetime) -> DataFrame:
    """Insert new names from the ``skill`` column into the skills table with an unknown category.

    Returns the ``skill_id`` of every ``skill``, existing or new.
    """
    skills = txn.read(SKILLS)
    skill_names = names.select(col("skill").alias("name")).dropna()
    new_names = find_new_rows(skill_names, skills, ["name"])
    if not new_names.isEmpty():
        new_skills = new_names.distinct().withColumn("category", lit(UNKNOWN_CATEGORY))
        inserts = _prepare_inserts(txn, SKILLS, new_skills.coalesce(1), now)
        observation = Observation()
        all_skills = skills.unionByName(inserts).observe(
            observation, F.max("id").alias("last")
        )
        skills = txn.overwrite(SKILLS, all_skills, checked=True)
        txn.notes.setdefault(LAST_IDS_METADATA_KEY, {})[SKILLS.name] = observation.get[
            "last"
        ]
    return select_skill_names(skills)


def add_links(
    txn: Transaction, table: Table, links: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Append and return the ``links`` that aren't stored yet. The input must be deduplicated.

    The caller may pass ``stored`` links prefiltered to the relevant rows. Links are never deleted,
    and nothing is written if there are no new ones.
    """
    if stored is None:
        stored = txn.look_up(table, links.select(*table.key))
    new_links, metrics = materialize_with_metrics(
        find_new_rows(links, stored, table.key), links=count("*")
    )
    if metrics["links"]:
        txn.append(table, new_links, checked=True)
    return new_links


def _resolve_merge_actions(
    txn: Transaction,
    table: Table,
    batch: DataFrame,
    stored: DataFrame,
    update_columns: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Return each batch row's merged values, its ``action`` and its current ``_file``, if any."""
    existing = col("_old")
    stored_structs = stored.select(*table.key, struct("*").alias("_old"))
    joined = _prepare_inserts(txn, table, batch, now).join(
        stored_structs, list(table.key), "left"
    )
    is_unchanged = reduce(
        and_, (col(name).eqNullSafe(existing[name]) for name in update_columns)
    )
    action = (
        when(existing.isNull(), "inserted")
        .when(is_unchanged, "same")
        .otherwise("updated")
    )
    insert_only_values = {
        name: when(existing.isNull(), col(name)).otherwise(existing[name])
        for name in table.columns
        if name not in update_columns
    }
    merged = joined.withColumns(insert_only_values | {"action": action})
    return merged.select(*table.columns, "skills", "action", "_old._file")


def merge_with_skills(
    txn: Transaction,
    link_table: Table,
    batch: DataFrame,
    update_columns: Sequence[str],
    now: datetime,
    stored: DataFrame | None = None,
) -> MergeResult:
    """Upsert offers or trainings and link each to the names in its ``skills`` array.

    Existing rows are looked up once, unless the caller passes the batch's ``stored`` rows from
    ``look_up``. Only files containing a changed row are rewritten, so replaying a batch writes
    nothing.
    """
    spark = batch.sparkSession
    foreign_key = link_table.key[0]
    table = link_table.parents[foreign_key]
    is_small_batch = is_small(batch)
    if stored is None:
        stored = txn.look_up(table, batch.select(*table.key), is_small_batch)
    is_new = col("action") == "inserted"
    row_id = col("id")
    _, (merged, metrics) = concurrently(
        spark,
        lambda: validate_batch(table, batch),
        lambda: materialize_with_metrics(
            _resolve_merge_actions(txn, table, batch, stored, update_columns, now),
            changed=count_if(col("action") != "same"),
            files=collect_set(when(col("action") == "updated", col("_file"))),
            last_new=F.max(when(is_new, row_id)),
            first_known=F.min(when(~is_new, row_id)),
            last_known=F.max(when(~is_new, row_id)),
        ),
    )
    if metrics["last_new"] is not None:
        txn.notes.setdefault(LAST_IDS_METADATA_KEY, {})[table.name] = metrics[
            "last_new"
        ]

    def write_rows() -> None:
        updated = merged.filter("action = 'updated'")
        changed = table.conform(merged.filter("action != 'same'"))
        txn.rewrite(
            table,
            txn.part_with(table, metrics["files"]),
            lambda rows: find_new_rows(rows, updated, ["id"]).unionByName(changed),
            checked=True,
        )

    def write_links() -> DataFrame:
        cluster_columns = (
            [expr(table.cluster_by).alias(CLUSTER)] if table.cluster_by else []
        )
        exploded = merged.select(
            row_id.alias(foreign_key),
            explode("skills").alias("skill"),
            *cluster_columns,
        )
        links = exploded.join(register_skills(txn, exploded, now), "skill").drop(
            "skill"
        )
        # Ids increase with every load, so a range filter lets the scan skip most row groups.
        in_id_range = col(foreign_key).between(
            lit(metrics["first_known"]), lit(metrics["last_known"])
        )
        existing_ids = broadcast_if_small(
            merged.filter(~is_new).select(row_id.alias(foreign_key)), is_small_batch
        )
        existing_links = (
            txn.read(link_table)
            .filter(in_id_range)
            .join(existing_ids, foreign_key, "left_semi")
        )
        return add_links(txn, link_table, links, existing_links)

    write_tasks = [write_links, write_rows] if metrics["changed"] else [write_links]
    return MergeResult(merged, concurrently(spark, *write_tasks)[0])


def append_to_log(
    txn: Transaction, table: Table, source: str, entries: DataFrame, now: datetime
) -> None:
    """Append a load's entries to a log table, tagged with their source and the run timestamp."""
    audit_columns = {"source": lit(source), "logged_at": timestamp(now)}
    txn.append(table, entries.withColumns(audit_columns))


def log_unmatched(
    txn: Transaction, source: str, values: DataFrame, now: datetime
) -> None:
    """Append ``context`` and ``value`` rows with no dictionary match to the unmatched log."""
    append_to_log(txn, UNMATCHED_VALUES, source, values, now)
