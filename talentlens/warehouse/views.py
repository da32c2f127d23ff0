"""Reporting views over warehouse tables, using names instead of surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, size

from talentlens.operators.merging import drop_orphans
from talentlens.schemas import SKILLS, Table
from talentlens.warehouse.store import Snapshot


def with_skill_count(
    snapshot: Snapshot, link_table: Table, keep_id: bool = False
) -> DataFrame:
    """Return all offers or trainings with their distinct skill count, ignoring orphaned links."""
    foreign_key = link_table.key[0]
    skill_counts = (
        drop_orphans(snapshot.read(link_table), snapshot.read(SKILLS), "skill_id")
        .groupBy(col(foreign_key).alias("id"))
        .agg(size(collect_set("skill_id")).cast("bigint").alias("skill_count"))
    )
    parent_df = snapshot.read(link_table.parents[foreign_key])
    result = (
        parent_df.join(skill_counts, "id", "left")
        .fillna(0, "skill_count")
        .drop("created_at")
    )
    return result if keep_id else result.drop("id")


def count_rows_by_table(
    table_dfs: Mapping[Table, DataFrame], column: str = "row_count"
) -> DataFrame:
    """Return one row per table with its ``table_name`` and row count."""
    counts = (
        df.agg(lit(table.name).alias("table_name"), count("*").alias(column))
        for table, df in table_dfs.items()
    )
    return reduce(DataFrame.unionByName, counts)
