"""Inserts, updates and cascading deletes, implemented as joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, struct, when, xxhash64

# Ids for new rows are generated independently in this many hash buckets.
_ID_BUCKETS = 16_384


def find_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def update_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of matching target rows with the batch values, including nulls."""
    changes = batch.select(*keys, struct(*columns).alias("_change"))
    change = col("_change")
    updated_columns = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in columns
    }
    return (
        target.join(changes, list(keys), "left")
        .withColumns(updated_columns)
        .select(*target.columns)
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    prepare_inserts: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a batch that is unique on ``keys`` into a table, keeping unmatched target rows.

    Matched rows take only ``update_columns`` from the batch. ``prepare_inserts`` is applied to new
    rows to add the target columns missing from the batch.
    """
    inserted = prepare_inserts(find_new_rows(batch, target, keys)).select(
        *target.columns
    )
    return update_rows(target, batch, keys, update_columns).unionByName(inserted)


def with_new_ids(df: DataFrame, keys: Sequence[str], last_id: Column) -> DataFrame:
    """Assign each row a unique, deterministic ``id`` greater than ``last_id``.

    Rows are hashed into buckets with interleaved id sequences. This avoids both the single-task
    bottleneck of a global row number and the collisions of a plain hash.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn("id", last_id + 1 + row_index * _ID_BUCKETS + bucket)


def drop_orphans(
    children: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Keep the rows whose ``foreign_key`` matches the ``id`` of a parent."""
    return children.join(
        parents.select(col("id").alias(foreign_key)), foreign_key, "left_semi"
    )
