"""Size checks that guard every broadcast and collect, and helpers for small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of narrow rows, such as keys or aliases, that fit comfortably in each executor's memory.
BROADCAST_ROWS = 200_000

_IS_SMALL_CACHE: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether there are at most ``limit`` rows, without a full count."""
    return rows.select().offset(limit).isEmpty()


def is_small(rows: DataFrame) -> bool:
    """Return whether the row count is within the broadcast limit. Cached per DataFrame."""
    if rows not in _IS_SMALL_CACHE:
        _IS_SMALL_CACHE[rows] = has_at_most_rows(rows, BROADCAST_ROWS)
    return _IS_SMALL_CACHE[rows]


def broadcast_if_small(rows: DataFrame, small: bool | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Pass ``small`` to skip the size check."""
    return broadcast(rows) if (is_small(rows) if small is None else small) else rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, ahead of expensive per-row work.

    Streams and inputs that already have enough partitions are returned as is, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def overall(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in expressions on any DataFrame."""
    return rows.agg(aggregate).scalar()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, without using Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_columns).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
