"""Top-N rows per group.

Spark applies the window group limit both before and after the shuffle, so even a hot key sends only
a few rows per input partition to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
    when,
)


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Keep each group's first ``limit`` rows, adding a one-based ``rank`` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep each group's first row."""
    return top_per_group(df, keys, order, 1).drop("rank")


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate value counts into the non-null mode, breaking ties by the smallest value."""
    sort_key = struct(
        (-col(count_column)).alias("rarity"), col(value_column).alias("value")
    )
    return F.min(when(col(value_column).isNotNull(), sort_key))["value"]


def concat_by_rank(value_column: str) -> Column:
    """Aggregate a small ``top_per_group`` result into a comma-separated string in rank order."""
    return array_join(
        sort_array(collect_list(struct("rank", value_column)))[value_column], ", "
    )
