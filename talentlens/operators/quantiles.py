"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from talentlens.operators.sequences import with_running_total


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and named quantiles, ignoring null values.

    Quantile p is at index p*(n-1) of the sorted values, with linear interpolation. Spark's built-in
    ``percentile`` holds a group's distinct values in one task's memory. This builds a histogram
    instead and locates the indices from its cumulative counts.
    """
    histogram = df.dropna(subset=value_column).groupBy(*keys, value_column).count()
    cumulative = with_running_total(histogram, keys, [value_column], "count")

    def value_at(index: Column) -> Column:
        return F.max(when(col("before") <= index, col(value_column)))

    def quantile(probability: float) -> Column:
        index = (col("total") - 1) * probability
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum(col(value_column) * col("count")) / F.sum("count")).alias("mean"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )
