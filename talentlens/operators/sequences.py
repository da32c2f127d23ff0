"""Skew-tolerant, order-dependent calculations per key.

A plain window sends all rows of a key to one task. Here the sorted rows are first split into slices
of bounded size, regardless of key boundaries. Windows then run within each slice, and state from
preceding slices is propagated through a summary with one row per key and slice.

Keys must not be null, and ``order`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from talentlens.scratch import materialize

# A slice has at most 2**14 rows.
_SLICE_BITS = 14


def with_sort_key(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a unique, non-consecutive id that increases with ``order``, as a cheap sort key.

    Range partitioning depends on sampling, so the result is materialized to keep the ids stable.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn(output_column, monotonically_increasing_id()))


def _with_slice_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    numbered = with_sort_key(df, order, "slice")
    return numbered.withColumn("slice", shiftright("slice", _SLICE_BITS))


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_column: str
) -> DataFrame:
    """Add each key's exclusive running sum as ``before`` and its overall sum as ``total``."""
    sliced = _with_slice_id(df, [*keys, *order])
    key_window = Window.partitionBy(*keys)
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(value_column).alias("total"))
        .withColumn("before", _sum_preceding("total", key_window.orderBy("slice")))
        .withColumn("total", F.sum("total").over(key_window))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    return sliced.join(slice_offsets, [*keys, "slice"]).withColumn(
        "before", col("before") + _sum_preceding(value_column, slice_window)
    )


def with_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: str,
    continues: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each key's ordered rows into consecutive runs (gaps and islands).

    A row extends the previous row's run if ``continues(previous state, current state)`` is true.
    Adds ``run`` (one-based) and ``place`` (zero-based), both numbered per key, ``opens_run``, and
    the row's ``slice``, which downstream joins can use to spread a long run across tasks.
    """

    def continues_run(previous_state: Column, state_column: str) -> Column:
        return coalesce(continues(previous_state, col(state_column)), lit(False))

    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    local_runs = (
        _with_slice_id(df, [*keys, *order])
        .withColumn("opens_run", ~continues_run(lag(state).over(slice_window), state))
        .withColumns(
            {
                "run": count_if("opens_run").over(slice_window),
                "place": row_number().over(slice_window).cast("bigint") - 1,
                "_first_state": first(state).over(slice_window),
                "_ends_slice": lead(lit(False), 1, True).over(slice_window),
            }
        )
    )

    # A slice's last row holds its totals. Its first run may continue from the previous slice.
    key_window = Window.partitionBy(*keys).orderBy("slice")
    continued_runs = col("_joined").cast("int")
    slice_offsets = (
        local_runs.filter("_ends_slice")
        .withColumn(
            "_joined", continues_run(lag(state).over(key_window), "_first_state")
        )
        .select(
            *keys,
            "slice",
            "_joined",
            (
                _sum_preceding(col("run") - continued_runs, key_window) - continued_runs
            ).alias("_runs_before"),
            _sum_preceding(col("place") + 1, key_window).alias("_rows_before"),
        )
        .filter(col("_rows_before") > 0)
    )
    return (
        local_runs.join(slice_offsets, [*keys, "slice"], "left")
        .fillna({"_joined": False, "_runs_before": 0, "_rows_before": 0})
        .select(
            *df.columns,
            "slice",
            (col("run") + col("_runs_before")).alias("run"),
            (col("place") + col("_rows_before")).alias("place"),
            (col("opens_run") & ~(col("_joined") & (col("place") == 0))).alias(
                "opens_run"
            ),
        )
    )
