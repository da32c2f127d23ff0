"""Validation of declared table constraints using Spark aggregations."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline_outer,
    length,
    lit,
    struct,
)

from talentlens.schemas import Table


class ConstraintViolation(ValueError):
    """Raised when a write would introduce a duplicate key or a null in a required column."""


def _aggregate_violations(
    df: DataFrame, table: Table, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Aggregate all ``counts``, keyed by rule and column, in a single pass over the rows."""
    violation_structs = [
        struct(
            lit(rule).alias("rule"),
            lit(f"{table.name}.{column}").alias("subject"),
            coalesce(count, lit(0)).alias("violations"),
        )
        for (rule, column), count in counts.items()
    ]
    return df.agg(array(*violation_structs).alias("findings")).select(
        inline_outer("findings")
    )


def _null_counts(columns: Sequence[str]) -> dict[tuple[str, str], Column]:
    return {("not_null", name): count_if(col(name).isNull()) for name in columns}


def _build_violation_reports(
    table: Table, table_dfs: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    df = table_dfs[table]
    key_counts = df.dropna(subset=table.key).groupBy(*table.key).count()
    yield _aggregate_violations(
        key_counts, table, {("unique", "+".join(table.key)): F.sum(col("count") - 1)}
    )

    row_checks = _null_counts(table.required) | {
        ("length", name): count_if(length(name) > max_length)
        for name, max_length in table.max_lengths.items()
    }
    if row_checks:
        yield _aggregate_violations(df, table, row_checks)

    for name, parent in table.parents.items():
        # Aggregate before the join so skewed keys, such as popular skills, reduce to one row each.
        value_counts = df.dropna(subset=name).groupBy(name).count()
        orphans = value_counts.join(
            table_dfs[parent].select(col("id").alias(name)), name, "left_anti"
        )
        yield _aggregate_violations(
            orphans, table, {("foreign_key", name): F.sum("count")}
        )


def count_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the ``violations`` of every declared ``rule`` and ``subject``, including zero counts.

    ``table_dfs`` must also contain every parent table referenced by a foreign key.
    """
    reports = (
        report
        for table in table_dfs
        for report in _build_violation_reports(table, table_dfs)
    )
    return reduce(DataFrame.unionByName, reports)


def _find_key_violations(table: Table, df: DataFrame) -> DataFrame:
    null_checks = [col(name).isNull() for name in (*table.key, *table.required)]
    incomplete_count = count_if(reduce(lambda left, right: left | right, null_checks))
    return (
        df.groupBy(*table.key)
        .agg((F.count("*") - 1 + incomplete_count).alias("faults"))
        .filter(col("faults") > 0)
        .select(lit(table.name).alias("table"), "faults")
    )


def count_key_violations(table_dfs: Mapping[Table, DataFrame]) -> dict[str, int]:
    """Count rows with a duplicate key or a null key or required column, by table name.

    These are the constraints enforced on write. Tables without violations are omitted.
    """
    violations = [
        _find_key_violations(table, df) for table, df in table_dfs.items() if table.key
    ]
    if not violations:
        return {}
    return dict(
        reduce(DataFrame.unionByName, violations)
        .groupBy("table")
        .sum("faults")
        .collect()
    )


def validate_batch(table: Table, batch: DataFrame) -> None:
    """Reject a batch with duplicate keys or missing required values before it is written."""
    if not _find_key_violations(table, batch).isEmpty():
        raise ConstraintViolation(
            f"Repeated keys or missing values in a batch for {table.name}"
        )
