"""Offer counts and population statistics by department and location."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    bround,
    col,
    count,
    desc,
    desc_nulls_first,
    row_number,
    when,
)

from talentlens.functions.numbers import per_million
from talentlens.jobs import job
from talentlens.reports import EXAMPLE_DEPARTMENT
from talentlens.sources.tables import Tables

log = logging.getLogger(__name__)


def top_departments_by_offers(
    offers: DataFrame, departments: DataFrame, limit: int
) -> DataFrame:
    """Select the top ``limit`` departments by offers, then drop those with no known population."""
    sort_order = [desc("job_count"), asc("dept_code")]
    populations = departments.filter(col("population") > 0).select(
        col("dep").alias("dept_code"), col("nom").alias("dept_name"), "population"
    )
    density = bround(per_million(col("job_count"), col("population")), 2)
    return (
        offers.dropna(subset="dept_code")
        .groupBy("dept_code")
        .agg(count("*").alias("job_count"))
        .orderBy(*sort_order)
        .limit(limit)
        .join(populations, "dept_code")
        .select(
            *populations.columns, "job_count", density.alias("jobs_per_million_hab")
        )
        .orderBy(*sort_order)
    )


def top_locations_by_offers(offers: DataFrame, limit: int) -> DataFrame:
    """Rank raw location labels by offer count, using the population denormalized onto offers."""
    group_columns = ["dept_code", "location", "dept_population"]
    density = F.round(per_million(col("nb_offres"), col("dept_population")), 1)
    return (
        offers.dropna(subset="dept_population")
        .groupBy(*group_columns)
        .agg(count("*").alias("nb_offres"))
        .withColumn("offres_par_million_hab", density)
        .orderBy(desc("nb_offres"), *(asc_nulls_last(name) for name in group_columns))
        .limit(limit)
    )


def find_department(
    departments: DataFrame, code: str = EXAMPLE_DEPARTMENT
) -> DataFrame:
    """Look up a department by exact code. An unknown code returns no rows."""
    return departments.filter(col("dep") == code).select("dep", "nom", "population")


def rank_departments_by_population(departments: DataFrame) -> DataFrame:
    """Rank departments by descending population, nulls first, with global aggregates on each row.

    The unpartitioned window is safe because the table has only one row per department.
    """
    rank_window = Window.orderBy(desc_nulls_first("population"), "dep")
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(rank_window)
    mean = avg("population").over(global_window)
    return departments.select(
        "dep",
        "nom",
        "population",
        rank.alias("rank"),
        (rank <= 10).alias("top_ten"),
        count("*").over(global_window).alias("total"),
        F.sum("population").over(global_window).alias("total_population"),
        when(mean != 0, bround(mean)).cast("bigint").alias("avg_population"),
        F.max("population").over(global_window).alias("max_population"),
        F.min("population").over(global_window).alias("min_population"),
    )


@job
def market_by_department(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Show the top departments by offer count, with offers per million inhabitants."""
    tables = Tables(spark, data_dir)
    return top_departments_by_offers(tables.job_offers, tables.departments, limit)


@job
def location_density(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank locations by offer count, with offers per million inhabitants of their department."""
    return top_locations_by_offers(Tables(spark, data_dir).job_offers, limit)


@job
def department_population_report(
    spark: SparkSession, data_dir: str, *, code: str = EXAMPLE_DEPARTMENT
) -> DataFrame:
    """Rank departments by population with summary statistics, and log the one with this code."""
    departments = Tables(spark, data_dir).departments
    if departments.isEmpty():
        log.warning("The population table is empty")
    log.info(
        "Department %s: %s",
        code,
        find_department(departments, code).first() or "unknown",
    )
    return rank_departments_by_population(departments)
