"""Skill demand trends and supply gap analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from talentlens.functions.dates import month_of
from talentlens.functions.salaries import yearly_midpoint
from talentlens.jobs import job
from talentlens.operators.links import join_links_to_offers, select_skill_names
from talentlens.operators.sizing import overall
from talentlens.reports.skills import current_measures
from talentlens.sources.tables import Tables

# Critical z-score for a two-sided test of two proportions at the 5% significance level.
SIGNIFICANT_Z = 1.96


def _published_month() -> Column:
    return month_of(col("published_at")).alias("month")


def count_offers_per_month(offers: DataFrame) -> DataFrame:
    """Count dated offers per ``month`` as ``all_offers``, including those with no skill links."""
    dated_offers = offers.dropna(subset="published_at")
    return dated_offers.groupBy(_published_month()).agg(
        F.count("*").alias("all_offers")
    )


def count_skill_offers_per_month(
    offers: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return ``offer_count`` per known ``skill`` and ``month``, omitting months with no offers."""
    return (
        join_links_to_offers(
            links, offers.dropna(subset="published_at"), _published_month()
        )
        .groupBy("skill_id", "month")
        .agg(F.count("*").alias("offer_count"))
        .join(select_skill_names(skills), "skill_id")
    )


def fill_missing_months(counts: DataFrame, months: Column) -> DataFrame:
    """Zero-fill the output of ``count_skill_offers_per_month`` so each skill has all ``months``.

    Each skill's series is collected into one row, whose size is bounded by the number of months.
    """
    series = map_from_entries(collect_list(struct("month", "offer_count")))
    offer_count = coalesce(col("series")[col("month")], lit(0))
    return (
        counts.groupBy("skill_id", "skill")
        .agg(series.alias("series"))
        .withColumn("months", months)
        .withColumn("month", explode("months"))
        .select("skill_id", "skill", "month", offer_count.alias("offer_count"))
    )


def build_demand_series(
    offers: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return monthly offers per skill with share, 3-month average and year-over-year change."""
    totals = count_offers_per_month(offers)
    month_range = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    skill_window = Window.partitionBy("skill_id", "skill").orderBy("month")
    count = col("offer_count")
    return (
        fill_missing_months(
            count_skill_offers_per_month(offers, links, skills),
            overall(totals, month_range),
        )
        .join(totals, "month", "left")
        .select(
            "skill",
            "month",
            "offer_count",
            (count / col("all_offers")).alias("share"),
            avg(count).over(skill_window.rowsBetween(-2, 0)).alias("moving_avg"),
            (count - lag(count, 12).over(skill_window)).alias("year_change"),
        )
    )


def compute_share_shifts(
    offers: DataFrame, links: DataFrame, skills: DataFrame, months: int
) -> DataFrame:
    """Z-test each skill's share of offers in the last ``months`` against the preceding period."""
    last_month = overall(offers, month_of(F.max("published_at")))

    def filter_last_two_periods(monthly_counts: DataFrame) -> DataFrame:
        period = floor(months_between(last_month, "month") / months)
        return monthly_counts.withColumn("period", period).filter(col("period") <= 1)

    def period_sum(column: str, period: int) -> Column:
        return F.sum(when(col("period") == period, col(column)).otherwise(0))

    period_sizes = array(period_sum("all_offers", 0), period_sum("all_offers", 1))
    totals = overall(
        filter_last_two_periods(count_offers_per_month(offers)), period_sizes
    )
    recent = col("recent_count")
    earlier = col("earlier_count")
    recent_total = col("totals")[0]
    earlier_total = col("totals")[1]
    pooled_share = (recent + earlier) / (recent_total + earlier_total)
    std_error = sqrt(
        pooled_share * (1 - pooled_share) * (1 / recent_total + 1 / earlier_total)
    )
    is_testable = (recent_total > 0) & (earlier_total > 0) & (pooled_share < 1)
    z_score = col("z_score")
    trend = when(z_score > SIGNIFICANT_Z, "rising").when(
        z_score < -SIGNIFICANT_Z, "falling"
    )
    return (
        filter_last_two_periods(count_skill_offers_per_month(offers, links, skills))
        .groupBy("skill_id", "skill")
        .agg(
            period_sum("offer_count", 0).alias("recent_count"),
            period_sum("offer_count", 1).alias("earlier_count"),
        )
        .withColumn("totals", totals)
        .withColumn(
            "z_score",
            when(
                is_testable,
                (recent / recent_total - earlier / earlier_total) / std_error,
            ),
        )
        .select(
            "skill", recent, earlier, z_score, trend.otherwise("steady").alias("trend")
        )
    )


def compute_supply_gaps(measures: DataFrame) -> DataFrame:
    """Divide each skill's share of demand by its shares of developers and of trainings.

    The unpartitioned window is safe because ``measures`` has only one row per skill.
    """

    def share_of_total(column: str) -> Column:
        return try_divide(column, F.sum(column).over(Window.partitionBy()))

    demand_share = share_of_total("job_offer_count")
    return measures.select(
        "skill",
        col("job_offer_count").alias("offer_count"),
        "training_count",
        col("developer_usage_count").alias("usage_count"),
        try_divide(demand_share, share_of_total("developer_usage_count")).alias(
            "talent_gap"
        ),
        try_divide(demand_share, share_of_total("training_count")).alias(
            "training_gap"
        ),
        ((col("job_offer_count") > 0) & (col("training_count") == 0)).alias("untaught"),
    )


def build_market_cube(offers: DataFrame) -> DataFrame:
    """Aggregate offers into a cube over department, contract type and month.

    ``grain`` is the grouping id: these dimensions add 4, 2 and 1 respectively when rolled up.
    Offers are pre-aggregated by company and dimensions, so the cube's 8x expansion has fewer rows.
    """
    dimensions = ["dept_code", "contract_type", "month"]
    return (
        offers.groupBy("dept_code", "contract_type", _published_month(), "company")
        .agg(
            F.count("*").alias("offers"),
            F.count(yearly_midpoint()).alias("salaried"),
            F.sum(yearly_midpoint()).alias("pay"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grain"),
            F.sum("offers").alias("offer_count"),
            count_distinct("company").alias("company_count"),
            F.sum("salaried").alias("salaried_count"),
            try_divide(F.sum("pay"), F.sum("salaried")).alias("avg_salary"),
        )
        .select(
            "grain",
            *dimensions,
            "offer_count",
            "company_count",
            "salaried_count",
            "avg_salary",
        )
    )


@job
def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly demand series for every skill."""
    tables = Tables(spark, data_dir)
    return build_demand_series(
        tables.job_offers, tables.job_offer_skills, tables.skills
    )


@job
def rising_skills(spark: SparkSession, data_dir: str, *, months: int = 6) -> DataFrame:
    """Detect skills whose share of offers changed significantly between the last two periods."""
    tables = Tables(spark, data_dir)
    return compute_share_shifts(
        tables.job_offers, tables.job_offer_skills, tables.skills, months
    )


@job
def skill_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each skill's developer and training shortage relative to demand."""
    return compute_supply_gaps(current_measures(Tables(spark, data_dir)))


@job
def offer_market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers, employers and pay by department, contract type and month with subtotals."""
    return build_market_cube(Tables(spark, data_dir).job_offers)
