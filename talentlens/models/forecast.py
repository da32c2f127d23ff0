"""Forecasting of monthly offer counts per skill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    months_between,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from talentlens.analytics.demand import (
    count_skill_offers_per_month,
    fill_missing_months,
)
from talentlens.jobs import job
from talentlens.sources.tables import Tables

DEFAULT_FIRST_MONTH = date(2024, 1, 1)


def forecast_counts(
    counts: DataFrame, first_month: date, history: int, horizon: int
) -> DataFrame:
    """Fit on ``history`` months of counts per skill and forecast the next ``horizon`` months.

    The forecast is the overall market's linear trend times the skill's market share. The share has
    its own linear trend, whose slope is shrunk towards zero according to its sampling variance. The
    window functions operate on one row per skill and month.
    """
    start = lit(first_month.replace(day=1).isoformat()).cast("date")
    end = add_months(start, history + horizon - 1)
    months = sequence(start, end, expr("INTERVAL 1 MONTH"))
    step = col("step")
    observed = col("seen")
    market = col("market")
    series = (
        fill_missing_months(counts, months)
        .withColumn("step", months_between("month", start))
        .withColumn("seen", when(step < history, col("offer_count")))
        .withColumn("market", F.sum(observed).over(Window.partitionBy("month")))
    )
    skill_window = Window.partitionBy("skill_id")

    def sum_per_skill(value: Column) -> Column:
        return F.sum(value).over(skill_window)

    # Fit the share trend by weighted least squares, weighting each month by its market size.
    offset = col("offset")
    share = col("share")
    share_slope = col("drift")
    sum_of_squares = sum_per_skill(market * offset * offset)
    market_slope = regr_slope(market, step).over(skill_window)
    market_trend = regr_intercept(market, step).over(skill_window) + step * market_slope
    fitted = (
        series.withColumns(
            {
                "offset": step
                - try_divide(sum_per_skill(market * step), sum_per_skill(market)),
                "share": try_divide(sum_per_skill(observed), sum_per_skill(market)),
                "expected_market": coalesce(
                    market_trend, avg(market).over(skill_window)
                ),
            }
        )
        .withColumns(
            {
                "drift": try_divide(sum_per_skill(observed * offset), sum_of_squares),
                "noise": try_divide(share, sum_of_squares),
            }
        )
        .filter((step >= history) & (share > 0))
    )
    shrinkage_factor = greatest(
        1 - try_divide("noise", share_slope * share_slope), lit(0.0)
    )
    expected_share = share + coalesce(shrinkage_factor * share_slope * offset, lit(0.0))
    forecast = greatest("expected_market", lit(0.0)) * greatest(
        expected_share, lit(0.0)
    )
    return fitted.select(
        "skill",
        "month",
        col("offer_count").alias("actual_count"),
        forecast.alias("forecast"),
    )


@job
def forecast_skill_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = DEFAULT_FIRST_MONTH,
    history: int = 18,
    horizon: int = 3,
) -> DataFrame:
    """Forecast monthly offer counts per skill and return them alongside the actual counts."""
    tables = Tables(spark, data_dir)
    counts = count_skill_offers_per_month(
        tables.job_offers, tables.job_offer_skills, tables.skills
    )
    return forecast_counts(counts, first_month, history, horizon)
