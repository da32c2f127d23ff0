"""Salary statistics per skill, from job offers and developer surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from talentlens.functions import salaries
from talentlens.jobs import job
from talentlens.operators.links import join_links_to_offers, select_skill_names
from talentlens.operators.mentions import get_respondent_skills, annual_salary_usd
from talentlens.operators.quantiles import exact_quantiles
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.schemas import LATEST_SURVEY_YEAR
from talentlens.sources.offers import get_first_sightings
from talentlens.sources.tables import Tables

# Minimum years of coding experience for each band.
EXPERIENCE_BANDS = {"0-2": 0, "3-5": 3, "6-10": 6, "11+": 11}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_advertised_quartiles(
    offers: DataFrame, links: DataFrame, min_offers: int
) -> DataFrame:
    """Compute exact salary midpoint quartiles per skill with enough annual-salary offers."""
    annual_offers = offers.withColumn("midpoint", salaries.yearly_midpoint()).dropna(
        subset="midpoint"
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    midpoints = join_links_to_offers(links, annual_offers, "midpoint")
    return (
        exact_quantiles(midpoints, ["skill_id"], "midpoint", quartiles)
        .filter(col("count") >= min_offers)
        .select("skill_id", col("count").alias("offer_count"), *quartiles)
    )


def compare_with_survey_pay(
    quartiles: DataFrame, survey_stats: DataFrame, year: int
) -> DataFrame:
    """Add the mean survey salary for ``year`` in EUR and the advertised median's ratio to it."""
    survey_pay = survey_stats.filter(col("year") == year).select(
        "skill_id", salaries.usd_to_eur(col("avg_salary_usd")).alias("survey_eur")
    )
    joined = quartiles.join(survey_pay, "skill_id", "left")
    return joined.withColumn("offer_to_survey", try_divide("p50", "survey_eur"))


def annualize_salaries(offers: DataFrame) -> DataFrame:
    """Parse the non-empty salary labels of raw offers into annual ranges."""
    low, high = salaries.yearly_range(col("label"), col("period"))
    is_plausible = (col("annual_min") >= salaries.MIN_YEARLY_PAY) & (
        col("annual_max") <= salaries.MAX_PLAUSIBLE_PAY
    )
    return (
        offers.filter(col("salaire.libelle") != "")
        .withColumn("label", salaries.normalize_salary_label(col("salaire.libelle")))
        .withColumn("period", salaries.pay_period(col("label")))
        .select(col("id").alias("external_id"), "period", low, high)
        .toDF("external_id", "period", "annual_min", "annual_max")
        .withColumn("plausible", coalesce(is_plausible, lit(False)))
    )


def experience_band(years_code: Column) -> Column:
    """Map years of experience to a band, or 'unknown' if the value is not a string of digits."""
    years = when(years_code.rlike(r"\A\d+\z"), years_code).try_cast("double")
    bands = [
        when(years >= min_years, band)
        for band, min_years in reversed(EXPERIENCE_BANDS.items())
    ]
    return coalesce(*bands, lit("unknown"))


def get_respondent_skills_with_pay(
    responses: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per respondent and skill where ``pay`` is positive, with year and ``band``."""
    band = experience_band(col("years_code"))
    with_pay = responses.withColumns({"pay": annual_salary_usd(), "band": band})
    return get_respondent_skills(
        with_pay.filter(col("pay") > 0), aliases, ["survey_year", "band", "pay"]
    )


def compute_median_pay(skill_pay: DataFrame, min_respondents: int) -> DataFrame:
    """Compute exact median and mean pay per skill, year and band with enough respondents."""
    group_cols = ["skill", "survey_year", "band"]
    return (
        exact_quantiles(skill_pay, group_cols, "pay", {"median_usd": 0.5})
        .withColumnsRenamed({"count": "respondents", "mean": "mean_usd"})
        .filter(col("respondents") >= min_respondents)
        .select(*group_cols, "respondents", "median_usd", "mean_usd")
    )


def estimate_pay_quantiles(skill_pay: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 pay per skill and year using bounded-size quantile sketches."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx("pay", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        skill_pay.groupBy("skill", "survey_year")
        .agg(count("*").alias("respondents"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


@job
def skill_salary_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LATEST_SURVEY_YEAR,
    min_offers: int = 3,
) -> DataFrame:
    """Compare each skill's advertised annual salary quartiles with survey salaries."""
    tables = Tables(spark, data_dir)
    quartiles = compute_advertised_quartiles(
        tables.job_offers, tables.job_offer_skills, min_offers
    )
    benchmark = compare_with_survey_pay(quartiles, tables.survey_stats, year)
    return (
        select_skill_names(tables.skills).join(benchmark, "skill_id").drop("skill_id")
    )


@job
def annualize_offer_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert annual, monthly and hourly salary labels to comparable annual ranges."""
    return annualize_salaries(get_first_sightings(Tables(spark, data_dir).raw_offers))


@job
def survey_pay_by_experience(
    spark: SparkSession, data_dir: str, *, min_respondents: int = 3
) -> DataFrame:
    """Compute median pay, which is robust to outliers, per skill, year and experience band."""
    tables = Tables(spark, data_dir)
    skill_pay = get_respondent_skills_with_pay(
        ensure_min_partitions(tables.survey_responses), tables.skill_aliases
    )
    return compute_median_pay(skill_pay, min_respondents)


@job
def approx_survey_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate developer salary quantiles per skill and survey year."""
    tables = Tables(spark, data_dir)
    return estimate_pay_quantiles(
        get_respondent_skills_with_pay(
            ensure_min_partitions(tables.survey_responses), tables.skill_aliases
        )
    )
