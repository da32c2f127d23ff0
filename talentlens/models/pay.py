"""Salary models for imputing missing offer salaries and estimating per-skill premiums."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    lower,
    transform,
    year,
)

from talentlens.functions.dates import timestamp
from talentlens.functions.salaries import yearly_midpoint
from talentlens.functions.text import tokenize
from talentlens.jobs import job
from talentlens.models.ridge import fit_ridge
from talentlens.operators.links import collect_offer_skill_sets
from talentlens.operators.mentions import build_respondent_profiles, annual_salary_usd
from talentlens.operators.sizing import create_local_dataframe, ensure_min_partitions
from talentlens.scratch import materialize
from talentlens.sources.tables import Tables

DEFAULT_TRAINING_END = datetime(2025, 7, 1)

# Survey salaries outside this range (USD per year) are treated as typos or joke responses.
PLAUSIBLE_PAY_RANGE = (1_000, 1_000_000)

_OFFER_RIDGE_PENALTY = 3.0


def _categorical_feature(name: str, value: Column | str) -> Column:
    """Format a feature as 'name=value'. Null gives just 'name', so it can't collide with a value."""
    return concat_ws("=", lit(name), value)


def _categorical_features(name: str, values: Column | str) -> Column:
    return coalesce(
        transform(values, lambda value: _categorical_feature(name, value)), array()
    )


def estimate_salaries(
    offers: DataFrame, skill_sets: DataFrame, training_end: datetime
) -> DataFrame:
    """Train on annual salaries of offers published before ``training_end``; predict all others.

    The model is log-linear: skills, title words, department, contract type and year each have a
    multiplicative effect on salary.
    """
    features = concat(
        _categorical_features("skill", "items"),
        _categorical_features("title", array_remove(tokenize(lower("title")), "")),
        array(
            _categorical_feature("department", "dept_code"),
            _categorical_feature("contract", "contract_type"),
            _categorical_feature("year", year("published_at")),
        ),
    )
    is_training = yearly_midpoint().isNotNull() & (
        col("published_at") < timestamp(training_end)
    )
    offer_features = materialize(
        offers.join(skill_sets, col("id") == col("job_offer_id"), "left").select(
            "external_id",
            yearly_midpoint().alias("actual_salary"),
            features.alias("traits"),
            coalesce(is_training, lit(False)).alias("is_example"),
        )
    )
    training_df = offer_features.filter("is_example").withColumn(
        "label", log("actual_salary")
    )
    model = fit_ridge(training_df, _OFFER_RIDGE_PENALTY)
    scoring_df = offer_features.filter(~col("is_example"))
    predictions = (
        model.predict(scoring_df)
        if model
        else scoring_df.withColumn("prediction", lit(None))
    )
    predicted_salary = exp("prediction").alias("predicted_salary")
    return predictions.select("external_id", "actual_salary", predicted_salary)


def estimate_pay_factors(
    responses: DataFrame, aliases: DataFrame, penalty: float
) -> DataFrame:
    """Estimate each skill's salary multiplier, controlling for year, country and other skills."""
    valid_responses = responses.withColumn("pay", annual_salary_usd()).filter(
        col("pay").between(*PLAUSIBLE_PAY_RANGE)
    )
    controls = array(
        _categorical_feature("year", "survey_year"),
        _categorical_feature("country", "country"),
    )
    training_df = materialize(
        build_respondent_profiles(
            valid_responses, aliases, "survey_year", "country", "pay"
        ).select(
            "skills",
            concat(_categorical_features("skill", "skills"), controls).alias("traits"),
            log("pay").alias("label"),
        )
    )
    model = fit_ridge(training_df, penalty)
    factors = [
        (feature.removeprefix("skill="), math.exp(weight))
        for feature, weight in (model.weights if model else {}).items()
        if feature.startswith("skill=")
    ]
    estimates = create_local_dataframe(
        responses.sparkSession, factors, "skill string, pay_factor double"
    )
    return (
        training_df.select(explode("skills").alias("skill"))
        .groupBy("skill")
        .agg(count("*").alias("respondents"))
        .join(estimates, "skill")
    )


@job
def predict_offer_salary(
    spark: SparkSession, data_dir: str, *, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict missing annual salaries, holding out the latest offers with a salary for testing."""
    tables = Tables(spark, data_dir)
    skill_sets = collect_offer_skill_sets(tables.job_offer_skills, tables.skills)
    return estimate_salaries(tables.job_offers, skill_sets, training_end)


@job
def skill_salary_premiums(
    spark: SparkSession, data_dir: str, *, penalty: float = 10.0
) -> DataFrame:
    """Estimate the developer salary premium for each skill, all else being equal."""
    tables = Tables(spark, data_dir)
    return estimate_pay_factors(
        ensure_min_partitions(tables.survey_responses), tables.skill_aliases, penalty
    )
