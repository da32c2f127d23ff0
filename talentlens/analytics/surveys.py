"""Cross-year survey analysis: schema drift, duplicate responses and skill share trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    posexplode_outer,
    rank,
    struct,
)

from talentlens.functions.text import digest
from talentlens.jobs import job
from talentlens.operators.mentions import match_answers_to_skills
from talentlens.operators.sizing import overall, ensure_min_partitions
from talentlens.scratch import materialize
from talentlens.sources import surveys
from talentlens.sources.inputs import TableInputs
from talentlens.sources.tables import Tables


def compute_column_coverage(survey_files: DataFrame) -> DataFrame:
    """Profile each column of the raw survey files: year and file coverage, and completeness."""
    years = survey_files.select(surveys.survey_year(col("kind")).alias("survey_year"))
    # If a header has duplicate column names, use the first occurrence.
    files_with_year = surveys.with_header(survey_files).dropna(subset="survey_year")
    column_positions = (
        files_with_year.select(
            "path", "survey_year", posexplode("header").alias("place", "column_name")
        )
        .groupBy("path", "survey_year", "column_name")
        .agg(F.min("place").alias("place"))
    )
    # Count cells by column position to avoid carrying the header on every record.
    is_answered = ~surveys.unquote(col("cell")).isin("", surveys.NO_ANSWER)
    cell_counts = (
        surveys.explode_records(files_with_year.select("path", "content"))
        .filter(col("record_number") > 0)
        .select("path", posexplode_outer("cells").alias("place", "cell"))
        .groupBy("path", "place")
        .agg(count("*").alias("records"), count_if(is_answered).alias("answers"))
    )
    # Every record and header has a first column, so the maximum is the file's record count.
    record_count = F.max("records").over(Window.partitionBy("path"))
    yearly_coverage = (
        column_positions.join(cell_counts, ["path", "place"], "left")
        .withColumn("records", record_count)
        .fillna(0, ["records", "answers"])
        .groupBy("column_name", "survey_year")
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.sum("answers").alias("answers"),
        )
    )
    return (
        yearly_coverage.withColumn(
            "all_years", overall(years, count_distinct("survey_year"))
        )
        .groupBy("column_name")
        .agg(
            F.min("survey_year").alias("first_year"),
            F.max("survey_year").alias("last_year"),
            count("*").alias("year_count"),
            F.sum("files").alias("file_count"),
            (count("*") == F.max("all_years")).alias("stable"),
            F.sum("records").alias("record_count"),
            F.sum("answers").alias("answered_count"),
        )
    )


def compute_respondent_shares(responses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute mentions, respondents, respondent share and rank per skill and year."""
    panel_sizes = responses.groupBy("survey_year").agg(count("*").alias("panel"))
    previous_year_window = (
        Window.partitionBy("skill").orderBy("survey_year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("survey_year").orderBy(desc("respondents"))
    share = col("respondents") / col("panel")
    return (
        match_answers_to_skills(
            ensure_min_partitions(responses), aliases, ["survey_year"]
        )
        .groupBy("skill", "survey_year")
        .agg(count("*").alias("mentions"), count_if("is_first").alias("respondents"))
        .join(panel_sizes, "survey_year")
        .select(
            "skill",
            "survey_year",
            "mentions",
            "respondents",
            share.alias("share"),
            F.max(share).over(previous_year_window).alias("previous_share"),
            rank().over(rank_window).alias("rank"),
        )
    )


def find_duplicate_responses(responses: DataFrame) -> DataFrame:
    """Return duplicate responses, ignoring ``row_id``, with the id of their first occurrence."""
    answers = struct(*(name for name in responses.columns if name != "row_id"))
    row_hashes = materialize(
        responses.select("row_id", "survey_year", digest(answers).alias("key"))
    )
    duplicate_keys = (
        row_hashes.groupBy("key")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        row_hashes.join(materialize(duplicate_keys), "key")
        .filter(col("row_id") != col("first_row_id"))
        .select("row_id", "survey_year", "first_row_id")
    )


@job
def survey_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which survey questions exist in which years, and how often they are answered."""
    return compute_column_coverage(
        TableInputs(spark, data_dir).files(surveys.LATEST, surveys.ARCHIVE)
    )


@job
def resent_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate survey submissions, which inflate all respondent counts."""
    return find_duplicate_responses(Tables(spark, data_dir).survey_responses)


@job
def survey_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each skill's yearly share of respondents, which controls for changing panel sizes."""
    tables = Tables(spark, data_dir)
    return compute_respondent_shares(tables.survey_responses, tables.skill_aliases)
