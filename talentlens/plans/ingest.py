"""Jobs that parse and validate raw inputs without touching the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, length, size, when

from talentlens.functions.dates import iso_timestamp
from talentlens.functions.salaries import salary_overflows
from talentlens.functions.text import empty_as_null
from talentlens.jobs import job
from talentlens.operators.mentions import (
    explode_answers,
    annual_salary_usd,
    with_matched_skill,
)
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.operators.tagging import tag_documents, with_skills
from talentlens.plans.offers import flatten_offers, with_population
from talentlens.plans.surveys import check_files, build_file_inventory
from talentlens.schemas import ALL_QUESTIONS, JOB_OFFERS, OFFER_COLUMNS
from talentlens.scratch import new_scratch_path
from talentlens.sources.inputs import TableInputs
from talentlens.sources.offers import (
    decode_responses,
    get_first_sightings,
    extract_offer_texts,
)
from talentlens.sources.pages import course_cards, course_tags
from talentlens.sources.surveys import (
    ARCHIVE,
    LATEST,
    decode_survey,
    nullify_no_answers,
)
from talentlens.sources.tables import Tables, write_table

log = logging.getLogger(__name__)

# Validated rows are written in a single pass, partitioned by ``status``.
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str | None, label: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows partitioned by status, and return the accepted and quarantined DataFrames."""
    status = when(is_valid, ACCEPTED).otherwise(QUARANTINED)
    written = write_table(df.withColumn("status", status), output_dir, label, "status")
    accepted, quarantined = (
        written.filter(col("status") == value).drop("status")
        for value in (ACCEPTED, QUARANTINED)
    )
    return accepted, quarantined


def violated_rules() -> Column:
    """Return an array column naming the warehouse constraints that a raw offer violates."""

    def exceeds_max_length(field: str, column: str) -> Column:
        return length(field) > JOB_OFFERS.max_lengths[column]

    rules = {
        "missing_id": empty_as_null("id").isNull(),
        "long_id": exceeds_max_length("id", "external_id"),
        "long_title": exceeds_max_length("intitule", "title"),
        "long_company": exceeds_max_length("entreprise.nom", "company"),
        "long_location": exceeds_max_length("lieu_travail.libelle", "location"),
        "long_contract": exceeds_max_length("type_contrat", "contract_type"),
        "bad_date": col("date_creation").isNotNull()
        & iso_timestamp("date_creation").isNull(),
        "salary_overflow": salary_overflows(col("salaire.libelle")),
    }
    return array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )


def extract_skill_mentions(responses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Explode skill answers into one row per item, with the matched ``skill``, if any."""
    keep_columns = ["row_id", "survey_year", "salary_usd"]
    answers = explode_answers(
        responses.withColumn("salary_usd", annual_salary_usd()), keep_columns
    )
    return with_matched_skill(answers, aliases).select(
        "row_id", "survey_year", "question", "pos", "token", "skill", "salary_usd"
    )


@job
def ingest_offer_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse landed search responses into one table of offers, and quarantine unreadable files."""
    decoded = decode_responses(TableInputs(spark, data_dir).files("offers"))
    flattened = decoded.filter(col("pos").isNotNull() | ~col("readable")).select(
        "path",
        "pos",
        "id",
        "intitule",
        "description",
        col("entreprise.nom").alias("company"),
        col("lieu_travail.libelle").alias("location"),
        col("lieu_travail.commune").alias("commune"),
        col("salaire.libelle").alias("salary_label"),
        col("type_contrat").alias("contract_type"),
        "date_creation",
    )
    offers, unreadable = _write_with_quarantine(
        flattened, col("pos").isNotNull(), output_dir, "offers"
    )
    log.info("Quarantined %d unreadable files", unreadable.count())
    return offers


@job
def ingest_survey_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union survey files with differing headers into one table, partitioned by year.

    The table is written to ``responses``. A separate ``files`` table lists every input file;
    files without a year were skipped.
    """
    base_dir = output_dir or new_scratch_path(spark, "surveys")
    export = decode_survey(TableInputs(spark, data_dir).files(LATEST, ARCHIVE))
    cleaned = nullify_no_answers(export.records).withColumn(
        "salary_usd", annual_salary_usd()
    )
    responses = write_table(
        cleaned.drop("converted_comp_yearly"),
        f"{base_dir}/responses",
        "responses",
        "survey_year",
    )
    inventory = build_file_inventory(export.headers, responses, ALL_QUESTIONS)
    check_files(write_table(inventory, f"{base_dir}/files", "files"), "survey")
    return responses


@job
def validate_offer_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine offer sightings that violate warehouse constraints, and return the violations."""
    sightings = Tables(spark, data_dir).raw_offers.dropDuplicates(["seq"])
    validated = sightings.withColumn("rules", violated_rules())
    _, quarantined = _write_with_quarantine(
        validated, size("rules") == 0, output_dir, "screened-offers"
    )
    violations = quarantined.select("seq", explode("rules").alias("rule"))
    log.info(
        "Sightings per broken rule: %s",
        dict(violations.groupBy("rule").count().collect()),
    )
    return violations


@job
def preview_offer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse columns for each offer's first sighting, without loading it."""
    tables = Tables(spark, data_dir)
    offers = flatten_offers(get_first_sightings(tables.raw_offers))
    return with_population(offers, tables.departments).select(*OFFER_COLUMNS)


@job
def tag_offer_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skills mentioned in each offer's title and description."""
    tables = Tables(spark, data_dir)
    return tag_documents(extract_offer_texts(tables.raw_offers), tables.skill_aliases)


@job
def list_untagged_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offers that match no alias. Their titles help identify gaps in the dictionary."""
    tables = Tables(spark, data_dir)
    offers = flatten_offers(get_first_sightings(tables.raw_offers)).select(
        "external_id", "title", "text"
    )
    tagged = with_skills(offers, tables.skill_aliases)
    return tagged.filter(size("skills") == 0).drop("skills")


@job
def extract_course_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every course card from the saved listing pages."""
    return course_cards(Tables(spark, data_dir).course_pages)


@job
def extract_course_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skill tags from the saved detail pages and match them to the dictionary."""
    tables = Tables(spark, data_dir)
    return course_tags(tables.course_pages, tables.skill_aliases)


@job
def survey_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot survey responses into one row per skill mention, including unmatched mentions."""
    tables = Tables(spark, data_dir)
    return extract_skill_mentions(
        ensure_min_partitions(tables.survey_responses), tables.skill_aliases
    )
