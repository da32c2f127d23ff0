"""Validate landed files up front to find those that a load would skip or fail on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from talentlens.functions.strict_json import starts_with_object
from talentlens.jobs import job
from talentlens.operators.sizing import overall
from talentlens.scratch import materialize
from talentlens.sources.inputs import FolderInputs, Inputs, TableInputs
from talentlens.sources.lookups import with_dictionary
from talentlens.sources.offers import decode_responses
from talentlens.sources.surveys import ARCHIVE, LATEST, SurveyExport
from talentlens.sources.tables import write_table


def _build_validation_results(
    files: DataFrame, kind: Column, problem: Column, record_count: Column
) -> DataFrame:
    valid_count = when(problem.isNull(), record_count).cast("bigint")
    results = files.select("path", kind, problem.cast("string"), valid_count)
    return results.toDF("path", "kind", "problem", "record_count")


def _validate_surveys(export: SurveyExport, kind: str) -> DataFrame:
    counts_by_file = export.headers.join(
        export.records.groupBy("path").count(), "path", "left"
    )
    problem = when(isnull("survey_year"), "no_year").when(
        ~col("readable"), "unreadable"
    )
    return _build_validation_results(
        counts_by_file, lit(kind), problem, zeroifnull("count")
    )


def _validate_offers(files: DataFrame) -> DataFrame:
    json_files = files.withColumn(
        "content", when(starts_with_object("content"), col("content"))
    )
    counts_by_file = (
        decode_responses(json_files)
        .groupBy("path", "readable")
        .agg(count("pos").alias("offers"))
    )
    problem = when(~col("readable"), "broken_json")
    return _build_validation_results(
        counts_by_file, lit("offers"), problem, col("offers")
    )


def _validate_dictionaries(files: DataFrame) -> DataFrame:
    problem = when(isnull("entries"), "broken_json")
    key_count = size(array_distinct("entries.key"))
    return _build_validation_results(
        with_dictionary(files), lit("aliases"), problem, key_count
    )


def validate_landed_files(inputs: Inputs) -> DataFrame:
    """Return each landed file's ``problem`` (if any), ``action`` and ``record_count``.

    Possible problems are 'no_year', 'unreadable' and 'broken_json'. The action is 'skip' for an
    invalid response or archive file (the others are still usable) or superseded dictionary (it is
    never read), and 'stop' for any other problem. Only 'accept' files have a record count.
    """
    text_files = inputs.text_files()
    kind = col("kind")
    readable = text_files.dropna(subset="content")
    unparsed = text_files.filter(isnull("content") | ~kind.isin("offers", "aliases"))
    partial_results = [
        *(_validate_surveys(inputs.survey(name), name) for name in (LATEST, ARCHIVE)),
        _validate_offers(readable.filter(kind == "offers")),
        _validate_dictionaries(readable.filter(kind == "aliases")),
        _build_validation_results(
            unparsed, kind, when(isnull("content"), "unreadable"), lit(None)
        ),
    ]
    results = materialize(reduce(DataFrame.unionByName, partial_results))
    latest_dictionary_path = overall(results.filter(kind == "aliases"), F.max("path"))
    is_skippable = kind.isin("offers", ARCHIVE) | (kind == "aliases") & (
        col("path") != latest_dictionary_path
    )
    action = (
        when(isnull("problem"), "accept").when(is_skippable, "skip").otherwise("stop")
    )
    return results.select(
        "path", "kind", "problem", action.alias("action"), "record_count"
    )


@job
def screen_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate every landed file before loading, and list the invalid ones in a quarantine table.

    If ``landing`` is set, ``data_dir`` is a landing directory of raw files rather than tables.
    """
    results = validate_landed_files(
        (FolderInputs if landing else TableInputs)(spark, data_dir)
    )
    write_table(
        results.dropna(subset="problem").drop("record_count"), output_dir, "quarantine"
    )
    return results
