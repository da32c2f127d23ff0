"""Readers for developer survey exports, whose CSV headers change from year to year.

Spark's CSV reader binds columns by position, so scanning files with different headers together
would silently misalign them. Both readers here resolve columns by name and return the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from talentlens import files
from talentlens.functions.paths import source_file_path, year_in_file_name
from talentlens.functions.text import empty_as_null, extract
from talentlens.operators.ranking import top_per_group
from talentlens.operators.sizing import create_local_dataframe, ensure_min_partitions
from talentlens.schemas import LATEST_SURVEY_YEAR, SKILL_QUESTIONS, answer_column
from talentlens.scratch import materialize

LATEST = "survey_latest"
ARCHIVE = "survey_archive"

# Sentinel value that the exports use for unanswered questions.
NO_ANSWER = "NA"

# The output columns and their source CSV headers.
PAY_HEADER = "ConvertedCompYearly"
HEADERS = {
    "response_id": "ResponseId",
    "country": "Country",
    **{answer_column(question): header for question, header in SKILL_QUESTIONS.items()},
    "converted_comp_yearly": PAY_HEADER,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?=[^\r\n])({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"

# Number of lines to search for the header, since quoted column names may contain line breaks.
_HEADER_LINES = 100
_BYTE_ORDER_MARK_BYTES = 3


@dataclass(frozen=True)
class SurveyExport:
    """The headers and records of a set of survey files.

    ``headers`` has each file's ``path``, ``survey_year`` (null if unknown), ``header`` and
    ``readable`` flag. ``records`` has one row per record from readable files with a known year:
    ``path``, ``survey_year`` and the ``HEADERS`` columns as strings, null where empty or missing.
    """

    headers: DataFrame
    records: DataFrame


def survey_year(kind: Column, latest_year: int = LATEST_SURVEY_YEAR) -> Column:
    """Return ``latest_year`` for the latest survey, or else the file name's year from ``path``."""
    return when(kind.isin(LATEST), latest_year).otherwise(year_in_file_name("path"))


def split_cells(record: Column) -> Column:
    """Split a CSV record into cells, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV cell and unescape its doubled quotes."""
    unquoted = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def with_header(
    landed_files: DataFrame, latest_year: int = LATEST_SURVEY_YEAR
) -> DataFrame:
    """Add ``survey_year`` and a ``header`` array, from ``path``, ``kind`` and ``content``."""
    first_record = extract("content", _RECORD_PATTERN)
    header = transform(split_cells(first_record), lambda cell: unquote(cell))
    return landed_files.withColumns(
        {"survey_year": survey_year(col("kind"), latest_year), "header": header}
    )


def explode_records(landed_files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into rows of ``record_number`` and ``cells``.

    Record 0 is the header. Records are repartitioned before being split into cells only if the scan
    has too few partitions.
    """
    records = posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 1))
    exploded = landed_files.select("*", records.alias("record_number", "record")).drop(
        "content"
    )
    return (
        ensure_min_partitions(exploded)
        .withColumn("cells", split_cells(col("record")))
        .drop("record")
    )


def decode_survey(
    landed_files: DataFrame, latest_year: int = LATEST_SURVEY_YEAR
) -> SurveyExport:
    """Parse survey files from a DataFrame of ``path``, ``kind`` and ``content``.

    Column positions are resolved once per file, in the task that reads it, so a single scan handles
    any number of files and header layouts.
    """
    column_indexes = [
        (array_position("header", header) - 1).cast("int").alias(name)
        for name, header in HEADERS.items()
    ]
    files_with_header = with_header(landed_files, latest_year)
    files_with_year = files_with_header.dropna(subset="survey_year").select(
        "path", "survey_year", "content", *column_indexes
    )
    cells = [empty_as_null(unquote(get("cells", name))).alias(name) for name in HEADERS]
    records = explode_records(files_with_year).filter(col("record_number") > 0)
    headers = files_with_header.select(
        "path", "survey_year", "header", lit(True).alias("readable")
    )
    return SurveyExport(headers, records.select("path", "survey_year", *cells))


def _inspect_files(
    spark: SparkSession, pattern: str, kind: str, latest_year: int
) -> DataFrame:
    """Extract each file's header and check that it is fully ``readable``, on the executors."""
    paths = files.glob(spark, pattern)
    paths_df = create_local_dataframe(spark, zip(paths), "path string").withColumn(
        "kind", lit(kind)
    )
    if not paths:
        return with_header(
            paths_df.withColumns({"content": lit(""), "readable": lit(True)})
        )
    sizes = spark.read.load(pattern, "binaryFile").select(
        source_file_path().alias("path"), "length"
    )
    lenient_reader = spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    lines = lenient_reader.text(pattern, lineSep="\n").withColumn(
        "path", source_file_path()
    )
    bytes_read = lines.groupBy("path").agg(
        F.sum(octet_length("value") + 1).alias("read")
    )

    first_split = lines.filter("_metadata.file_block_start = 0")
    numbered_lines = first_split.withColumn("number", monotonically_increasing_id())
    head_text = array_join(
        sort_array(collect_list(struct("rank", "value")))["value"], "\n"
    )
    file_heads = (
        top_per_group(numbered_lines, ["path"], ["number"], _HEADER_LINES)
        .groupBy("path")
        .agg(head_text.alias("content"))
    )
    file_info = paths_df
    for metadata_df in (sizes, bytes_read, file_heads):
        file_info = file_info.join(metadata_df, "path", "left")
    is_readable = zeroifnull("read") + _BYTE_ORDER_MARK_BYTES >= zeroifnull("length")
    return with_header(file_info.withColumn("readable", is_readable), latest_year)


def _read_files_with_header(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    # Spark requires case-insensitively unique names, and warns if any differs from the header.
    name_counts = Counter(csv_name.lower() for csv_name in header)
    field_names = [
        csv_name if csv_name and name_counts[csv_name.lower()] == 1 else f"cell_{index}"
        for index, csv_name in enumerate(header)
    ]
    schema = StructType([StructField(name, StringType()) for name in field_names])
    raw_df = spark.read.csv(
        list(paths), schema, header=True, multiLine=True, escape='"'
    )
    null_string = lit(None).cast("string")
    columns = [
        (
            empty_as_null(field_names[header.index(csv_name)])
            if csv_name in header
            else null_string
        ).alias(name)
        for name, csv_name in HEADERS.items()
    ]
    return raw_df.select(source_file_path().alias("path"), *columns)


def read_survey_folder(
    spark: SparkSession, folder: str, kind: str, latest_year: int = LATEST_SURVEY_YEAR
) -> SurveyExport:
    """Read a folder's ``*.csv`` files, of any size, with one scan per distinct header."""
    file_info = _inspect_files(spark, f"{folder}/*.csv", kind, latest_year)
    headers = materialize(file_info.select("path", "survey_year", "header", "readable"))
    paths_by_header = (
        headers.dropna().filter("readable").groupBy("header").agg(collect_list("path"))
    )

    empty_df = create_local_dataframe(
        spark, [], ", ".join(f"{name} string" for name in ("path", *HEADERS))
    )
    scans = (
        _read_files_with_header(spark, paths, header)
        for header, paths in paths_by_header.collect()
    )
    year = survey_year(lit(kind), latest_year).alias("survey_year")
    records = reduce(DataFrame.unionByName, scans, empty_df).select(
        "path", year, *HEADERS
    )
    return SurveyExport(headers, records)


def nullify_no_answers(records: DataFrame) -> DataFrame:
    """Replace values that exactly match ``NO_ANSWER`` with null."""
    return records.withColumns({name: nullif(name, lit(NO_ANSWER)) for name in HEADERS})
