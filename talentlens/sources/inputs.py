"""Raw input sources for a refresh, backed by tables or by files in a landing folder."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from talentlens import files, scratch
from talentlens.functions.paths import source_file_path
from talentlens.operators.sizing import create_local_dataframe
from talentlens.schemas import LANDED_FILES, LATEST_SURVEY_YEAR
from talentlens.sources.lookups import read_aliases
from talentlens.sources.surveys import (
    ARCHIVE,
    LATEST,
    SurveyExport,
    decode_survey,
    read_survey_folder,
)
from talentlens.sources.tables import Tables

_TEXT_KINDS = ("offers", "aliases", "population", "categories")


class MissingInput(FileNotFoundError):
    """Raised when a load has no usable input file."""


def _compute_fingerprints(hashes: DataFrame) -> dict[str, str]:
    """Aggregate the ``hash`` column into an order-independent fingerprint per ``kind``."""
    fingerprint = concat_ws(":", count("*"), F.sum(col("hash").cast("decimal(20)")))
    return dict(hashes.groupBy("kind").agg(fingerprint).collect())


def _hash_rows(df: DataFrame, kind: Column | str, *columns: str) -> DataFrame:
    return df.select(kind, xxhash64(*columns)).toDF("kind", "hash")


class Inputs(Protocol):
    """Interface for reading the raw inputs of the load jobs."""

    @property
    def latest_year(self) -> int:
        """The year of the latest survey."""

    def files(self, *kinds: str) -> DataFrame:
        """Return the text files of the given kinds as ``path``, ``kind`` and ``content``."""

    def survey(self, kind: str) -> SurveyExport:
        """Return the latest or the archived survey export."""

    def pages(self) -> DataFrame:
        """Return the saved catalogue pages as ``path``, ``kind``, ``slug`` and ``html``."""

    def aliases(self) -> DataFrame:
        """Return the current alias dictionary as ``alias`` and ``canonical``."""

    def text_files(self) -> DataFrame:
        """Return all non-survey files in the ``files`` schema, with null content if unreadable."""

    def fingerprints(self, kinds: Collection[str]) -> dict[str, str]:
        """Return a change-detection fingerprint for each file kind, page kind or 'dictionary'."""


@dataclass(frozen=True)
class TableInputs:
    """Inputs read from the ``landed_files``, ``course_pages`` and ``skill_aliases`` tables."""

    spark: SparkSession
    data_dir: str
    latest_year: int = LATEST_SURVEY_YEAR

    def files(self, *kinds: str) -> DataFrame:
        return Tables(self.spark, self.data_dir).landed_files.filter(
            col("kind").isin(*kinds)
        )

    def survey(self, kind: str) -> SurveyExport:
        return decode_survey(self.files(kind), self.latest_year)

    def pages(self) -> DataFrame:
        return Tables(self.spark, self.data_dir).course_pages

    def aliases(self) -> DataFrame:
        return Tables(self.spark, self.data_dir).skill_aliases

    def text_files(self) -> DataFrame:
        landed_files = Tables(self.spark, self.data_dir).landed_files
        return landed_files.filter(~col("kind").isin(LATEST, ARCHIVE))

    def fingerprints(self, kinds: Collection[str]) -> dict[str, str]:
        hash_dfs = []
        if page_kinds := {"listing", "detail"}.intersection(kinds):
            hash_dfs.append(_hash_rows(self.pages(), "kind", "path", "slug", "html"))
        if file_kinds := set(kinds) - page_kinds - {"dictionary"}:
            hash_dfs.append(
                _hash_rows(self.files(*file_kinds), "kind", "path", "content")
            )
        if "dictionary" in kinds:
            hash_dfs.append(
                _hash_rows(self.aliases(), lit("dictionary"), "alias", "canonical")
            )
        return (
            _compute_fingerprints(reduce(DataFrame.union, hash_dfs)) if hash_dfs else {}
        )


@dataclass(frozen=True)
class FolderInputs:
    """Inputs read from files, with one subfolder of ``root`` per kind.

    The kinds are ``offers``, ``survey_latest``, ``survey_archive``, ``population``, ``categories``,
    ``aliases``, ``listing`` and ``detail``. A detail page is saved as ``<slug>.html``.
    """

    spark: SparkSession
    root: str
    latest_year: int = LATEST_SURVEY_YEAR

    def files(self, *kinds: str) -> DataFrame:
        landed_files = create_local_dataframe(self.spark, [], LANDED_FILES.ddl)
        for kind in kinds:
            folder = f"{self.root}/{kind}"
            if kind == "offers":
                # One unreadable response must not prevent the others from loading.
                landed_files = landed_files.union(self._every_file(kind))
            elif files.exists(self.spark, folder):
                texts = self.spark.read.text(
                    folder, wholetext=True, recursiveFileLookup=True
                )
                landed_files = landed_files.union(
                    texts.select(source_file_path(), lit(kind), "value")
                )
        return landed_files

    def survey(self, kind: str) -> SurveyExport:
        return read_survey_folder(
            self.spark, f"{self.root}/{kind}", kind, self.latest_year
        )

    def pages(self) -> DataFrame:
        slug = when(
            col("kind") == "detail", regexp_extract("path", r"([^/]*)\.html\z", 1)
        )
        return self.files("listing", "detail").select(
            "path", "kind", slug.alias("slug"), col("content").alias("html")
        )

    def aliases(self) -> DataFrame:
        aliases = scratch.materialize(read_aliases(self._every_file("aliases")))
        if aliases.isEmpty():
            raise MissingInput(f"No readable alias dictionary in {self.root}/aliases")
        return aliases

    def text_files(self) -> DataFrame:
        return reduce(DataFrame.union, map(self._every_file, _TEXT_KINDS))

    def fingerprints(self, kinds: Collection[str]) -> dict[str, str]:
        hashes = create_local_dataframe(self.spark, [], "kind string, hash bigint")
        for kind in kinds:
            folder = f"{self.root}/{'aliases' if kind == 'dictionary' else kind}"
            if files.exists(self.spark, folder):
                binary_files = self.spark.read.load(
                    folder, "binaryFile", recursiveFileLookup=True
                )
                hashes = hashes.union(
                    _hash_rows(
                        binary_files, lit(kind), "path", "length", "modificationTime"
                    )
                )
        return _compute_fingerprints(hashes)

    def _every_file(self, kind: str) -> DataFrame:
        """Read all files of a kind, including empty and unreadable ones.

        Spark scans skip empty files, and lenient scans also skip unreadable ones. Both are added
        back from the file listing, with empty and null content respectively.
        """
        folder = f"{self.root}/{kind}"
        reader = self.spark.read.option("recursiveFileLookup", True)
        if not files.exists(self.spark, folder):
            return self.files()

        def normalize_paths(
            df: DataFrame, path: Column | str, *columns: str
        ) -> DataFrame:
            return df.select(
                regexp_replace(path, "^([^/]+:)///", "$1/").alias("path"), *columns
            )

        binary_files = reader.load(folder, "binaryFile")
        lenient_reader = reader.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        texts = normalize_paths(
            lenient_reader.text(folder, wholetext=True), source_file_path(), "value"
        )
        all_paths = create_local_dataframe(
            self.spark, zip(map(unquote, binary_files.inputFiles())), "path string"
        )
        skipped_files = (
            normalize_paths(all_paths, "path")
            .join(texts.select("path"), "path", "left_anti")
            .join(
                normalize_paths(binary_files, source_file_path(), "length"),
                "path",
                "left",
            )
            .select("path", when(isnull("length"), ""))
        )
        all_files = texts.union(skipped_files).select("path", lit(kind), "value")
        return all_files.toDF(*LANDED_FILES.columns)
