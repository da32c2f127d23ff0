"""Read the tables in a data folder and write job outputs as Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talentlens import schemas, scratch
from talentlens.schemas import Table
from talentlens.warehouse.layout import STORE_TABLES, export_path
from talentlens.warehouse.store import Snapshot, Store


def _table_property(table: Table) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(table))


class Tables:
    """Lazily reads each table with its declared schema on first access.

    Tables are located at ``<data_dir>/<name>.parquet``. If the folder is also a warehouse root,
    warehouse tables are read from its latest commit instead.
    """

    landed_files = _table_property(schemas.LANDED_FILES)
    raw_offers = _table_property(schemas.RAW_OFFERS)
    survey_responses = _table_property(schemas.SURVEY_RESPONSES)
    course_pages = _table_property(schemas.COURSE_PAGES)
    skill_aliases = _table_property(schemas.SKILL_ALIASES)
    departments = _table_property(schemas.DEPARTMENTS)
    skills = _table_property(schemas.SKILLS)
    job_offers = _table_property(schemas.JOB_OFFERS)
    job_offer_skills = _table_property(schemas.JOB_OFFER_SKILLS)
    survey_stats = _table_property(schemas.SURVEY_STATS)
    trainings = _table_property(schemas.TRAININGS)
    training_skills = _table_property(schemas.TRAINING_SKILLS)
    market_summary = _table_property(schemas.MARKET_SUMMARY)

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._snapshots: dict[str, Snapshot] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table from its warehouse snapshot, falling back to plain Parquet."""
        if snapshot := self.commit_of(table):
            return snapshot.read(table)
        return self.spark.read.schema(table.ddl).parquet(
            export_path(self.data_dir, table)
        )

    def commit_of(self, table: Table) -> Snapshot | None:
        """Return the snapshot that a table is read from, or None if it is plain Parquet."""
        for store_name, tables in STORE_TABLES.items():
            if table in tables and self._snapshot(store_name).version:
                return self._snapshot(store_name)
        return None

    def stored(self) -> dict[Table, DataFrame]:
        """Read the departments table and every table populated by the load jobs."""
        return {
            table: self.read(table)
            for table in (schemas.DEPARTMENTS, *schemas.LOADED_TABLES)
        }

    def _snapshot(self, store_name: str) -> Snapshot:
        if store_name not in self._snapshots:
            self._snapshots[store_name] = Store(
                self.spark, f"{self.data_dir}/{store_name}"
            ).snapshot()
        return self._snapshots[store_name]


def write_table(
    df: DataFrame, folder: str | None, label: str, *partition_by: str
) -> DataFrame:
    """Write a job's output as a Parquet table and read it back.

    ``folder`` must not already exist. If None, a new folder in the shared scratch space is used.
    """
    spark = df.sparkSession
    folder = folder or scratch.new_scratch_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)
