"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Written tables survive the loss of any executor, cut long lineages, and tell the optimizer their
true size, so that it broadcasts them only when they really are small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from talentlens import files
from talentlens.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created inside the innermost ``workspace``.
_SCRATCH_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="talentlens-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/talentlens-{label}-{uuid.uuid4().hex}"


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    fs, path = files.resolve(spark, folder)
    fs.deleteOnExit(path)
    if (scratch_folders := _SCRATCH_FOLDERS.get()) is not None:
        scratch_folders.append(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the ``with`` block on exit."""
    scratch_folders: list[str] = []
    token = _SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            fs, path = files.resolve(spark, folder)
            fs.delete(path, True)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the current workspace or the application exits."""
    folder = new_scratch_path(spark, label)
    fs, path = files.resolve(spark, folder)
    fs.mkdirs(path)
    _register_cleanup(spark, folder)
    return folder


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, deleted when the workspace or application exits."""
    return materialize_and_clean_up(rows.sparkSession, lambda: rows)


def repartition_per_core(rows: DataFrame) -> DataFrame:
    """Repartition narrow rows, such as IDs, into one partition per core.

    The shuffle partition count is tuned for the widest table and would produce many small files.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows after a shuffle, writing one file per core."""
    return materialize(repartition_per_core(rows))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it created."""
    folder = new_scratch_path(spark, "step")
    with workspace(spark):
        materialized = _write_and_read(compute(), folder)
    _register_cleanup(spark, folder)
    return materialized


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and observe named aggregates without triggering extra Spark jobs."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a staging table, deleted when the ``with`` block exits."""
    folder = new_scratch_path(rows.sparkSession, "step")
    fs, path = files.resolve(rows.sparkSession, folder)
    try:
        yield _write_and_read(rows, folder)
    finally:
        fs.delete(path, True)
