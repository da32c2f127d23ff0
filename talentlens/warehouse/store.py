"""A Parquet table store with atomic multi-table commits.

Spark writes each change to a new directory, then a small versioned JSON manifest lists the paths
of each table. Readers use the latest manifest, so they never see a partial load, and a failed load
needs no cleanup. Files are never overwritten or deleted. A single writer is assumed; on a commit
conflict, the later writer fails instead of overwriting the other's changes.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    rank,
    regexp_extract,
    regexp_replace,
)

from talentlens import files
from talentlens.functions.paths import source_file_path
from talentlens.operators.sizing import broadcast_if_small, create_local_dataframe
from talentlens.schemas import Table
from talentlens.warehouse.constraints import ConstraintViolation, count_key_violations

# Partition column used on write, with one directory per value. It is not part of the table schema.
CLUSTER = "cluster"

# The directories and files that make up each table, keyed by table name.
Paths = dict[str, list[str]]


def _rebase_paths(paths: Paths, old_prefix: str, new_prefix: str) -> Paths:
    def rebase(path: str) -> str:
        return (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )

    return {
        name: [rebase(path) for path in table_paths]
        for name, table_paths in paths.items()
    }


def _strip_scheme_and_host(address: str) -> str:
    """Strip a URI's scheme and host, which Spark and Hadoop format differently."""
    return re.sub(r"^[^/]+:(//[^/]*)?", "", address)


def filter_current_versions(df: DataFrame, table: Table) -> DataFrame:
    """Filter out rows of a versioned table that a later version has superseded."""
    if not table.versioned_by:
        return df
    version_window = Window.partitionBy(*table.versioned_by).orderBy(desc("version"))
    return (
        df.withColumn("_age", rank().over(version_window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_parent_cluster(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add the cluster value of each row's parent, if the parent table is clustered."""
    for foreign_key, parent in table.parents.items():
        if parent.cluster_by:
            parent_clusters = (
                read_table(parent).groupBy("id").agg(F.min(expr(parent.cluster_by)))
            )
            return df.join(
                parent_clusters.toDF(foreign_key, CLUSTER), foreign_key, "left"
            )
    return df


class FileSelection(NamedTuple):
    """The selected ``files`` of a table and the ``other_paths`` that hold its remaining data."""

    files: list[str]
    other_paths: list[str]


class Snapshot:
    """A store's tables as of one commit, with the metadata (``notes``) that jobs committed."""

    def __init__(
        self, store: Store, version: int, paths: Paths, notes: dict[str, Any]
    ) -> None:
        self.store = store
        self.version = version
        self.paths = paths
        self.notes = notes

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A table that was never written is empty."""
        return filter_current_versions(
            self.scan(table, self.paths.get(table.name, [])), table
        )

    def look_up(
        self,
        table: Table,
        selector: DataFrame | Column,
        broadcast_keys: bool | None = None,
    ) -> DataFrame:
        """Read the rows matching a predicate or a DataFrame of keys, each with its ``_file``.

        Small key sets are broadcast to avoid a shuffle. ``broadcast_keys`` says whether the set is
        small enough; if it is None, the keys are counted to decide.
        """
        paths = self.paths.get(table.name, [])
        file_path = source_file_path() if paths else lit(None).cast("string")
        df = self.scan(table, paths).withColumn("_file", file_path)
        if isinstance(selector, DataFrame):
            matched = df.join(
                broadcast_if_small(selector, broadcast_keys),
                selector.columns,
                "left_semi",
            )
        else:
            matched = df.filter(selector)
        return filter_current_versions(matched, table)

    def part_with(self, table: Table, matched_files: Iterable[str]) -> FileSelection:
        """Split a table's paths into the files reported by ``look_up`` and all other paths.

        Only the directories containing those files are listed.
        """
        targets = set(map(_strip_scheme_and_host, matched_files))
        ancestor_dirs = {
            target[: slash.start()]
            for target in targets
            for slash in re.finditer("/", target)
        }
        selection = FileSelection([], [])
        path_queue = list(self.paths.get(table.name, []))
        for path in path_queue:
            if _strip_scheme_and_host(path) in ancestor_dirs:
                path_queue.extend(files.children(self.store.spark, path))
            else:
                (
                    selection.files
                    if _strip_scheme_and_host(path) in targets
                    else selection.other_paths
                ).append(path)
        if len(selection.files) != len(targets):
            raise FileNotFoundError(
                f"Files of {table.name} have moved since they were read"
            )
        return selection

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given paths with the table's schema."""
        spark = self.store.spark
        if not paths:
            return create_local_dataframe(spark, [], table.ddl)
        reader = spark.read.schema(table.ddl)
        if table.partition_by:
            reader = reader.option("basePath", self.store.folder(table))
            return reader.parquet(*paths).select(*table.columns)
        return reader.parquet(*paths, recursiveFileLookup=True)


class Transaction(Snapshot):
    """Uncommitted changes, visible only to this transaction's own reads until it commits."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.store,
            base.version + 1,
            copy.deepcopy(base.paths),
            copy.deepcopy(base.notes),
        )
        self.base = base
        self._written: dict[Table, list[str]] = {}
        self._unchecked: dict[Table, list[str]] = {}

    def append(self, table: Table, df: DataFrame, checked: bool = False) -> DataFrame:
        """Append rows to a table and return them as written.

        In all write methods, ``checked`` means the caller has already validated the keys.
        """
        return self._write(table, df, self.paths.get(table.name, []), checked)

    def overwrite(
        self, table: Table, df: DataFrame, checked: bool = False
    ) -> DataFrame:
        """Overwrite a table with rows that may be derived from it, and return them as written."""
        return self._write(table, df, [], checked)

    def rewrite(
        self,
        table: Table,
        selector: DataFrame | Column | FileSelection,
        transform: Callable[[DataFrame], DataFrame],
        checked: bool = False,
    ) -> DataFrame:
        """Rewrite only the files that contain a matching row, and return their rows as written.

        ``selector`` is a predicate, a DataFrame of keys, or the files themselves if already known.
        ``transform`` receives every row in those files and must pass unaffected rows through.
        """
        if not isinstance(selector, FileSelection):
            matched_files = (
                self.look_up(table, selector).agg(collect_set("_file")).first()[0]
            )
            selector = self.part_with(table, matched_files)
        transformed = transform(self.scan(table, selector.files))
        return self._write(table, transformed, selector.other_paths, checked)

    def written(self, table: Table) -> DataFrame:
        """Read back all rows that this transaction has written to a table."""
        return self.scan(table, self._written.get(table, []))

    def _write(
        self, table: Table, df: DataFrame, retained_paths: Sequence[str], checked: bool
    ) -> DataFrame:
        output_dir = (
            f"{self.store.folder(table)}/write={self.version}-{uuid.uuid4().hex}"
        )
        if table.cluster_by:
            df = df.withColumn(CLUSTER, expr(table.cluster_by))
        if CLUSTER in df.columns:
            # Rebalancing splits skewed clusters across tasks and coalesces small ones.
            clustered = table.conform(df, CLUSTER).hint("rebalance", CLUSTER)
            clustered.write.partitionBy(CLUSTER).parquet(output_dir)
        else:
            table.conform(df).write.partitionBy(*table.partition_by).parquet(output_dir)
        self.paths[table.name] = [*retained_paths, output_dir]
        self._written.setdefault(table, []).append(output_dir)
        unchecked_paths = self._unchecked.pop(table, [])
        if unchecked_paths or not checked:
            self._unchecked[table] = [
                *(path for path in unchecked_paths if path in retained_paths),
                output_dir,
            ]
        return self.scan(table, [output_dir])

    def check_keys(self) -> None:
        """Reject writes that add duplicate keys or missing values, allowing existing violations."""
        unchecked = {
            table: self.scan(table, paths) for table, paths in self._unchecked.items()
        }
        violations = count_key_violations(unchecked)
        invalid_tables = [table for table in unchecked if table.name in violations]
        before = count_key_violations(
            {table: self.base.read(table) for table in invalid_tables}
        )
        after = count_key_violations(
            {table: self.read(table) for table in invalid_tables}
        )
        regressed_tables = sorted(
            name for name, count in after.items() if count > before.get(name, 0)
        )
        if regressed_tables:
            raise ConstraintViolation(
                f"Repeated keys or missing values in {', '.join(regressed_tables)}"
            )


class Store:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.absolute(spark, root)

    def folder(self, table: Table) -> str:
        """Return the directory that a table's files are written to."""
        return f"{self.root}/{table.name}"

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 before the first commit."""
        manifest_path = files.find_last_match(self.spark, f"{self.root}/commits/*.json")
        if manifest_path is None:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads("".join(files.read_lines(self.spark, manifest_path)))
        paths = _rebase_paths(manifest["paths"], "./", f"{self.root}/")
        return Snapshot(self, manifest["version"], paths, manifest["notes"])

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest commit. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, check_keys: bool = True) -> Iterator[Transaction]:
        """Atomically commit the writes made in the ``with`` block, or nothing if it raises."""
        txn = Transaction(self.snapshot())
        yield txn
        if check_keys:
            txn.check_keys()
        if (txn.paths, txn.notes) != (txn.base.paths, txn.base.notes):
            # Store paths relative to the root so the whole store can be moved or copied.
            paths = _rebase_paths(txn.paths, f"{self.root}/", "./")
            manifest = {"version": txn.version, "paths": paths, "notes": txn.notes}
            manifest_path = f"{self.root}/commits/{txn.version:012d}.json"
            files.publish_text(self.spark, manifest_path, json.dumps(manifest))

    def create(self, tables: Iterable[Table], reset: bool = False) -> None:
        """Create missing tables as empty. ``reset`` first drops all tables and commit metadata."""
        with self.transaction() as txn:
            if reset:
                txn.paths.clear()
                txn.notes.clear()
            for table in tables:
                txn.paths.setdefault(table.name, [])

    def compact(self, tables: Iterable[Table]) -> None:
        """Compact tables fragmented by many small commits into evenly sized files."""
        with self.transaction(check_keys=False) as txn:
            for table in tables:
                if len(txn.paths.get(table.name, [])) > 1:
                    df = with_parent_cluster(txn.read(table), table, txn.read)
                    is_clustered = table.cluster_by or CLUSTER in df.columns
                    txn.overwrite(table, df if is_clustered else df.hint("rebalance"))

    def obsolete_files(self) -> DataFrame:
        """List the ``path`` of each data file that the latest commit doesn't reference.

        Purged rows remain in these files until an operator deletes them, which is safe once no job
        is reading an older commit or writing a newer one.
        """
        active_paths = [
            (path,) for paths in self.snapshot().paths.values() for path in paths
        ]
        location = regexp_replace("path", "^file:/+", "file:/").alias("location")
        active_locations = create_local_dataframe(
            self.spark, active_paths, "path string"
        ).select(location)
        data_files = self.spark.read.load(
            self.root,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        ).select("path")
        for prefix_pattern in ("(.*)", "(.*)/", "(.*/write=[^/]+)/"):
            is_referenced = regexp_extract("path", prefix_pattern, 1) == col("location")
            data_files = data_files.join(active_locations, is_referenced, "left_anti")
        return data_files
