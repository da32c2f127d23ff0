"""Lightweight metadata operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, independent of the working directory."""
    return resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def children(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries, excluding the hidden ones that Spark's readers ignore."""
    fs, hadoop_path = resolve(spark, folder)
    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    return sorted(
        path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
    )


def rename(spark: SparkSession, draft: str, target: str) -> None:
    """Publish a completed staging directory by renaming it to ``target``, which must not exist."""
    fs, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(resolve(spark, draft)[1], target_path):
        raise FileExistsError(target)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file."""
    fs, hadoop_path = resolve(spark, path)
    stream_reader = _java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(_java_class(spark, "java.io.BufferedReader")(stream_reader)) as reader:
        while (line := reader.readLine()) is not None:
            yield line + "\n"


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write via a temp file and rename so partial output is not visible. Never overwrites."""
    fs, target_path = resolve(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode("utf-8"))
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
