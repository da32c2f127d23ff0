"""Column expressions for input file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, url_decode

from talentlens.functions.text import extract


def source_file_path() -> Column:
    """Return the URL-decoded path of a row's source file."""
    # Plus signs are literal in file URIs. Escape them so url_decode doesn't turn them into spaces.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def year_in_file_name(path: Column | str) -> Column:
    """Extract the first four consecutive digits of a path's basename, or null if there are none."""
    return extract(substring_index(path, "/", -1), r"(\d{4})").try_cast("int")
