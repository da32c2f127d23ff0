"""Registry of jobs that can be run by name.

A job takes a SparkSession and a data directory and returns a DataFrame. Any other parameters are
keyword-only with defaults. A job only reads its tables and passes them to DataFrame
transformations; call those transformations directly when building a new pipeline.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobT = TypeVar("_JobT", bound=Job)

_PACKAGES = ("plans", "reports", "analytics", "models", "streaming")
_JOBS: dict[str, Job] = {}


def job(function: _JobT) -> _JobT:
    """Register a function as a job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_JOBS.items()))


def read_reference_sql(name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if the job can't be expressed in SQL.

    Queries are stored in each package's ``sql`` directory. They are written for clarity, not speed,
    and tests compare job output against them. ``${other}`` expands to the query with that name.
    """
    for package in _PACKAGES:
        sql_file = resources.files(__package__) / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$\{(\w+)\}", _included_sql, sql_file.read_text(encoding="utf-8")
            )
    return None


def _included_sql(placeholder: re.Match) -> str:
    statement = read_reference_sql(placeholder[1])
    if statement is None:
        raise LookupError(f"No SQL statement is named {placeholder[1]}")
    return f"(\n{statement})"
