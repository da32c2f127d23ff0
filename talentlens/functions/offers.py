"""Column expressions for raw offer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lower, substring

from talentlens.functions.text import empty_as_null


def has_offer_id() -> Column:
    """Return whether a raw record has a non-empty offer id."""
    return col("id") != ""


def offer_raw_text() -> Column:
    """Concatenate the title and description with a space, treating nulls as empty strings."""
    title, description = (
        coalesce(name, lit("")) for name in ("intitule", "description")
    )
    return concat(title, lit(" "), description)


def offer_text() -> Column:
    """Return the lowercased title and description used for skill matching."""
    return lower(offer_raw_text())


def poll_date() -> Column:
    """Return the date on which a raw record was fetched."""
    return col("fetched_at").cast("date")


def department_code(commune: Column | str) -> Column:
    """Return the first two characters of a commune code, or null if it is empty."""
    return empty_as_null(substring(commune, 1, 2))
