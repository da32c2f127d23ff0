"""Column expressions for parsing and converting salaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

from talentlens.functions.text import WHITE_SPACE, extract

EUR_PER_USD = 0.92

# Stored bounds mix annual, monthly and hourly amounts. Values at or above this count as annual.
MIN_YEARLY_PAY = 10_000
MAX_PLAUSIBLE_PAY = 500_000
PAID_HOURS_PER_YEAR = 1820
PAID_MONTHS_PER_YEAR = 12

# The job board's range format: '41000.0 Euros à 46000.0'. Groups capture the integer parts.
_INTEGER_PART_PATTERN = r"(\d+)(?:\.\d+)?"
_RANGE_PATTERN = rf"{_INTEGER_PART_PATTERN}{WHITE_SPACE}*Euros?{WHITE_SPACE}*à{WHITE_SPACE}*{_INTEGER_PART_PATTERN}"

# Maps a salary label's prefix to its pay period.
_PERIOD_WORDS = {"annuel": "year", "mensuel": "month", "horaire": "hour"}
_NUMBER_PATTERN = r"(\d+(?:\.\d+)?)"


def _extract_range_digits(label: Column) -> list[Column]:
    return [extract(label, _RANGE_PATTERN, group) for group in (1, 2)]


def salary_bounds(label: Column) -> tuple[Column, Column]:
    """Parse the bounds of a label's first range, truncated to integers, regardless of pay period.

    A bound is null if there is no range or it overflows an int. These are the stored values.
    Unlike ``yearly_range``, this doesn't support decimal commas or spaces as thousands separators.
    """
    low, high = _extract_range_digits(label)
    return low.try_cast("int"), high.try_cast("int")


def salary_overflows(label: Column) -> Column:
    """Return whether either bound of a label's first range overflows an int."""
    low_overflows, high_overflows = (
        digits.isNotNull() & digits.try_cast("int").isNull()
        for digits in _extract_range_digits(label)
    )
    return low_overflows | high_overflows


def salary_midpoint() -> Column:
    """Return the exact midpoint of an offer's stored salary bounds."""
    return (col("salary_min").cast("bigint") + col("salary_max")) / 2


def yearly_midpoint() -> Column:
    """Return the salary midpoint if the stored bounds form an annual range, otherwise null."""
    is_annual = col("salary_min").between(MIN_YEARLY_PAY, col("salary_max"))
    return when(is_annual, salary_midpoint())


def usd_to_eur(usd: Column, rate: float = EUR_PER_USD) -> Column:
    """Convert survey pay to EUR without rounding. Zero means none was reported and returns null."""
    return when(usd != 0, usd * rate)


def normalize_salary_label(label: Column) -> Column:
    """Lowercase a salary label, remove whitespace and replace decimal commas with points."""
    return translate(regexp_replace(lower(label), WHITE_SPACE, ""), ",", ".")


def pay_period(normalized_label: Column) -> Column:
    """Return 'year', 'month' or 'hour' based on a normalized label's prefix, otherwise null."""
    return coalesce(
        *(
            when(normalized_label.startswith(prefix), period)
            for prefix, period in _PERIOD_WORDS.items()
        )
    )


def yearly_range(normalized_label: Column, period: Column) -> tuple[Column, Column]:
    """Parse the annualized minimum and maximum salary from a normalized label."""

    def extract_number(pattern: str) -> Column:
        return extract(normalized_label, pattern).try_cast("double")

    first = extract_number(f"{_NUMBER_PATTERN}euro")
    second = coalesce(extract_number(f"euros?à{_NUMBER_PATTERN}"), first)
    months = coalesce(
        extract_number(f"sur{_NUMBER_PATTERN}mois"), lit(PAID_MONTHS_PER_YEAR)
    )
    periods_per_year = (
        when(first.isNull(), None)
        .when(period == "year", 1)
        .when(period == "month", months)
        .when(period == "hour", PAID_HOURS_PER_YEAR)
    )
    return (
        least(first, second) * periods_per_year,
        greatest(first, second) * periods_per_year,
    )
