"""Column expressions for lenient number parsing, deterministic means and ratios."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, rlike, trim, try_divide, when

# A plain Spark cast would also accept 'NaN', 'Infinity', '85d' and hexadecimal notation.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double. Other values return null."""
    number = when(rlike(text, lit(_DECIMAL_PATTERN)), trim(text)).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def decimal_mean(amount: Column) -> Column:
    """Compute the mean in decimal arithmetic so that rounded results are reproducible.

    Falls back to floating point for groups with a value that overflows the decimal type.
    """
    decimal_amount = amount.try_cast("decimal(28,12)")
    mean = avg(decimal_amount).cast("double")
    return when(F.count(decimal_amount) == F.count(amount), mean).otherwise(avg(amount))


def per_million(count: Column, population: Column) -> Column:
    """Return the count per million inhabitants, or null if the population is null or zero."""
    return try_divide(count * 1e6, population)
