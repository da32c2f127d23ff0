"""Date and time helpers. All values are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_ym_interval, trunc

from talentlens.functions.text import extract

# An ISO date with optional time, fractional seconds and UTC offset. The offset is not captured.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|T\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime, ignoring its UTC offset. Invalid values return null."""
    return extract(text, _ISO_TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def month_of(ts: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(ts.cast("date"), "month")


def months_before(ts: Column, months: int) -> Column:
    """Subtract calendar months, keeping the time of day and clamping to the month's last day."""
    return ts - make_ym_interval(lit(0), lit(months))
