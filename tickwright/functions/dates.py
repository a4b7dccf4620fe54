"""Date parsing and calendar expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, weekday, when

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast would accept `2021-6-3`."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date_col, weekday(date_col))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, unaffected by the session or system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
