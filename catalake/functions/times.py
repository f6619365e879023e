"""Timestamp parsing and UTC calendar functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset; return null if invalid.

    The format is validated first because a plain cast also accepts strings such as ``2025`` or ``12:00``.
    """
    with_offset = (
        F.when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_week(instant: Column) -> Column:
    """Return the Monday of a timestamp's UTC calendar week."""
    day = utc_date(instant)
    return F.date_sub(day, F.weekday(day))


def utc_now() -> Column:
    """Return the current UTC wall-clock time as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
