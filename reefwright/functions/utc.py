"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from reefwright.functions.exact import ColumnOrName, as_column

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# ISO-8601 timestamp patterns: the format most producers use, and a general one with a capture group per component.
_COMMON_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def make_utc_timestamp(day: ColumnOrName, hour: int = 0) -> Column:
    """Build a timestamp from a date and a UTC hour."""
    return timestamp_seconds(
        unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * _SECONDS_PER_HOUR
    )


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + hours * _SECONDS_PER_HOUR * 1_000_000
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain Spark cast would also accept date-only and time-only strings, and interpret them in the session time zone.
    """
    text = as_column(text)
    seconds, fraction, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (6, 7, 8)
    )
    normalized = concat(
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:"),
        lpad(seconds, 2, "0"),
        lit("."),
        rpad(fraction, 6, "0"),
        when(offset == "", "Z").otherwise(offset),
    )
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp_ltz")
    )
