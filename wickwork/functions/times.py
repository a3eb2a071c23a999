"""UTC timestamp expressions.

They operate on epoch microseconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    right,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_PUBLISHED_TIMESTAMP_PATTERN = (
    r"^[1-9]\d{3}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00\z"
)
_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:[+-]\d{2}:\d{2}|Z)"


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid. Assume UTC if it has no time zone.

    The format is validated first because a cast also accepts bare years, dates and padded strings.
    """
    text_with_zone = (
        # Spark resolves "Z" much faster than the "+00:00" that nearly every tick ends in.
        when(
            text.rlike(_PUBLISHED_TIMESTAMP_PATTERN),
            concat(text.substr(1, len("YYYY-MM-DDTHH:MM:SS.ffffff")), lit("Z")),
        )
        .when(text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    )
    return text_with_zone.try_cast("timestamp")


def floor_time(timestamp: Column | str, window_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned window."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(window_seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the window that contains `timestamp`, counted from the epoch."""
    return floor(unix_seconds(timestamp) / window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits unless they are all zero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(
        replace(format_utc(timestamp), lit(" "), lit("T")), fraction, lit("+00:00")
    )


def window_label(start: Column | str, window_seconds: int = MINUTE) -> Column:
    """Format a window's start and end as 'HH:MM:SS-HH:MM:SS'."""
    bounds = (start, add_seconds(start, window_seconds))
    return concat_ws("-", *[right(format_utc(bound), lit(8)) for bound in bounds])
