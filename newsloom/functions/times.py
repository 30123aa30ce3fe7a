"""Arithmetic on UTC `timestamp_ntz` values that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    try_to_timestamp,
    unix_micros,
    when,
)

from newsloom.functions.numbers import floor_div

# Durations are in integer microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_YEAR = r"(?!0000)\d{4}"

# (validation regex, datetime pattern) for each publisher that uses timestamps as keys.
_KEY_FORMATS = {
    "cards": (
        rf"(0[1-9]|1[0-2]):[0-5]\d [ap]m-\d\d ({_MONTHS}) {_YEAR}",
        "hh:mm a-dd MMM yyyy",
    ),
    "wire": (
        rf"{_YEAR}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ",
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
    ),
}


def epoch() -> Column:
    """Return the Unix epoch as a `timestamp_ntz` literal."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - epoch()
    return (elapsed.cast("decimal(20,6)") * SECOND).cast("bigint")


def from_micros(micros: Column | int) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return epoch() + expr("INTERVAL '0.000001' SECOND") * micros


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded towards negative infinity."""
    return floor_div(to_micros(end) - to_micros(start), SECOND)


def period_start(timestamp: Column | str, window_micros: int) -> Column:
    """Return the start of the tumbling window of size `window_micros` that contains `timestamp`."""
    return from_micros(floor_div(to_micros(timestamp), window_micros) * window_micros)


def parse_publication_time(key: Column, source: Column) -> Column:
    """Parse a headline key as a timestamp; return null for unsupported formats and invalid dates."""
    candidates = [
        when(
            (source == publisher) & key.rlike(rf"\A{regex}\z"),
            try_to_timestamp(concat(key, lit(" Z")), lit(f"{datetime_pattern} X")),
        )
        for publisher, (regex, datetime_pattern) in _KEY_FORMATS.items()
    ]
    return from_micros(unix_micros(coalesce(*candidates)))
