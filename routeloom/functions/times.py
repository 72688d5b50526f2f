"""GTFS service-day times: ``H:MM:SS`` strings that exceed 24:00 for trips after midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.columns import as_column, integer_divide

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_VALID_TIME_PATTERN = r"\A *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *\z"


def is_valid_time(text: Column | str) -> Column:
    """Check for 1-3 hour digits and minutes and seconds below 60, ignoring surrounding spaces."""
    return as_column(text).rlike(_VALID_TIME_PATTERN)


def parse_service_seconds(text: Column | str) -> Column:
    """Return seconds since the start of the service day, without wrapping; null if invalid."""
    hours, minutes, seconds = (part.cast("bigint") for part in _split_time(text))
    return F.when(
        is_valid_time(text), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def format_clock_time(text: Column | str) -> Column:
    """Format as 24-hour ``HH:MM``, e.g. ``25:10:59`` as ``01:10``; ``00:00`` if null or invalid."""
    hours, minutes, _ = _split_time(text)
    clock_hour = F.lpad((hours.cast("int") % HOURS_PER_DAY).cast("string"), 2, "0")
    return F.when(is_valid_time(text), F.concat_ws(":", clock_hour, minutes)).otherwise(
        "00:00"
    )


def hour_of_day(seconds: Column | str) -> Column:
    """Convert seconds since the start of the service day to an hour from 0 to 23."""
    return (integer_divide(seconds, SECONDS_PER_HOUR) % HOURS_PER_DAY).cast("int")


def _split_time(text: Column | str) -> tuple[Column, Column, Column]:
    trimmed = F.trim(text)
    return (
        F.substring_index(trimmed, ":", 1),
        F.substring(trimmed, -5, 2),
        F.substring(trimmed, -2, 2),
    )
