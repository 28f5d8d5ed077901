"""Calendar features and string formatting for timezone-naive timestamps.

``date_format`` converts timestamps through the session time zone, shifting any that fall in a
daylight saving gap, so this module only applies it to dates.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    dayofmonth,
    hour,
    lit,
    month,
    substring_index,
    to_date,
    translate,
)

from hazecast.functions.numbers import as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would assume the local time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def extract_calendar_features(time: Column | str) -> dict[str, Column]:
    """Return calendar features keyed by column name. Monday is weekday 0."""
    return {
        "hour": hour(time),
        "day": dayofmonth(time),
        "month": month(time),
        "dayofweek": F.weekday(time),
    }


def day_name(weekday: Column | str) -> Column:
    """Return the full English name for a weekday number (Monday is 0)."""
    reference_monday = lit("2024-01-01").cast("date")
    return date_format(date_add(reference_monday, as_column(weekday)), "EEEE")


def iso_text(time: Column | str) -> Column:
    """Like ``2024-03-05T23:00:00``."""
    return translate(as_column(time).cast("string"), " ", "T")


def minute_text(time: Column | str) -> Column:
    """Like ``2024-03-05 23:00``."""
    return substring_index(as_column(time).cast("string"), ":", 2)


def short_label(time: Column | str) -> Column:
    """Format a timestamp as a short label, e.g. ``Mar 05, 23:00``."""
    time_of_day = substring_index(minute_text(time), " ", -1)
    return concat(date_format(to_date(time), "MMM dd, "), time_of_day)


def date_stamp(time: Column | str) -> Column:
    """Format a timestamp's date for file names, e.g. ``20240305``."""
    return date_format(to_date(time), "yyyyMMdd")
