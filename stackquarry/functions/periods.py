"""Calendar bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    quarter,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def _to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(_to_utc_date(timestamp), "month")


def month_name(date: Column | str) -> Column:
    """Format a date as a month label, such as ``2020-04``."""
    return format_string("%04d-%02d", year(date), month(date))


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's quarter."""
    return trunc(_to_utc_date(timestamp), "quarter")


def quarter_name(date: Column | str) -> Column:
    """Format a date as a quarter label, such as ``2020Q2``."""
    return concat(year(date).cast("string"), lit("Q"), quarter(date).cast("string"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
