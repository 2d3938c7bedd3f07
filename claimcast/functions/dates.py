"""Mail timestamp parsing and date arithmetic, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    extract,
    floor,
    lit,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

# Matches the two default formats, yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. Year 0 is not a valid calendar year.
MAIL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_mail_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a mail date as ``timestamp_ntz``, returning null for invalid input.

    The regex check is needed because a plain cast also accepts padding, partial dates and zone suffixes.
    Spark datetime ``formats``, such as 'MM/dd/yyyy', replace the two defaults; the first match is used.
    """
    if not formats:
        return when(text.rlike(MAIL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    parsed_timestamps = [
        when(
            year(try_to_timestamp(text, fmt)).between(1, 9999),
            to_timestamp_ntz(text, fmt),
        )
        for fmt in map(lit, formats)
    ]
    return coalesce(*parsed_timestamps)


def is_invalid_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Check whether a mail date is non-null but cannot be parsed."""
    return text.isNotNull() & parse_mail_time(text, formats).isNull()


def utc_year(timestamp: Column) -> Column:
    """Return the year of a timestamp in UTC."""
    return year(
        date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two mail timestamps."""
    return extract(lit("DAY"), end - start).cast("bigint")
