"""Conversions for epoch milliseconds, dates and ISO-8601 strings, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    try_multiply,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
_ISO_DATE_TIME = (
    rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?{_ISO_OFFSET}?\z"
)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def midnight_ms(day: date) -> int:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp."""
    return timestamp_millis(lit(midnight_ms(day)))


def millis_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return timestamp_micros(try_multiply(_column(epoch_ms).cast("bigint"), lit(1000)))


def period_index(epoch_ms: Column | str, interval_ms: int) -> Column:
    """Return the index of the fixed-length interval containing `epoch_ms`, counted from the Unix epoch."""
    return floor(_column(epoch_ms) / interval_ms)


def millis_to_utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(epoch_ms, DAY_MS).try_cast("int"))


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return millis_to_utc_date(unix_millis(timestamp))


def format_millis(
    epoch_ms: Column | str, pattern: str, time_zone: str = "UTC"
) -> Column:
    """Format epoch milliseconds using a datetime pattern in the given time zone or UTC offset."""
    timestamp = millis_to_timestamp(epoch_ms)
    # date_format always uses the session time zone, whereas to_csv accepts one as an option.
    options = {"timestampFormat": pattern, "timeZone": time_zone, "sep": "\x01"}
    return when(
        timestamp.isNotNull(), to_csv(struct(timestamp.alias("moment")), options)
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 datetime as a timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    iso_string = regexp_substr(text, lit(_ISO_DATE_TIME))
    with_seconds = regexp_replace(iso_string, r"T\d{2}:\d{2}(?!:)", "$0:00")
    with_offset = regexp_replace(with_seconds, r"T[\d:.]+\z", "$0Z")
    return with_offset.try_cast("timestamp")
