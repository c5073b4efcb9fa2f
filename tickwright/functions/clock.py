"""Timestamp and time bucket helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    replace,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's cast also accepts plain dates and timestamps without a time zone, which are ambiguous.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, returning null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``2025-01-31T09:05:00.250000+00:00``, omitting a zero fraction."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return replace(to_csv(struct(ts), options), lit(".000000"), lit(""))


def bucket_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``ts``."""
    return timestamp_micros(_bucket_start_micros(ts, duration))


def bucket_end(ts: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the bucket containing ``ts``, which charts use as its label."""
    return timestamp_micros(_bucket_start_micros(ts, duration) + to_micros(duration))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (_bucket_start_micros(ts, DAY) / to_micros(DAY)).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_micros(ts), lit(to_micros(DAY))) / to_micros(HOUR)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return trunc(utc_date(ts), "month")


def _bucket_start_micros(ts: Column | str, duration: timedelta) -> Column:
    if duration <= timedelta(0):
        raise ValueError(f"A bucket needs a positive length, not {duration}")
    epoch_micros = unix_micros(ts)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(duration)))
