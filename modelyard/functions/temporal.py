"""Date and time helpers for ``timestamp_ntz`` values. All are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

# CSV and JSON option that preserves microsecond precision in timestamps.
MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_naive_utc(value: datetime) -> datetime:
    """Return a naive datetime, converting timezone-aware values to UTC first."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def period_start(ts: ColumnLike, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``ts``. Rows with a null timestamp are dropped."""
    return F.window(ts, format_duration(duration))["start"]


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def periods_between(start: ColumnLike, end: ColumnLike, duration: timedelta) -> Column:
    """Return the number of complete periods between two timestamps."""
    return F.floor(seconds_between(start, end) / duration.total_seconds())


def as_instant(ts: ColumnLike) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and convert it to the ``timestamp`` type that watermarks require."""
    return F.timestamp_seconds(
        (as_column(ts) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    )


def from_instant(instant: ColumnLike) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of ``as_instant``."""
    return timestamp_literal(EPOCH) + F.unix_micros(instant) * F.lit(
        timedelta(microseconds=1)
    )


def format_iso_seconds(ts: ColumnLike) -> Column:
    """Format a timestamp as ``2024-03-07T10:15:00Z``, truncating fractional seconds."""
    return F.concat(
        F.translate(F.substring(as_column(ts).cast("string"), 1, 19), " ", "T"),
        F.lit("Z"),
    )


def hour_label(ts: ColumnLike) -> Column:
    """Format a timestamp's hour as ``2024-03-07T10``, which is safe to use in a directory name."""
    return F.translate(F.substring(as_column(ts).cast("string"), 1, 13), " ", "T")


def month_label(ts: ColumnLike) -> Column:
    """Format a timestamp's month as ``2024-03``."""
    return F.substring(as_column(ts).cast("date").cast("string"), 1, 7)


def is_peak_hour(ts: ColumnLike, start_hour: int = 8, end_hour: int = 20) -> Column:
    """Return whether the timestamp falls on Monday to Friday within ``[start_hour, end_hour)``."""
    return (F.weekday(ts) < 5) & F.hour(ts).between(start_hour, end_hour - 1)
