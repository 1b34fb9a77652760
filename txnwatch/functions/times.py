"""Arithmetic on `timestamp_ntz` values interpreted as UTC.

Spark's `date_trunc`, `date_format` and casts between timestamp types use the session time zone,
which can shift or skip hours around daylight saving transitions. These functions avoid that, so
their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column, floor_div, trunc_div

TIMESTAMP_TYPE = "timestamp_ntz"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format for JSON and CSV output.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# ISO 8601 timestamp format in messages: a local time followed by an optional UTC offset.
_LOCAL_TIME_REGEX = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?"
_UTC_OFFSET_REGEX = r"(Z|[+-]\d\d:\d\d)"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration.days} days {duration.seconds} seconds {duration.microseconds} microseconds"


def time_literal(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return trunc_div(as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch in UTC."""
    return to_utc_ntz(F.current_timestamp())


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, from the Unix epoch."""
    return floor_div(to_epoch_micros(timestamp), duration_micros(duration))


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return from_epoch_micros(as_column(period_index) * duration_micros(duration))


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp down to the nearest period boundary."""
    return period_start(period_number(timestamp, duration), duration)


def ceil_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp up to the nearest period boundary."""
    return period_start(
        -floor_div(-to_epoch_micros(timestamp), duration_micros(duration)), duration
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def is_night(timestamp: ColumnOrName) -> Column:
    """Check whether the time of day is before 06:00 UTC."""
    return F.hour(timestamp) < 6


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / 1e6


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp to UTC. A missing offset means UTC; invalid input yields null."""
    text = as_column(text)
    text_with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_REGEX}{_UTC_OFFSET_REGEX}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_REGEX}\z"), F.concat(text, F.lit("Z")))
    return to_utc_ntz(text_with_offset.try_cast("timestamp_ltz"))


def format_iso_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffffZ`."""
    whole_seconds = F.substring_index(as_column(timestamp).cast("string"), ".", 1)
    fraction = F.lpad(
        F.pmod(to_epoch_micros(timestamp), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.concat(
        F.translate(whole_seconds, " ", "T"), F.lit("."), fraction, F.lit("Z")
    )
