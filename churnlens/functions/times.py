"""Time arithmetic on timezone-naive UTC timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)

# ISO-8601 timestamp with optional fractional seconds and an optional Z or UTC offset.
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_ISO_TIME_WITHOUT_ZONE = r"\A.{19}[.\d]*\z"


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def utc_literal(value: datetime) -> Column:
    """Build a UTC ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(value)}'")


def in_time_range(time: Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return (time >= utc_literal(start)) & (time < utc_literal(end))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch. Measuring from year 1 makes the cast floor pre-epoch values too."""
    return (time - utc_literal(datetime.min)).cast("bigint") - int(
        (_EPOCH - datetime.min).total_seconds()
    )


def from_epoch_seconds(seconds: Column) -> Column:
    return utc_literal(_EPOCH) + seconds * F.expr("INTERVAL '1' SECOND")


def to_instant(time: Column) -> Column:
    """Convert a naive UTC timestamp to ``TIMESTAMP_LTZ``, which watermarks require."""
    return F.timestamp_seconds(seconds_between(utc_literal(_EPOCH), time))


def from_instant(instant: Column) -> Column:
    return utc_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def month_label(time: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.date_format(time.cast("date"), "yyyy-MM")


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 string into a UTC timestamp, or null if invalid. Strings without an offset are read as UTC."""
    zoned_text = F.regexp_replace(
        F.regexp_extract(text, _ISO_TIME, 0), _ISO_TIME_WITHOUT_ZONE, "$0Z"
    )
    return from_instant(zoned_text.try_cast("timestamp_ltz"))


def format_iso(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffffZ``. ``date_format`` would apply the session time zone."""
    text = time.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.lit("."),
        fraction,
        F.lit("Z"),
    )
