"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# The default evaluation instant of every "as of" job.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(value: datetime) -> datetime:
    """Treat naive datetimes as UTC."""
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def micros(value: datetime) -> int:
    """Microseconds since the epoch of a datetime (naive means UTC)."""
    delta = to_utc(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: datetime) -> Column:
    """An exact timestamp literal, independent of the session time zone."""
    return F.timestamp_micros(F.lit(micros(value)))


def shifted(value: datetime, **delta: float) -> Column:
    """Literal for ``value + timedelta(**delta)``, folded on the driver."""
    return ts_lit(to_utc(value) + timedelta(**delta))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a per-row number of seconds (may be fractional)."""
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * F.lit(1_000_000)).cast("long"))


def iso_timestamp(text: Column) -> Column:
    """The instant of an ISO-8601 date or date and time, NULL for any other text.

    Text without a zone is UTC, whatever the session's zone.
    """
    date, time, zone = r"\d{4}-\d{2}-\d{2}", r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?", r"(Z|[+-]\d{2}(:?\d{2})?)"
    whole = (F.when(text.rlike(f"^{date}[T ]{time}{zone}$"), text)
             .when(text.rlike(f"^{date}[T ]{time}$"), F.concat(text, F.lit("Z")))
             .when(text.rlike(f"^{date}$"), F.concat(text, F.lit("T00:00:00Z"))))
    return whole.try_cast("timestamp")
