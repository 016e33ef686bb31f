"""Event time parsing and timestamp arithmetic.

All timestamps are UTC `timestamp_ntz` values, passed as column names or SQL expressions. `date_trunc` and
`unix_micros` would convert them using the session time zone, so the arithmetic here uses intervals only.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_TIMESTAMP_PATTERN = (
    r"\A(?:19|2\d)\d\d-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)

# Time buckets are indexed from this origin, so indices are never negative and integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Called once per run, so retried tasks write the same value."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> str:
    """Format `value` as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def micros_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in whole microseconds."""
    return F.expr(f"({end} - {start}) div {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / 1e6


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its clock-aligned bucket of width `seconds`."""
    interval = f"INTERVAL '{seconds}' SECOND"
    return F.expr(
        f"{_ORIGIN} + (({timestamp} - {_ORIGIN}) div {interval}) * {interval}"
    )


def to_zoned_timestamp(timestamp: str) -> Column:
    """Return the same instant as a timezone-aware `timestamp`, which watermarks require."""
    return F.timestamp_micros(micros_between(_EPOCH, timestamp))


def parse_event_time(text_col: str) -> Column:
    """Parse the log timestamp in `text_col` and convert it to UTC, returning null if it is invalid.

    The entire string must match `yyyy-MM-dd HH:mm:ss`, with a space or `T` separator and a year from 1900 to 2999.
    Fractional seconds (truncated to microseconds) and a `Z` or offset suffix are optional. The default zone is UTC.
    """
    parsed_offset = f"try_cast(substr({text_col}, -6) AS INTERVAL HOUR TO MINUTE)"
    utc_offset = f"if(substr({text_col}, -6, 1) IN ('+', '-'), {parsed_offset}, INTERVAL '0' MINUTE)"
    utc_timestamp = F.expr(f"try_cast({text_col} AS TIMESTAMP_NTZ) - {utc_offset}")
    return F.when(F.regexp_like(text_col, F.lit(_TIMESTAMP_PATTERN)), utc_timestamp)
