"""Helpers for timezone-naive UTC timestamps and epoch microseconds, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds."""
    return F.expr(f"bigint(CAST({column} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000)")


def from_micros(column: str) -> Column:
    """Convert a column of epoch microseconds to ``timestamp_ntz``."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {column}")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")
