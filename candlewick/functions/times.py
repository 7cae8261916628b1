"""Time arithmetic on `timestamp_ntz` values in UTC.

Nothing here converts to a timezone-aware timestamp, so results do not depend on the session time zone.
This rules out `date_trunc` and `timestamp_diff`, which are off by an hour around that zone's DST gaps.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.columns import ColumnOrName, column

MINUTES_PER_DAY = 1440
EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600}


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(' ')}'")


def from_epoch_ms(milliseconds: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_add("MILLISECOND", milliseconds, timestamp_literal(EPOCH))


def since_epoch(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the number of whole units ('SECOND', 'MINUTE' or 'HOUR') from the epoch to `timestamp`."""
    return F.floor(
        (column(timestamp) - timestamp_literal(EPOCH)).cast("bigint")
        / _UNIT_SECONDS[unit]
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from `start` to `end` as an exact decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    """Add `minutes`, which may be negative, to `timestamp`."""
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def floor_minutes(timestamp: ColumnOrName, width: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned bucket of `width` minutes."""
    return add_minutes(
        timestamp_literal(EPOCH),
        F.floor(since_epoch("MINUTE", timestamp) / width) * width,
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the date of `timestamp`. A day runs from midnight (inclusive) to the next midnight (exclusive)."""
    return column(timestamp).cast("date")


def start_of_day(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight at the start of `date`."""
    return column(date).cast("timestamp_ntz")


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def date_key(date: ColumnOrName) -> Column:
    """Return `date` as a YYYYMMDD integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
