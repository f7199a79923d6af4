"""Date and timestamp arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: str | Column, length: timedelta) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    slot_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, slot_micros), slot_micros
    )


def to_utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def add_duration(timestamp: str | Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(to_utc_date(timestamp), "week")


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def parse_strict_date(col_name: str) -> Column:
    """Parse exactly ``YYYY-MM-DD``, returning null for partial, padded or invalid dates."""
    is_well_formed = F.col(col_name).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_well_formed, F.col(col_name).try_cast("date"))
