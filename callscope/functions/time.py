"""Time-zone independent date and period arithmetic on UTC instants.

Spark renders timestamps in the session time zone; these helpers work on the
microsecond count instead, so results never depend on that setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
GRAINS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_utc(ts: Column, grain: str) -> Column:
    """Start of the UTC hour or day holding ``ts``."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    step = F.lit(GRAINS[grain])
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision; negative when end is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_today() -> Column:
    """Today's date in UTC."""
    return utc_date(F.current_timestamp())
