"""Time helpers for ``timestamp_ntz`` columns.

Stored times are wall-clock values without a zone.  Literals are built from
text so that the Python process's zone never leaks into them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal (NULL for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds for two wall-clock times, whatever the session zone."""
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("bigint")


def start_of(interval: str, time: Column) -> Column:
    """Wall-clock time cut to its 'hour' or 'day', whatever the session zone."""
    day = time.cast("date").cast("timestamp_ntz")
    return day if interval == "day" else day + F.make_dt_interval(hours=F.hour(time))


def as_utc_wall_clock(instant: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``,
    whatever the session zone."""
    seconds = (F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return ntz(EPOCH) + F.make_dt_interval(secs=seconds)


def as_utc_instant(wall_clock: Column) -> Column:
    """A wall-clock time as the instant at which clocks in UTC show it,
    whatever the session zone."""
    return F.timestamp_micros(micros_between(ntz(EPOCH), wall_clock))
