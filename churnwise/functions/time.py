"""Calendar helpers in UTC, whatever the session's time zone is."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_HOUR = 3_600_000_000  # in microseconds
_DAY = 24 * _HOUR


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY).cast("int"))


def midnight(day: _dt.date) -> Column:
    """The instant at which ``day`` begins."""
    return F.timestamp_micros(F.lit((day - _dt.date(1970, 1, 1)).days * _DAY))


def day_start(ts: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(_DAY)))


def week_start(ts: Column) -> Column:
    """Monday of the UTC week holding ``ts``."""
    return F.trunc(utc_date(ts), "week")


def month_start(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(_HOUR)))
