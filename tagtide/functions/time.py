"""Dates and times.  Results never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / SECONDS_PER_DAY).cast("int"))


def epoch_to_timestamp(seconds) -> Column:
    """Unix epoch seconds to a timestamp (an instant; shown in the session zone)."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(col)
