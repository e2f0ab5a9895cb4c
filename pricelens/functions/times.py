"""Calendar days and weeks in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time) if isinstance(time, str) else time) / DAY_SECONDS).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday (UTC) on or before a timestamp."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))
