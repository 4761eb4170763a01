"""Time rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Pure arithmetic on epoch microseconds, so neither the session zone nor
    daylight-saving transitions change it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), epoch)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def google_time(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss+00:00' in UTC, fractions of a second dropped."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(_c(ts))
