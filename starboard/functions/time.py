"""Calendar parts of epoch seconds, computed in UTC whatever the session zone.

Dates come from whole days since the epoch and hours from the remainder, so
the results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch in seconds."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(epoch_seconds: Column | str) -> Column:
    return F.floor(F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_timestamp(epoch_seconds: Column | str) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_col(epoch_seconds))


def timestamp_utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP (an instant), independent of the session zone."""
    seconds = F.unix_micros(_col(ts)) / 1_000_000
    return utc_date(F.floor(seconds))


def time_parts(epoch_seconds: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and hour (0-23) of the UTC time of an epoch."""
    date = utc_date(epoch_seconds)
    return {
        "rating_year": F.year(date).cast("int"),
        "rating_month": F.month(date).cast("int"),
        "rating_hour": utc_hour(epoch_seconds),
    }
