"""Days and hours in UTC, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / (24 * HOUR_MICROS)).cast("int"))


def utc_hour(time: str) -> Column:
    """The start of the UTC hour of a timestamp column."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
