"""Days, hours and written times in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _start(ts, micros: int) -> Column:
    at = F.unix_micros(ts)
    return at - F.pmod(at, F.lit(micros))


def utc_day(ts) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date((_start(ts, DAY_MICROS) / DAY_MICROS).cast("int"))


def utc_hour(ts) -> Column:
    """The start of a timestamp's UTC hour."""
    return F.timestamp_micros(_start(ts, HOUR_MICROS))


def utc_time(text, time_format: str) -> Column:
    """The timestamp that ``text`` writes in UTC, or null if it does not follow ``time_format``."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{time_format} XX"))
