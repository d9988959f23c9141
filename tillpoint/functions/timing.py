"""Time buckets computed from epoch microseconds, so days, hours and
windows are UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.text import col_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to(ts, seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since 1970-01-01 UTC."""
    micros = F.unix_micros(col_of(ts))
    width = F.lit(int(seconds) * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def window_start(ts, seconds: int = 10) -> Column:
    return floor_to(ts, seconds)


def hour_start(ts) -> Column:
    return floor_to(ts, 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY)
                                 .cast("int"))


def day_end_plus(day, seconds: float) -> Column:
    """The midnight (UTC) ending ``day``, plus ``seconds``."""
    start = F.unix_date(col_of(day)).cast("bigint") * MICROS_PER_DAY
    return F.timestamp_micros(start + F.lit(MICROS_PER_DAY + int(seconds * MICROS_PER_SECOND)))
