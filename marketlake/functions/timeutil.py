"""Time bucketing on epoch microseconds.

All helpers work on the instant (microseconds since the epoch), so results
are UTC whatever the session time zone is, and stay inside whole-stage
codegen (no Python, no string formatting).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Regular trading session in UTC: 14:30 to 21:00.
SESSION_OPEN_MICROS = 14 * MICROS_PER_HOUR + 30 * MICROS_PER_MINUTE
SESSION_CLOSE_MICROS = 21 * MICROS_PER_HOUR
SESSION_MINUTES = 390


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: Column | str) -> Column:
    return F.unix_micros(_c(c))


def floor_micros(c: Column | str, step: int, offset: int = 0) -> Column:
    """Epoch microseconds rounded down to a multiple of `step` (shifted by `offset`)."""
    m = epoch_micros(c) - F.lit(offset)
    return m - F.pmod(m, F.lit(step)) + F.lit(offset)


def floor_ts(c: Column | str, step: int, offset: int = 0) -> Column:
    """Timestamp rounded down to a multiple of `step` microseconds since the epoch."""
    return F.timestamp_micros(floor_micros(c, step, offset))


def unix_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of the instant, in UTC (INT)."""
    return (floor_micros(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_day(c))


def day_start_micros(c: Column | str) -> Column:
    return floor_micros(c, MICROS_PER_DAY)


def session_open_micros(c: Column | str) -> Column:
    """Epoch microseconds of 14:30 UTC on the timestamp's UTC date."""
    return day_start_micros(c) + F.lit(SESSION_OPEN_MICROS)


def session_close_ts(c: Column | str) -> Column:
    """21:00 UTC on the timestamp's UTC date."""
    return F.timestamp_micros(day_start_micros(c) + F.lit(SESSION_CLOSE_MICROS))


def minute_of_session(c: Column | str) -> Column:
    """Whole minutes from 14:30 UTC of the date to the timestamp (may be negative)."""
    delta = epoch_micros(c) - session_open_micros(c)
    return F.floor(delta / F.lit(MICROS_PER_MINUTE)).cast("int")


def session_bucket_ts(c: Column | str, minutes: int) -> Column:
    """Start of the `minutes`-long bucket aligned to 14:30 UTC of the date."""
    step = minutes * MICROS_PER_MINUTE
    start = session_open_micros(c)
    delta = epoch_micros(c) - start
    return F.timestamp_micros(start + delta - F.pmod(delta, F.lit(step)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from `earlier` to `later`."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
