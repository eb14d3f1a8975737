"""Calendar and time-of-day expressions over wall-clock timestamps.

Trip times are ``timestamp_ntz`` and are never shifted between zones, so
``hour``/``dayofweek`` read the wall clock as exported.  All helpers are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bands as inclusive (first second, last second) of the day.
MORNING = (5 * 3600, 12 * 3600 - 1)             # 05:00:00-11:59:59
AFTERNOON = (12 * 3600, 18 * 3600 - 1)          # 12:00:00-17:59:59
COMMUTE_BANDS = ((6 * 3600, 11 * 3600 - 1),     # 06:00:00-10:59:59
                 (16 * 3600, 20 * 3600 - 1))    # 16:00:00-19:59:59
COMMUTE_MIN_SEC = 120
COMMUTE_MAX_SEC = 50400

WEEKDAYS = (2, 3, 4, 5, 6)      # Monday..Friday with Sunday = 1
WEEKEND = (1, 7)                # Sunday, Saturday


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight; fractions of a second are truncated."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def day_number(ts: Column | str) -> Column:
    """Day of week, Sunday 1 through Saturday 7."""
    return F.dayofweek(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the wall-clock time, 0 to 23."""
    return F.hour(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The full hour of a wall-clock time, which never passes through a time zone."""
    return _col(ts).cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(ts)))


def day_name(ts: Column | str) -> Column:
    """Full English weekday name derived from the date itself."""
    return F.date_format(_col(ts), "EEEE")


def in_time_bands(ts: Column | str, bands: Iterable[tuple[int, int]]) -> Column:
    """True when the time of day lies in any inclusive (first, last) second band."""
    sod = second_of_day(ts)
    cond = None
    for lo, hi in bands:
        part = sod.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def is_weekday(ts: Column | str) -> Column:
    """Monday to Friday."""
    return day_number(ts).isin(*WEEKDAYS)


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday."""
    return day_number(ts).isin(*WEEKEND)


def is_commute(ts: Column | str, duration: Column | str,
               bands: Iterable[tuple[int, int]] = COMMUTE_BANDS,
               min_sec: int = COMMUTE_MIN_SEC, max_sec: int = COMMUTE_MAX_SEC) -> Column:
    """A weekday start inside a commute band with a duration in range.

    The duration test is on the bare column so it reaches the Parquet scan.
    """
    return (_col(duration).between(min_sec, max_sec)
            & is_weekday(ts) & in_time_bands(ts, bands))
