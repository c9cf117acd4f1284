"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
FIRST_SUNDAY_EPOCH_SECONDS = 3 * SECONDS_PER_DAY
TIME_UNITS = ("day", "week", "month")


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: Column) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(utc_date(seconds))


def floor_to(seconds: Column, step: int, origin: int = 0) -> Column:
    """Round `seconds` down to a multiple of `step`, measured from `origin`."""
    return seconds - F.pmod(seconds - origin, F.lit(step))


def round_time(seconds: Column, unit: str) -> Column:
    """Round epoch seconds to the nearest start of a day, week (Sunday) or month. Ties round up."""
    if unit == "day":
        return floor_to(seconds + SECONDS_PER_DAY // 2, SECONDS_PER_DAY)
    if unit == "week":
        return floor_to(
            seconds + SECONDS_PER_WEEK // 2,
            SECONDS_PER_WEEK,
            FIRST_SUNDAY_EPOCH_SECONDS,
        )
    if unit == "month":
        first_day = F.trunc(utc_date(seconds), "month")
        start = _date_to_epoch_seconds(first_day)
        end = _date_to_epoch_seconds(F.add_months(first_day, 1))
        return F.when(seconds * 2 >= start + end, end).otherwise(start)
    raise ValueError(f"unit must be one of {TIME_UNITS}, not {unit!r}")


def _date_to_epoch_seconds(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
