"""Date and duration expressions for timestamps, always evaluated in UTC."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def date_key(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_key(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(date_key(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def days_between(
    start: Column | str,
    end: Column | str,
    mode: Literal["elapsed", "calendar"] = "elapsed",
) -> Column:
    """Return the number of days from `start` to `end`, negative if the order is reversed.

    Elapsed mode counts full 24-hour periods, truncated toward zero. Calendar mode subtracts the UTC dates.
    """
    if mode == "elapsed":
        return call_function(
            "div", micros_between(start, end), lit(24 * MICROS_PER_HOUR)
        )
    if mode == "calendar":
        return datediff(date_key(end), date_key(start)).cast("long")
    raise ValueError(f"mode must be 'elapsed' or 'calendar', not {mode!r}")


def late_flag(actual: Column, due: Column) -> Column:
    """Return 1 if `actual` is strictly after `due`, otherwise 0 (including when either is null)."""
    return when(actual > due, 1).otherwise(0).cast("long")
