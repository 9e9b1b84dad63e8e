"""Calendar periods and lookback windows. All expressions are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_sub,
    datediff,
    hour,
    inline,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    trunc,
    year,
)

DAYS_PER_YEAR = 365

# Maps each bar interval to its calendar unit.
INTERVAL_UNITS = {
    "1d": "day",
    "1wk": "week",
    "1mo": "month",
    "3mo": "quarter",
    "1y": "year",
}


def period_start(day: Column, interval: str) -> Column:
    """Return the first day of the period containing ``day``. Weeks start on Monday."""
    if interval not in INTERVAL_UNITS:
        raise ValueError(
            f"unknown interval {interval!r}; choose from {', '.join(INTERVAL_UNITS)}"
        )
    return day if interval == "1d" else trunc(day, INTERVAL_UNITS[interval])


def explode_periods(day: Column, intervals: Sequence[str]) -> Column:
    """Explode ``day`` into one row per distinct interval, with ``bar_interval`` and ``period_start`` columns."""
    if not intervals:
        raise ValueError("name at least one interval")
    periods = [
        struct(
            lit(interval).alias("bar_interval"),
            period_start(day, interval).alias("period_start"),
        )
        for interval in dict.fromkeys(intervals)
    ]
    return inline(array(*periods))


def hour_start(moment: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return make_timestamp_ntz(
        year(moment), month(moment), F.day(moment), hour(moment), lit(0), lit(0)
    )


def in_lookback_window(
    day: Column, as_of: Column | date, years: Column | int
) -> Column:
    """Check whether ``day`` is within ``years`` 365-day years before ``as_of``, both bounds inclusive."""
    return datediff(lit(as_of), day).between(0, lit(years).cast("long") * DAYS_PER_YEAR)


def trailing_period_bounds(as_of: date, period: str) -> tuple[Column | None, Column]:
    """Return the start and end dates of a period ending on ``as_of``, such as ``5d``, ``6mo``, ``2y`` or ``ytd``.

    The start is ``None`` for the period ``max``.
    """
    end = lit(as_of)
    if period == "max":
        return None, end
    if period == "ytd":
        return trunc(end, "year"), end
    match = re.fullmatch("([0-9]+)(d|wk|mo|y)", period)
    if not match:
        raise ValueError(
            f"unknown period {period!r}; use a count of d, wk, mo or y, or ytd or max"
        )
    count = int(match[1])
    start_by_unit = {
        "d": date_sub(end, count),
        "wk": date_sub(end, 7 * count),
        "mo": add_months(end, -count),
        "y": add_months(end, -12 * count),
    }
    return start_by_unit[match[2]], end


def in_range(value: Column, start: Column | None, end: Column | None) -> Column:
    """Check whether ``value`` is within an inclusive range. A bound of ``None`` leaves that side unbounded."""
    return (lit(True) if start is None else value >= start) & (
        lit(True) if end is None else value <= end
    )
