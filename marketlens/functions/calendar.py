"""Calendar columns of a zone-less purchase timestamp.

All expressions work on ``TIMESTAMP_NTZ`` without consulting the session
time zone: the weekday comes from the date part, not from a formatted
string, so no daylight-saving gap can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts: Column | str) -> Column:
    """Full, capitalised English weekday name ('Monday' ... 'Sunday')."""
    dow = F.dayofweek(F.to_date(_col(ts)))
    expr = F.when(dow.isNull(), F.lit(None).cast("string"))
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = expr.when(dow == number, F.lit(name))
    return expr


def part_of_day(hour: Column | str) -> Column:
    """Hours 5-11 Morning, 12-16 Afternoon, 17-20 Evening, anything else
    (a null hour included) Night."""
    h = _col(hour)
    return (F.when((h >= 5) & (h <= 11), "Morning")
            .when((h >= 12) & (h <= 16), "Afternoon")
            .when((h >= 17) & (h <= 20), "Evening")
            .otherwise("Night"))


def season(month: Column | str) -> Column:
    """Southern-hemisphere season: 12-2 Summer, 3-5 Autumn, 6-8 Winter,
    anything else Spring."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Summer")
            .when(m.isin(3, 4, 5), "Autumn")
            .when(m.isin(6, 7, 8), "Winter")
            .otherwise("Spring"))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """year, month, weekday and hour of a purchase timestamp."""
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "weekday": weekday_name(t),
        "hour": F.hour(t).cast("int"),
    }


MICROS_PER_DAY = 86_400_000_000


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down.

    1 day 23 hours gives 1 and 2 hours before the start gives -1; midnights
    crossed do not matter.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def months_between_30d(anchor: Column, ts: Column | str) -> Column:
    """(anchor - ts) in 30-day months, exact elapsed time, rounded half to even."""
    micros = F.timestamp_diff("MICROSECOND", _col(ts), anchor)
    return F.bround(micros / F.lit(30 * MICROS_PER_DAY), 0).cast("bigint")
