"""Text parsing: strict timestamps, flags, percentages and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, LF)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strict_timestamp_ntz(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (after trimming) into a zone-less
    timestamp; anything else - other layouts, impossible dates such as
    Feb 30, hour 24, second 60, empty text, null - gives null."""
    t = strip_blank(text)
    ok = t.rlike(_STRICT_TS)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    sec = part(18, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(ok & (sec < 60), ts)


def text_flag(c: Column, true_text: str = "t") -> Column:
    """True exactly when the text equals ``true_text``; null text is false."""
    return F.coalesce(c == F.lit(true_text), F.lit(False))


def parse_percentage(c: Column) -> Column:
    """'12%' -> 0.12; text that is not a number gives null."""
    return F.try_divide(F.regexp_replace(strip_blank(c), "%", "").try_cast("double"), F.lit(100.0))


def parse_money(c: Column) -> Column:
    """'$1,200' -> 1200.0; text that is not a number gives null."""
    return F.regexp_replace(strip_blank(c), r"[$,]", "").try_cast("double")
