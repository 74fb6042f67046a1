"""Table-wide cleaning of text-encoded flags, percentages and money."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ..functions.text import parse_money, parse_percentage, text_flag


def clean_text_columns(df: DataFrame, flags: Iterable[str] = (), percentages: Iterable[str] = (),
                       money: Iterable[str] = (), true_text: str = "t") -> DataFrame:
    """Replace the named text columns in place, keeping column order.

    ``flags`` become booleans (true exactly for ``true_text``),
    ``percentages`` become fractions ('12%' -> 0.12) and ``money`` becomes a
    double ('$1,200' -> 1200.0).  Unparseable text becomes null.  One
    projection, so the work stays in generated code.
    """
    changes = {}
    for c in flags:
        changes[c] = text_flag(df[c], true_text)
    for c in percentages:
        changes[c] = parse_percentage(df[c])
    for c in money:
        changes[c] = parse_money(df[c])
    unknown = set(changes) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    return df.withColumns(changes)
