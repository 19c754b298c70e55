"""A small builder for field validation rules.

A rule set is a list of ``(field path, failing condition)`` pairs evaluated together into one
``array<string>`` of failing paths, in rule order. A NULL condition counts as passing, so
conditions are written to be explicit about NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcart.functions.text import col_, is_blank, js_trim, utf16_len


def failing_paths(checks: Iterable[tuple[str, Column]]) -> Column:
    """Array of the paths whose condition is true, in order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(path)) for path, cond in checks]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def concat_errors(*arrays: Column) -> Column:
    """Concatenate error arrays and keep the first occurrence of each path."""
    return F.array_distinct(F.concat(*arrays))


def required_text(c, lo: int, hi: int) -> Column:
    """Fails when missing, or when the trimmed length is outside ``lo..hi`` UTF-16 units."""
    n = utf16_len(js_trim(c))
    return col_(c).isNull() | (n < lo) | (n > hi)


def optional_text(c, hi: int, trim: bool = True) -> Column:
    """NULL and blank pass; otherwise the (trimmed) length must be at most ``hi``."""
    v = js_trim(c) if trim else col_(c)
    return col_(c).isNotNull() & (utf16_len(v) > hi)


def matches_fully(c, pattern: str) -> Column:
    """Whole-string regex match (``\\z`` anchors past a final newline, unlike ``$``)."""
    return col_(c).rlike(rf"^(?:{pattern})\z")


def calendar_date(c) -> Column:
    """The date of YYYY-MM-DD text that exists in the calendar, else NULL."""
    t = js_trim(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def optional_date_fails(c) -> Column:
    """NULL and blank pass; anything else must be a real calendar date."""
    return ~is_blank(c) & calendar_date(c).isNull()


def text_flag(c, truthy: tuple[str, ...] = ("true", "on", "1")) -> Column:
    """Boolean from form text: true only for the listed spellings."""
    return js_trim(c).isin(*truthy)
