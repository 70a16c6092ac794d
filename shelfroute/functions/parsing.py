"""Parsers for raw string fields in feeds.

Each trims surrounding spaces and returns null for blank or malformed input, so a bad value cannot
fail a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    regexp_replace,
    substring,
    trim,
    when,
)

_TIME_OF_DAY_PATTERN = "((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"


def text(value: Column) -> Column:
    """Trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    trimmed = trim(value)
    return when(trimmed != "", trimmed)


def number(value: Column) -> Column:
    """Parse an integer of up to nine ASCII digits with an optional minus sign."""
    trimmed = trim(value)
    return when(_is_full_match(trimmed, "-?[0-9]{1,9}"), trimmed.try_cast("int"))


def date(value: Column, separator: str) -> Column:
    """Parse a valid calendar date written as day, month and four-digit year."""
    return _rewrite_and_cast(
        value, _day_month_year_pattern(separator), "$3-$2-$1", "date"
    )


def timestamp(value: Column, separator: str, gap: str = " ") -> Column:
    """Parse a date, ``gap`` and ``hh:mm:ss`` as UTC. A space in ``gap`` matches one or more spaces."""
    gap_pattern = " +".join(re.escape(part) for part in gap.split(" "))
    pattern = _day_month_year_pattern(separator) + gap_pattern + _TIME_OF_DAY_PATTERN
    return _rewrite_and_cast(value, pattern, "$3-$2-$1 $4Z", "timestamp")


def minute_of_day(value: Column, hour_at: int, minute_at: int) -> Column:
    """Parse minutes since midnight from two-digit hour and minute fields at 1-based positions."""
    trimmed = trim(value)
    hours = substring(trimmed, hour_at, 2)
    minutes = substring(trimmed, minute_at, 2)
    return when(
        _is_full_match(concat(hours, minutes), "[0-9]{4}"),
        hours.try_cast("int") * 60 + minutes.try_cast("int"),
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a ``select`` so that it is evaluated only once per row.

    Predicate pushdown inlines an expression into every filter on it, including filters inferred
    from joins, but Spark does not push those filters through a generator.
    """
    return explode(array(value))


def _day_month_year_pattern(separator: str) -> str:
    return re.escape(separator).join(
        ["([0-9]{1,2})", "([0-9]{1,2})", "(?!0000)([0-9]{4})"]
    )


def _is_full_match(value: Column, pattern: str) -> Column:
    # Unlike "$", "\z" does not match before a trailing newline.
    return value.rlike(rf"\A{pattern}\z")


def _rewrite_and_cast(
    value: Column, pattern: str, iso_template: str, data_type: str
) -> Column:
    # Casting an ISO string is faster than parsing with a format and ignores timeParserPolicy.
    trimmed = trim(value)
    iso_string = regexp_replace(trimmed, pattern, iso_template)
    return when(_is_full_match(trimmed, pattern), iso_string.try_cast(data_type))
