"""Date and timestamp conversions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    upper,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return timestamp_micros(unix_date(date_col).cast("long") * MICROS_PER_DAY)


def to_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(
        unix_seconds(timestamp_col) / (MICROS_PER_DAY // MICROS_PER_SECOND)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def hour_start(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, 60 * MICROS_PER_MINUTE))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def format_receipt_date(date_col: Column | str) -> Column:
    """Format a date as printed on receipts, such as ``07-APR-2025``."""
    return upper(date_format(date_col, "dd-MMM-yyyy"))
