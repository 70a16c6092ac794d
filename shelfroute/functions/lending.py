"""Lending business rules as column expressions over ``loans``, ``copies`` and ``users``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit, unix_micros

from shelfroute.functions.dates import MICROS_PER_MINUTE, day_start
from shelfroute.policy import DETERIORATED, LOAN, RESERVATION, LoanTerms


def is_loan() -> Column:
    return col("loan_type") == LOAN


def is_reservation() -> Column:
    return col("loan_type") == RESERVATION


def is_open() -> Column:
    return col("returned_at").isNull()


def counts_toward_quota() -> Column:
    """Check whether the row is an open loan or reservation, regardless of its date."""
    return is_open() & col("loan_type").isin(LOAN, RESERVATION)


def due_date(terms: LoanTerms) -> Column:
    return date_add("stopdate", terms.loan_days)


def is_overdue(today: date, terms: LoanTerms) -> Column:
    return (
        is_loan()
        & is_open()
        & (col("stopdate") < date_sub(lit(today), terms.loan_days))
    )


def start_micros() -> Column:
    """Return the loan start time in microseconds since the epoch."""
    minutes = col("loan_minute").cast("long")
    return unix_micros(day_start("stopdate")) + minutes * MICROS_PER_MINUTE


def is_in_service() -> Column:
    """Check that the copy has not been deregistered, regardless of its condition."""
    return col("deregistered").isNull()


def is_newly_deteriorated(previous_condition_col: str) -> Column:
    """Check whether ``copy_condition`` changed to deteriorated from another condition."""
    return (col("copy_condition") == DETERIORATED) & (
        col(previous_condition_col) != DETERIORATED
    )


def is_banned(as_of_date: Column | date) -> Column:
    """Check whether the user is banned on a date. The end date is inclusive. Never returns null."""
    return coalesce(col("ban_up2") >= as_of_date, lit(False))
