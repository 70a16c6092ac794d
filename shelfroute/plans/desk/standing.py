"""Read-only desk eligibility checks, evaluated against the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    exists,
    lit,
)

from shelfroute.functions.choices import first_matching_label
from shelfroute.functions.dates import to_day
from shelfroute.functions.lending import (
    is_in_service,
    is_banned,
    counts_toward_quota,
    is_loan,
    is_open,
    is_reservation,
)
from shelfroute.operators.joins import flag_matches, lookup
from shelfroute.plans.desk.outcomes import CHECKOUT_GUARDS, error_code
from shelfroute.plans.desk.requests import CHECKOUT, get_requests_by_kind, with_user
from shelfroute.policy import EXPORT_DAY, STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir


def request_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up each desk request's user: whether they exist, their location and their ban status."""
    db = Database(spark, data_dir)
    day = to_day("requested_at").alias("day")
    requests = db["desk_requests"].select("request_id", "user_id", day).distinct()
    return with_user(requests, db["users"]).select(
        "request_id", "user_id", "user_known", "town", "province", "banned"
    )


def checkout_precheck(
    spark: SparkSession, data_dir: DataDir, *, terms: LoanTerms = STANDARD_TERMS
) -> DataFrame:
    """Validate each checkout request independently, returning its check results and error code."""
    db = Database(spark, data_dir)
    open_rows = db["loans"].filter(is_open())
    reservations = open_rows.filter(is_reservation()).select(
        "signature", "user_id", col("stopdate").alias("day")
    )
    open_loan_dates = (
        open_rows.filter(is_loan())
        .groupBy("signature")
        .agg(collect_set("stopdate").alias("lent"))
    )
    users_at_quota = (
        _count_open_loans_and_reservations(db["loans"])
        .filter(_is_at_quota(terms))
        .select("user_id")
    )
    is_blocked = exists(
        "lent", lambda stopdate: _blocks_checkout(stopdate, col("day"), terms)
    )
    checkout_outcome = first_matching_label(
        {
            "unknown_user": ~col("user_known"),
            "converted": col("has_reservation"),
            **{
                outcome: F.expr(condition)
                for outcome, condition in CHECKOUT_GUARDS.items()
            },
        },
        otherwise="loaned",
    )
    return (
        with_user(get_requests_by_kind(db["desk_requests"], CHECKOUT), db["users"])
        .transform(flag_matches, users_at_quota, "at_quota")
        .transform(flag_matches, reservations, "has_reservation")
        .transform(
            flag_matches,
            db["copies"].filter(is_in_service()).select("signature"),
            "in_service",
        )
        .transform(lookup, open_loan_dates, "signature")
        .withColumn("copy_blocked", coalesce(is_blocked, lit(False)))
        .select(
            "request_id",
            "user_known",
            "has_reservation",
            "copy_blocked",
            "at_quota",
            "banned",
            "in_service",
            error_code(checkout_outcome).alias("error_code"),
        )
    )


def user_standing(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Count each user's open loans and reservations, and check their quota and ban as of today."""
    db = Database(spark, data_dir)
    count_columns = ["n_open_loans", "n_open_reservations"]
    return (
        db["users"]
        .join(_count_open_loans_and_reservations(db["loans"]), "user_id", "left")
        .fillna(0, count_columns)
        .withColumns({"at_quota": _is_at_quota(terms), "banned": is_banned(today)})
        .select("user_id", *count_columns, "at_quota", "banned")
        .withColumn("may_borrow", ~col("at_quota") & ~col("banned"))
    )


def copy_shelf_status(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Flag whether each copy is in service, blocked by an open loan, and lendable today."""
    db = Database(spark, data_dir)
    is_blocking = (
        is_loan() & is_open() & _blocks_checkout(col("stopdate"), lit(today), terms)
    )
    return (
        db["copies"]
        .join(
            db["loans"].filter(is_blocking).groupBy("signature").count(),
            "signature",
            "left",
        )
        .select(
            "signature",
            "isbn",
            is_in_service().alias("in_service"),
            col("count").isNotNull().alias("blocked"),
        )
        .withColumn("lendable", col("in_service") & ~col("blocked"))
    )


def edition_shelf_status(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Count, per edition, the copies that are in service, blocked by a loan, or lendable today."""
    aggregations = {
        "n_copies": count("*"),
        "n_in_service": count_if("in_service"),
        "n_blocked": count_if(col("in_service") & col("blocked")),
        "n_lendable": count_if("lendable"),
    }
    copy_counts = (
        copy_shelf_status(spark, data_dir, today=today, terms=terms)
        .groupBy("isbn")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    editions = Database(spark, data_dir)["editions"].select("isbn")
    return editions.join(copy_counts, "isbn", "left").fillna(0, list(aggregations))


def _count_open_loans_and_reservations(loans: DataFrame) -> DataFrame:
    return (
        loans.filter(counts_toward_quota())
        .groupBy("user_id")
        .agg(
            count_if(is_loan()).alias("n_open_loans"),
            count_if(is_reservation()).alias("n_open_reservations"),
        )
    )


def _is_at_quota(terms: LoanTerms) -> Column:
    return col("n_open_loans") + col("n_open_reservations") >= terms.quota


def _blocks_checkout(stopdate: Column, day: Column, terms: LoanTerms) -> Column:
    """Check if a loan is dated within one loan period from ``day``. Overdue loans do not block."""
    return stopdate.between(day, date_add(day, terms.loan_days))
