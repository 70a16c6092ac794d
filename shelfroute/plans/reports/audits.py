"""Audit reports on overlapping, over-quota and overdue loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from shelfroute.functions.lending import due_date, is_loan, is_overdue, start_micros
from shelfroute.model import LOANS
from shelfroute.operators.intervals import with_overlapping_intervals
from shelfroute.policy import EXPORT_DAY, STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize


def overlapping_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find loans that started while an earlier loan of the same copy was still open."""
    intervals = _get_loan_intervals(Database(spark, data_dir)["loans"], *LOANS.key)
    return (
        with_overlapping_intervals(intervals, "signature")
        .filter(col("n_ongoing") > 0)
        .select(
            *LOANS.key,
            col("n_ongoing").alias("n_still_out"),
            timestamp_micros("ongoing_since").alias("out_since"),
        )
    )


def quota_breaches(
    spark: SparkSession, data_dir: DataDir, *, terms: LoanTerms = STANDARD_TERMS
) -> DataFrame:
    """Find users who have borrowed a copy while already at or over their loan quota."""
    intervals = _get_loan_intervals(
        Database(spark, data_dir)["loans"], "user_id", "stopdate"
    )
    is_breach = col("n_ongoing") >= terms.quota
    return (
        with_overlapping_intervals(intervals, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_loans"),
            count_if(is_breach).alias("n_breaches"),
            F.max("n_ongoing").alias("most_held"),
            F.min(when(is_breach, col("stopdate"))).alias("first_breach"),
        )
        .filter(col("n_breaches") > 0)
    )


def oldest_overdue_loans(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    n: int = 100,
    today: date = EXPORT_DAY,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """List the longest-overdue loans with the title and the borrower's email, if known."""
    db = Database(spark, data_dir)
    sort_columns = ["stopdate", "signature", "user_id"]
    overdue = db["loans"].filter(is_overdue(today, terms)).select(*sort_columns)
    rank = row_number().over(Window.orderBy(*sort_columns))
    oldest = materialize(
        overdue.orderBy(*sort_columns).limit(n).withColumn("place", rank)
    )

    # Every broadcast below has at most n rows, since each table is semi-joined on its primary key.
    def filter_by_keys(
        table: str, key: str, column: str, keys_df: DataFrame
    ) -> DataFrame:
        return (
            db[table]
            .join(broadcast(keys_df.select(key)), key, "left_semi")
            .select(key, column)
        )

    copies = filter_by_keys("copies", "signature", "isbn", oldest)
    return (
        oldest.join(broadcast(copies), "signature", "left")
        .join(
            broadcast(filter_by_keys("editions", "isbn", "title", copies)),
            "isbn",
            "left",
        )
        .join(
            broadcast(filter_by_keys("users", "user_id", "email", oldest)),
            "user_id",
            "left",
        )
        .select(
            "place",
            *LOANS.key,
            datediff(lit(today), due_date(terms)).alias("days_overdue"),
            "title",
            "email",
        )
    )


def _get_loan_intervals(loans: DataFrame, *columns: str) -> DataFrame:
    return loans.filter(is_loan()).select(
        *columns, start_micros().alias("start"), unix_micros("returned_at").alias("end")
    )
