"""Circulation reports: loan activity by location, period and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfroute.functions.dates import to_day, month_start
from shelfroute.functions.lending import is_loan, is_open, is_reservation
from shelfroute.model import POSTS
from shelfroute.operators.joins import lookup, union_all
from shelfroute.operators.ranking import top_n_per_key
from shelfroute.plans.catalog import BOOK_KEY, assign_book_ids, with_book, with_book_id
from shelfroute.sources.database import Database, DataDir

# Ordered from finest to coarsest grain.
GRAINS = {
    "month": ["province", "town", "month_start"],
    "town": ["province", "town"],
    "province": ["province"],
    "total": [],
}


def circulation_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loans, reservations and users by town and month, by town, by province and overall."""
    flags = {
        "n_loans": is_loan(),
        "n_reservations": is_reservation(),
        "n_open": is_open(),
    }
    sums = [
        coalesce(F.sum(col(name).cast("long")), lit(0)).alias(name) for name in flags
    ]
    per_user = Database(spark, data_dir)["loans"].withColumns(
        {"month_start": month_start("stopdate"), **flags}
    )
    # Aggregate each grain from the previous one. A rollup would shuffle every loan once per grain.
    totals = []
    for grain, key in GRAINS.items():
        per_user = per_user.groupBy(*key, "user_id").agg(*sums)
        grain_totals = per_user.groupBy(*key).agg(
            *sums, count("user_id").alias("n_users")
        )
        totals.append(grain_totals.select(lit(grain).alias("grain"), "*"))
    return union_all(totals)


def daily_open_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count copies lent, returned and still on loan per province and day, filling date gaps."""
    loans = (
        Database(spark, data_dir)["loans"]
        .withColumn("return_day", to_day("returned_at"))
        .filter(is_loan() & (is_open() | (col("return_day") >= col("stopdate"))))
    )
    daily_counts = (
        loans.unpivot("province", ["stopdate", "return_day"], "event", "day")
        .dropna(subset="day")
        .groupBy("province", "day")
        .agg(
            count_if(col("event") == "stopdate").alias("n_lent"),
            count_if(col("event") == "return_day").alias("n_returned"),
        )
    )
    # Each window partition has at most one row per day, regardless of the province's loan volume.
    province_window = Window.partitionBy("province").orderBy("day")
    gap_end = coalesce(date_sub(lead("day").over(province_window), 1), "day")
    has_events = col("calendar_day") == col("day")
    return (
        daily_counts.withColumns(
            {
                "n_out": F.sum(col("n_lent") - col("n_returned")).over(province_window),
                "quiet_until": gap_end,
            }
        )
        .withColumn("calendar_day", explode(sequence("day", "quiet_until")))
        .select(
            "province",
            "calendar_day",
            when(has_events, col("n_lent")).otherwise(0).alias("n_lent"),
            when(has_events, col("n_returned")).otherwise(0).alias("n_returned"),
            "n_out",
        )
    )


def top_books_by_province(
    spark: SparkSession, data_dir: DataDir, *, n: int = 10
) -> DataFrame:
    """Rank the most borrowed books in each province."""
    db = Database(spark, data_dir)
    books = assign_book_ids(db["editions"])
    loan_counts = (
        with_book_id(db["loans"].filter(is_loan()), db, books)
        .groupBy("province", "book_id")
        .agg(count("*").alias("n_loans"), count_distinct("user_id").alias("n_readers"))
    )
    top_books = top_n_per_key(loan_counts, "province", [desc("n_loans"), "book_id"], n)
    return lookup(top_books, books, "book_id", "inner").select(
        "province", "place", *BOOK_KEY, "n_loans", "n_readers"
    )


def reader_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly borrower retention, with cohorts defined by the month of the first loan."""
    active_months = (
        Database(spark, data_dir)["loans"]
        .filter(is_loan())
        .groupBy("user_id")
        .agg(collect_set(month_start("stopdate")).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
    )
    months_later = months_between("month", "cohort").cast("int").alias("months_later")
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy("cohort", months_later)
        .agg(count("*").alias("n_active"))
        .select("cohort", "months_later", cohort_size.alias("cohort_size"), "n_active")
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def book_post_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate posts per book and select the most liked post, breaking ties by earliest date."""
    db = Database(spark, data_dir)
    sort_key = struct(-col("likes").cast("long"), "post_date", *POSTS.key)
    approval = try_divide("likes", col("likes") + col("dislikes")).alias("approval")
    return (
        with_book(db["posts"], db["copies"], db["editions"])
        .groupBy(*BOOK_KEY)
        .agg(
            count("*").alias("n_posts"),
            count_distinct("user_id").alias("n_reviewers"),
            F.sum("likes").alias("likes"),
            F.sum("dislikes").alias("dislikes"),
            min_by("post_text", sort_key).alias("top_post"),
        )
        .select(
            *BOOK_KEY,
            "n_posts",
            "n_reviewers",
            "likes",
            "dislikes",
            approval,
            "top_post",
        )
    )
