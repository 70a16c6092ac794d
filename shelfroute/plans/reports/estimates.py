"""Approximate dashboard metrics that accept a small, known error to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_micros,
)

from shelfroute.functions.dates import MICROS_PER_SECOND, month_start
from shelfroute.functions.lending import is_loan, start_micros
from shelfroute.functions.sketches import distinct_sketch
from shelfroute.plans.catalog import count_loans_per_book
from shelfroute.sources.database import Database, DataDir

PERCENTILES = (50, 90, 99)
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_monthly_readers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct borrowers per province and month. A null month marks the province total."""
    return (
        Database(spark, data_dir)["loans"]
        .filter(is_loan())
        .groupBy("province", month_start("stopdate").alias("month_start"))
        .agg(count("*").alias("n_loans"), distinct_sketch("user_id").alias("readers"))
        .groupingSets(
            [["province", "month_start"], ["province"]], "province", "month_start"
        )
        .agg(
            F.sum("n_loans").alias("n_loans"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("approx_readers"),
        )
    )


def approx_loan_durations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the p50, p90 and p99 loan durations in seconds for each province."""
    quantiles = percentile_approx(
        expr(f"micros_out div {MICROS_PER_SECOND}"),
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        Database(spark, data_dir)["loans"]
        .withColumn("micros_out", unix_micros("returned_at") - start_micros())
        .filter(is_loan() & (col("micros_out") > 0))
        .groupBy("province")
        .agg(count("*").alias("n_loans"), quantiles.alias("quantiles"))
        .select(
            "province",
            "n_loans",
            *[
                col("quantiles")[i].alias(f"p{p}_seconds")
                for i, p in enumerate(PERCENTILES)
            ],
        )
    )


def approx_popular_authors(
    spark: SparkSession, data_dir: DataDir, *, one_in: int = 1000
) -> DataFrame:
    """Find the authors who account for at least ``1 / one_in`` of all loans.

    Resolving the author already aggregates the loans to one count per book. A sketch would save
    nothing after that, so the counts are exact.
    """
    db = Database(spark, data_dir)
    loans_per_author = (
        count_loans_per_book(
            db["editions"], db["copies"], db["loans"].filter(is_loan())
        )
        .groupBy("author")
        .agg(F.sum("n_loans").alias("approx_loans"))
    )
    total_loans = loans_per_author.agg(F.sum("approx_loans")).scalar()
    return loans_per_author.withColumn("total_loans", total_loans).filter(
        col("approx_loans") * one_in >= col("total_loans")
    )
