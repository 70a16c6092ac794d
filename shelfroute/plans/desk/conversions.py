"""Conversion of reservations into loans when they are picked up on the reserved date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfroute.functions.choices import first_matching_label
from shelfroute.functions.dates import to_day
from shelfroute.functions.lending import due_date, is_reservation
from shelfroute.model import LOANS
from shelfroute.operators.joins import flag_matches, lookup
from shelfroute.plans.desk.requests import CHECKOUT
from shelfroute.plans.loading.normalise import visits
from shelfroute.plans.loan_changes import LoanChanges
from shelfroute.policy import LOAN, STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir


def convert_reservations(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Convert reservations into loans when their holders check them out on the reserved date.

    ``stopdate`` moves to the due date (two weeks later by default) and the location to the user's
    town. Each row is validated independently, against table constraints only: quota, bans and
    availability were checked at reservation time. Publishes ``loans`` and ``conversions``.
    """
    db = Database(spark, data_dir)
    loans, key = db.loans(), list(LOANS.key)
    pickups = (
        db["desk_requests"]
        .filter(col("kind") == CHECKOUT)
        .groupBy("signature", "user_id", to_day("requested_at").alias("stopdate"))
        .agg(F.min("request_id").alias("request_id"))
    )
    # Only rows dated after the earliest pickup can conflict, so most of the history is skipped.
    conflict_candidates = db.near(
        "loans", pickups.withColumn("stopdate", due_date(terms))
    )
    recent_loans = conflict_candidates.filter(
        col("stopdate") > pickups.agg(F.min("stopdate")).scalar()
    )
    outcome = first_matching_label(
        {
            "duplicate_key": col("taken"),
            "no_service": ~col("served"),
            "has_post": col("has_post"),
        },
        otherwise="converted",
    )
    validated = (
        loans.open.filter(is_reservation())
        .select(*key, "loan_minute")
        .join(pickups, key)
        .transform(
            lookup,
            db["users"].select("user_id", "town", "province"),
            "user_id",
            "inner",
        )
        .transform(flag_matches, db.near("posts", pickups).select(*key), "has_post")
        .withColumns({"reserved_for": col("stopdate"), "stopdate": due_date(terms)})
        .transform(flag_matches, recent_loans.select(*key), "taken")
        .transform(flag_matches, visits(db["raw_busstops"]), "served")
        .select(
            "signature",
            "user_id",
            "reserved_for",
            "request_id",
            "stopdate",
            "town",
            "province",
            outcome.alias("outcome"),
            "loan_minute",
        )
    )
    with db.publishing(output_dir) as version:
        conversions = version.write("conversions", validated)
        converted = conversions.filter(col("outcome") == "converted")
        new_loans = converted.withColumn("loan_type", lit(LOAN))
        old_keys = converted.withColumn("stopdate", col("reserved_for")).select(*key)
        version.write(
            "loans",
            LoanChanges(new_loans, old_keys).committed_to(loans, may_close=False),
        )
    return conversions.drop("loan_minute")
