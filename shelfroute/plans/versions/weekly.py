"""Maintain ``loans`` as a versioned table, with one commit per week of desk requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit
from pyspark.sql.types import StructType

from shelfroute.functions.dates import to_day, week_start
from shelfroute.model import DATE, LOANS, TEXT, build_schema
from shelfroute.operators.differences import change_type
from shelfroute.plans.desk.jobs import undecided_requests, write_desk_work
from shelfroute.plans.desk.outcomes import changes_by_decisions
from shelfroute.plans.desk.requests import REQUEST_KINDS
from shelfroute.plans.versions.layout import with_own_loans
from shelfroute.policy import STANDARD_TERMS, LoanTerms
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import appended
from shelfroute.sources.scratch import materialize, new_scratch_path

LOAN_CHANGES = StructType(
    [
        *build_schema(week_start=DATE),
        *LOANS.schema[: len(LOANS.key)],
        *build_schema(change_type=TEXT),
        *LOANS.schema[len(LOANS.key) :],
    ]
)


def commit_loan_versions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    terms: LoanTerms = STANDARD_TERMS,
) -> DataFrame:
    """Commit the desk log in weekly batches and return each version's changes to ``loans``.

    The first version is the stored table. Each later one writes the open and newly returned loans,
    plus the week's ``decisions`` and net ``loan_changes``, without rewriting any other rows. Read
    any version with ``Database(spark, output_dir, as_of=n)``. A restart resumes with the requests
    that no version has processed, and a commit fails if a concurrent writer committed first.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    db = with_own_loans(Database(spark, data_dir), output_dir)
    pending_requests = undecided_requests(db).filter(col("kind").isin(*REQUEST_KINDS))
    # Safe to collect: at most one row per calendar week.
    for (monday,) in sorted(
        pending_requests.select(_request_week()).distinct().collect()
    ):
        commit_week(db.under(output_dir), output_dir, monday, terms)
    return appended(spark, output_dir, "loan_changes", LOAN_CHANGES)


def commit_week(db: Database, output_dir: str, monday: date, terms: LoanTerms) -> None:
    """Process one week's pending requests against ``db`` and commit the next version."""
    with db.publishing(output_dir) as version:
        requests = materialize(undecided_requests(db).filter(_request_week() == monday))
        changes = changes_by_decisions(
            write_desk_work(db, version, requests, REQUEST_KINDS, terms)
        )
        changelog = changes.differences_from(db.loans().open).select(
            lit(monday).alias("week_start"),
            change_type().alias("change_type"),
            inline(array(coalesce("new", "old"))),
        )
        version.write("loan_changes", changelog.select(*LOAN_CHANGES.names))
        version.label(f"desk week {monday}")


def _request_week() -> Column:
    return week_start(to_day("requested_at"))
