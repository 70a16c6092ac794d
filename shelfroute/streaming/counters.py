"""Maintain read counts incrementally from the rows changed by each commit to a live database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode, isnull, struct

from shelfroute.operators.joins import filter_by_keys, union_all
from shelfroute.plans.catalog import BOOK_KEY, count_loans_per_book
from shelfroute.plans.changes.read_counts import (
    recompute_read_counts,
    with_default_read_count,
)
from shelfroute.sources.database import Database
from shelfroute.sources.publishing import Version
from shelfroute.sources.scratch import materialize
from shelfroute.streaming.commits import Commit, consume_commits, table_or_empty
from shelfroute.streaming.runner import StreamOutput

READ_COUNTS = "read_counts"


def maintain_read_counts(db: Database, output: StreamOutput) -> DataFrame:
    """Initialize counts from the loans before the first commit, then add each commit's loans."""
    baseline = Database(db.spark, db.data_dirs, as_of=-1)
    tables = {
        **_load_catalog_tables(baseline),
        "loans": table_or_empty(baseline, "loans"),
    }
    initial_counts = recompute_read_counts(tables).select(*BOOK_KEY, "read_count")

    def update_counts(commit: Commit, version: Version) -> None:
        counts = output.current(READ_COUNTS, initial_counts)
        upserts, deleted_keys = _compute_read_count_changes(counts, commit)
        version.write_all(
            output.updated(
                version, READ_COUNTS, counts, upserts, BOOK_KEY, deleted_keys
            )
        )

    consume_commits(db, output, READ_COUNTS, update_counts)
    return output.current(READ_COUNTS, initial_counts)


def _load_catalog_tables(db: Database) -> dict[str, DataFrame]:
    return {name: table_or_empty(db, name) for name in ("books", "editions", "copies")}


def _compute_read_count_changes(
    counts: DataFrame, commit: Commit
) -> tuple[DataFrame, DataFrame | None]:
    """Return the read counts to upsert for a commit, and the keys of the books it deletes."""
    tables = _load_catalog_tables(commit.after)
    increment_dfs = []
    deleted_keys = None
    if commit.wrote("loans"):
        new_loans = _extract_new_loans(commit.changes("loans"))
        loan_counts = count_loans_per_book(
            tables["editions"], tables["copies"], new_loans
        )
        increment_dfs.append(loan_counts.withColumnRenamed("n_loans", "read_count"))
    if commit.wrote("books"):
        changes = commit.changes("books").filter("old IS NULL OR new IS NULL")
        books = materialize(changes.select(*BOOK_KEY, isnull("new").alias("is_gone")))
        deleted_keys = books.filter("is_gone").select(*BOOK_KEY)
        increment_dfs.append(
            with_default_read_count(books.filter("NOT is_gone").select(*BOOK_KEY))
        )
        if commit.wrote("editions"):
            increment_dfs.append(
                _transfer_orphaned_counts(
                    filter_by_keys(counts, deleted_keys, BOOK_KEY),
                    commit.changes("editions"),
                )
            )
    if not increment_dfs:
        return counts.limit(0), deleted_keys
    increments = materialize(union_all(increment_dfs))
    grouped = union_all(
        [filter_by_keys(counts, increments, BOOK_KEY), increments]
    ).groupBy(*BOOK_KEY)
    existing_books = filter_by_keys(
        tables["books"].select(*BOOK_KEY), increments, BOOK_KEY
    )
    return (
        grouped.agg(F.sum("read_count").alias("read_count")).join(
            existing_books, BOOK_KEY, "semi"
        ),
        deleted_keys,
    )


def _extract_new_loans(changes: DataFrame) -> DataFrame:
    """Return one ``signature`` per inserted loan, excluding open loans whose date merely changed.

    Picking up a reservation changes its date, and it was already counted when it was created.
    """
    is_deleted_open_loan = isnull("new") & isnull("old.returned_at")
    n_new = (
        (count_if(isnull("old")) - count_if(is_deleted_open_loan))
        .cast("int")
        .alias("n_new")
    )
    loan_counts = changes.groupBy("signature", "user_id").agg(n_new)
    return loan_counts.select(
        explode(array_repeat("signature", "n_new")).alias("signature")
    )


def _transfer_orphaned_counts(
    orphaned_counts: DataFrame, edition_changes: DataFrame
) -> DataFrame:
    """Transfer each deleted book's count to the book its editions were reassigned to.

    If the editions went to several books, the one with the lowest key is used.
    """
    successors = (
        edition_changes.filter("old IS NOT NULL AND new IS NOT NULL")
        .groupBy(*[col("old")[name].alias(name) for name in BOOK_KEY])
        .agg(F.min(struct(*[f"new.{name}" for name in BOOK_KEY])).alias("heir"))
    )
    return orphaned_counts.join(successors, BOOK_KEY).select("heir.*", "read_count")
