"""Per-book read counts, incremented by every loan or reservation of one of the book's copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from shelfroute.operators.joins import is_broadcastable, split_by_bloom_filter
from shelfroute.plans.catalog import (
    BOOK_KEY,
    get_referenced_catalog,
    count_loans_per_book,
)
from shelfroute.sources.changesets import Revision
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize


def book_read_counts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish ``books`` with a ``read_count`` column recomputed from all loans."""
    db = Database(spark, data_dir)
    with db.publishing(output_dir) as version:
        return version.write("books", recompute_read_counts(db)).select(
            *BOOK_KEY, "read_count"
        )


def recompute_read_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    loan_counts = count_loans_per_book(
        tables["editions"], tables["copies"], tables["loans"]
    )
    return increment_read_counts(with_default_read_count(tables["books"]), loan_counts)


def has_read_counts(tables: Mapping[str, DataFrame]) -> bool:
    return "books" in tables and "read_count" in tables["books"].columns


def get_books_with_read_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``books``, computing ``read_count`` from all loans if the column is missing."""
    return tables["books"] if has_read_counts(tables) else recompute_read_counts(tables)


def build_read_count_updates(
    tables: Mapping[str, DataFrame], added: DataFrame
) -> dict[str, Revision]:
    """Return the ``books`` revision to write with the ``added`` loans, if read counts are tracked."""
    if not has_read_counts(tables):
        return {}
    loan_counts = count_loans_per_book(
        loans=added, **get_referenced_catalog(added, tables)
    )
    return {"books": build_read_count_revision(tables["books"], loan_counts)}


def build_read_count_revision(books: DataFrame, loan_counts: DataFrame) -> Revision:
    """Apply :func:`increment_read_counts` as a revision of books with new loans or a null count."""
    loan_counts = loan_counts if is_broadcastable(books) else materialize(loan_counts)
    null_count_books = books.filter(isnull("read_count"))
    changed_keys = loan_counts.select(*BOOK_KEY).union(
        null_count_books.select(*BOOK_KEY)
    )
    if is_broadcastable(loan_counts):
        return Revision(increment_read_counts(books, loan_counts), changed_keys)
    candidates, unmatched = split_by_bloom_filter(books, loan_counts, BOOK_KEY)
    updated_books = increment_read_counts(candidates, loan_counts).unionByName(
        unmatched.fillna(0, "read_count")
    )
    return Revision(updated_books, changed_keys)


def with_default_read_count(books: DataFrame) -> DataFrame:
    """Add ``read_count`` with its default of 0."""
    return books.withColumn("read_count", lit(0).cast("long"))


def increment_read_counts(books: DataFrame, loan_counts: DataFrame) -> DataFrame:
    """Add ``n_loans`` from ``loan_counts`` to each book's ``read_count``, treating null as 0."""
    return (
        books.join(loan_counts, BOOK_KEY, "left")
        .fillna(0, ["read_count", "n_loans"])
        .withColumn("read_count", col("read_count") + col("n_loans"))
        .drop("n_loans")
    )
