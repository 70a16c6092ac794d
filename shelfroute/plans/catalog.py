"""Joins from loans to books through copies and editions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from shelfroute.functions.lending import is_loan
from shelfroute.model import BOOKS
from shelfroute.operators.joins import lookup, bloom_prefilter
from shelfroute.policy import PERSON
from shelfroute.sources.database import Database
from shelfroute.sources.scratch import materialize

BOOK_KEY = list(BOOKS.key)


def with_book(df: DataFrame, copies: DataFrame, editions: DataFrame) -> DataFrame:
    """Add ``title`` and ``author`` to rows with a ``signature``, dropping those without a book."""
    return _join_via_copies(df, copies, editions.select("isbn", *BOOK_KEY))


def get_referenced_catalog(
    df: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Prefilter ``copies`` and ``editions`` to rows that a ``signature`` in ``df`` may reference."""
    copies = bloom_prefilter(tables["copies"], df, "signature")
    return {
        "copies": copies,
        "editions": bloom_prefilter(tables["editions"], copies, "isbn"),
    }


def assign_book_ids(editions: DataFrame) -> DataFrame:
    """Assign each book a surrogate key, ``book_id``, ordered by title and author.

    Loans can then be shuffled with this ID instead of two strings. IDs are valid for one run only.
    """
    books = editions.select(*BOOK_KEY).distinct().orderBy(*BOOK_KEY)
    return materialize(books.withColumn("book_id", monotonically_increasing_id()))


def with_book_id(df: DataFrame, db: Database, book_ids: DataFrame) -> DataFrame:
    """Like :func:`with_book`, but add the ``book_id`` from :func:`assign_book_ids`."""
    editions = lookup(db["editions"], book_ids, BOOK_KEY, "inner")
    return _join_via_copies(df, db["copies"], editions.select("isbn", "book_id"))


def with_edition_usage(
    editions: DataFrame, copies: DataFrame, loans: DataFrame
) -> DataFrame:
    """Add ``n_copies`` and ``n_loans`` to every edition.

    Counts are rolled up one level at a time, so both joins are one-to-one and cannot be skewed.
    """
    edition_counts = (
        copies.join(loans.groupBy("signature").count(), "signature", "left")
        .groupBy("isbn")
        .agg(count("*").alias("n_copies"), F.sum("count").alias("n_loans"))
    )
    return editions.join(edition_counts, "isbn", "left").fillna(
        0, ["n_copies", "n_loans"]
    )


def count_loans_per_book(
    editions: DataFrame, copies: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return ``n_loans`` for each book with loans. Only ``signature`` is read from ``loans``."""
    edition_counts = (
        copies.join(loans.groupBy("signature").count(), "signature")
        .groupBy("isbn")
        .agg(F.sum("count").alias("n_loans"))
    )
    return (
        editions.join(edition_counts, "isbn")
        .groupBy(*BOOK_KEY)
        .agg(F.sum("n_loans").alias("n_loans"))
    )


def get_personal_loans(db: Database, book_ids: DataFrame) -> DataFrame:
    """Return ``user_id``, ``stopdate`` and ``book_id`` for every loan to an individual user."""
    person_ids = db["users"].filter(col("user_type") == PERSON).select("user_id")
    loans = db["loans"].filter(is_loan()).select("signature", "user_id", "stopdate")
    personal_loans = lookup(loans, person_ids, "user_id", "left_semi")
    return with_book_id(personal_loans, db, book_ids).drop("signature")


def _join_via_copies(
    df: DataFrame, copies: DataFrame, edition_attrs: DataFrame
) -> DataFrame:
    copy_attrs = lookup(
        copies.select("signature", "isbn"), edition_attrs, "isbn", "inner"
    )
    return lookup(df, copy_attrs.drop("isbn"), "signature", "inner")
