"""Deduplicate books by mapping spelling variants to a canonical title and author."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from shelfroute.functions.spelling import normalize_text
from shelfroute.model import MORE_AUTHORS
from shelfroute.operators.joins import lookup
from shelfroute.plans.catalog import BOOK_KEY
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.feeds import CATALOG_FEED
from shelfroute.sources.scratch import materialize

NEW_BOOK = ["new_title", "new_author"]


def unify_book_spellings(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Rekey stored and incoming books that differ only in spelling to one canonical key.

    Spellings match if they are equal after normalizing encoding, accent composition, whitespace and
    case. The normalized form of a stored spelling is preferred, with ties going to the greatest in
    sort order. Returns and publishes ``book_spellings``, and publishes ``books``, ``editions`` and
    any ``more_authors`` under the new keys. Merged books take each attribute from the top-ranked
    spelling where it is not null, and their read counts are summed.
    """
    db = Database(spark, data_dir)
    with db.publishing(output_dir) as version:
        spellings = materialize(_score_spellings(db))
        canonical = spellings.groupBy("book").agg(
            F.max("merit").alias("best"), count("*").alias("n_spellings")
        )
        new_key = {new: col("best")[old] for old, new in zip(BOOK_KEY, NEW_BOOK)}
        mapping = materialize(lookup(spellings, canonical, "book").withColumns(new_key))
        tables = {
            "book_spellings": mapping.select(
                *BOOK_KEY, "merit.is_stored", *NEW_BOOK, "n_spellings"
            ),
            "books": _merge_books(db["books"], mapping),
            "editions": _apply_spelling_mapping(db["editions"], BOOK_KEY, mapping),
        }
        if MORE_AUTHORS.name in db:
            coauthors = _apply_spelling_mapping(
                db[MORE_AUTHORS.name], MORE_AUTHORS.key[:2], mapping
            )
            mentions = F.max("mentions").alias("mentions")
            tables[MORE_AUTHORS.name] = coauthors.groupBy(*MORE_AUTHORS.key).agg(
                mentions
            )
        return version.write_all(tables)["book_spellings"]


def _score_spellings(db: Database) -> DataFrame:
    """Return each spelling with its match key (``book``) and its ranking key (``merit``)."""
    stored = db["books"].select(*BOOK_KEY, lit(True).alias("is_stored"))
    incoming = CATALOG_FEED.clean(db["raw_catalog"], "title", author="main_author")
    rank_key = struct(
        "is_stored", *[normalize_text(col(name)).alias(name) for name in BOOK_KEY]
    )
    return (
        stored.union(incoming.withColumn("is_stored", lit(False)))
        .dropna()
        .groupBy(*BOOK_KEY)
        .agg(F.max("is_stored").alias("is_stored"))
        .select(*BOOK_KEY, rank_key.alias("merit"))
        .withColumn(
            "book", struct(*[lower(f"merit.{name}").alias(name) for name in BOOK_KEY])
        )
    )


def _merge_books(books: DataFrame, mapping: DataFrame) -> DataFrame:
    rank_key = struct("merit", *BOOK_KEY)
    aggregations = [
        (
            F.sum(name)
            if name == "read_count"
            else max_by(name, when(isnotnull(name), rank_key))
        )
        for name in books.drop(*BOOK_KEY).columns
    ]
    return (
        books.join(mapping, BOOK_KEY)
        .groupBy(*NEW_BOOK)
        .agg(*aggregations)
        .toDF(*books.columns)
    )


def _apply_spelling_mapping(
    df: DataFrame, key_columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Rekey rows to the canonical spelling. Unmatched rows are already orphaned and left as is."""
    key_mapping = mapping.select(*BOOK_KEY, *NEW_BOOK).toDF(*key_columns, *NEW_BOOK)
    new_key = {old: coalesce(new, old) for old, new in zip(key_columns, NEW_BOOK)}
    return lookup(df, key_mapping, key_columns).withColumns(new_key).select(*df.columns)
