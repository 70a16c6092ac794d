"""Collection reports: languages, awards and books that were never lent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    explode_outer,
    length,
    when,
)

from shelfroute.functions.languages import (
    distinct_language_codes,
    language_codes_by_slot,
)
from shelfroute.plans.catalog import BOOK_KEY, with_edition_usage
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.feeds import CATALOG_FEED

MULTILINGUAL_FROM = 3
LONGEST_AWARD_ANSWER = 100
NO_ANSWER = "error"


def unlent_multilingual_books(
    spark: SparkSession, data_dir: DataDir, *, min_languages: int = MULTILINGUAL_FROM
) -> DataFrame:
    """List books in at least ``min_languages`` languages that were never lent or reserved."""
    db = Database(spark, data_dir)
    is_unlent = col("n_loans") == 0
    # Any lent edition excludes the book, so that edition's codes need not be shuffled.
    codes = explode_outer(when(is_unlent, distinct_language_codes()))
    return (
        with_edition_usage(db["editions"], db["copies"], db["loans"])
        .select(*BOOK_KEY, is_unlent.alias("unlent"), codes.alias("code"))
        .groupBy(*BOOK_KEY)
        .agg(
            count_distinct("code").alias("language_count"),
            every("unlent").alias("unlent"),
        )
        .filter(col("unlent") & (col("language_count") >= min_languages))
        .drop("unlent")
        .orderBy(*BOOK_KEY)
    )


def multilingual_books(
    spark: SparkSession, data_dir: DataDir, *, min_languages: int = MULTILINGUAL_FROM
) -> DataFrame:
    """List books with at least ``min_languages`` distinct languages across their editions."""
    return (
        Database(spark, data_dir)["editions"]
        .select(*BOOK_KEY, explode(distinct_language_codes()).alias("code"))
        .groupBy(*BOOK_KEY)
        .agg(count_distinct("code").alias("language_count"))
        .filter(col("language_count") >= min_languages)
    )


def never_lent_books(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List books that were never lent or reserved, with their edition and copy counts."""
    db = Database(spark, data_dir)
    return (
        with_edition_usage(db["editions"], db["copies"], db["loans"])
        .groupBy(*BOOK_KEY)
        .agg(
            count("*").alias("n_editions"),
            F.sum("n_copies").alias("n_copies"),
            F.sum("n_loans").alias("n_loans"),
        )
        .filter(col("n_loans") == 0)
        .drop("n_loans")
    )


def language_slots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the four language codes parsed from each edition as separate columns."""
    slots = [
        code.alias(f"lang{slot}")
        for slot, code in enumerate(language_codes_by_slot(), 1)
    ]
    return Database(spark, data_dir)["editions"].select("isbn", *BOOK_KEY, *slots)


def edition_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Explode each edition into one row per language code, with the first slot that holds it."""
    first_slot = array_position(array(*language_codes_by_slot()), col("language_code"))
    return (
        Database(spark, data_dir)["editions"]
        .withColumn("language_code", explode(distinct_language_codes()))
        .select(
            "isbn",
            "language_code",
            *BOOK_KEY,
            first_slot.cast("int").alias("first_slot"),
        )
    )


def language_demand(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate inventory and usage by language code. An edition counts under all of its codes."""
    db = Database(spark, data_dir)
    return (
        with_edition_usage(db["editions"], db["copies"], db["loans"])
        .withColumn("language_code", explode(distinct_language_codes()))
        .groupBy("language_code")
        .agg(
            count("*").alias("n_editions"),
            count_distinct(*BOOK_KEY).alias("n_books"),
            F.sum("n_copies").alias("n_copies"),
            F.sum("n_loans").alias("n_loans"),
            count_if(col("n_loans") == 0).alias("n_unlent_editions"),
        )
    )


def award_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up every award from the catalogue feed in the ``books`` table."""
    db = Database(spark, data_dir)
    return look_up_awards(
        CATALOG_FEED.clean(db["raw_catalog"], award="awards"), db["books"]
    )


def look_up_awards(awards: DataFrame, books: DataFrame) -> DataFrame:
    """Count the books that match each distinct ``award``.

    ``answer`` is the award if exactly one book has it and it is within the length limit, and
    ``NO_ANSWER`` otherwise.
    """
    award_counts = books.groupBy(col("awards").alias("award")).agg(
        count("*").alias("n_books")
    )
    is_valid_match = (col("n_books") == 1) & (length("award") <= LONGEST_AWARD_ANSWER)
    return (
        awards.select("award")
        .distinct()
        .join(award_counts, "award", "left")
        .fillna(0, "n_books")
        .withColumn("answer", when(is_valid_match, col("award")).otherwise(NO_ANSWER))
    )
