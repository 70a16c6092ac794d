"""Data quality checks that report problems in the raw feeds and how the load will handle them."""

from __future__ import annotations

from collections.abc import Iterable

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from shelfroute.functions.choices import (
    all_matching_labels,
    decode,
    first_matching_label,
)
from shelfroute.functions.dates import month_start
from shelfroute.functions.parsing import text
from shelfroute.functions.sketches import distinct_sketch
from shelfroute.operators.constraints import count_by
from shelfroute.operators.joins import lookup, union_all
from shelfroute.plans.loading import normalise
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.feeds import CATALOG_FEED, FEEDS, LOAN_FEED, UNPARSED, Feed
from shelfroute.sources.publishing import publish_table


def check_feed_formats(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """List the feed values that cannot be parsed as their column's number, date or time type."""
    return publish_table(
        "invalid_feed_values",
        count_invalid_values(Database(spark, data_dir)),
        output_dir,
    )


def count_invalid_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    def find_invalid_values(feed: Feed) -> DataFrame:
        values = feed.parse(feeds[feed.name]).select(
            lit(feed.name).alias("feed"), f"{UNPARSED}.*"
        )
        return values.unpivot(
            "feed", feed.typed_columns, "column_name", "bad_value"
        ).dropna()

    return count_by(
        union_all(map(find_invalid_values, FEEDS)), ["feed", "column_name", "bad_value"]
    )


def approx_feed_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile every feed column in one scan: blank count, max length, approximate distinct count."""
    feeds = Database(spark, data_dir)

    def profile_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_blank"),
            coalesce(F.max(length(name)), lit(0)).alias("longest"),
            hll_sketch_estimate(distinct_sketch(name)).alias("approx_values"),
        )

    def profile_feed(feed: Feed) -> DataFrame:
        return (
            feeds[feed.name]
            .select(*[text(col(name)).alias(name) for name in feed.readers])
            .agg(array(*map(profile_column, feed.readers)).alias("profiles"))
            .select(lit(feed.name).alias("feed"), inline("profiles"))
        )

    return union_all(map(profile_feed, FEEDS))


def catalog_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report conflicting book and edition attributes in the catalogue, and the value the load keeps."""
    catalog = Database(spark, data_dir)["raw_catalog"]

    def find_conflicts(entity: str, attributes: Iterable[str], **key: str) -> DataFrame:
        cleaned = CATALOG_FEED.clean(catalog, *attributes, **key)
        return _find_conflicting_values(cleaned, key, attributes).withColumn(
            "entity", lit(entity)
        )

    books = find_conflicts(
        "book", normalise.BOOK_ATTRIBUTES.values(), key1="title", key2="main_author"
    )
    editions = find_conflicts(
        "edition", normalise.EDITION_ATTRIBUTES.values(), key1="isbn"
    )
    is_number = col("column_name").isin(CATALOG_FEED.typed_columns)
    min_number = F.min(when(is_number, col("value").try_cast("int"))).cast("string")
    return (
        union_all([books, editions])
        .distinct()
        .groupBy("entity", "key1", "key2", "column_name")
        .agg(
            count("*").alias("n_values"),
            coalesce(min_number, F.min("value")).alias("kept_value"),
        )
        .filter(col("n_values") > 1)
    )


def _find_conflicting_values(
    df: DataFrame, key: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    """Return each row's ``value`` for every ``column_name`` with conflicting values for its key.

    Conflicts are rare, so they are detected by hash first and only those values are unpivoted.
    """
    keyed = df.withColumn("key", struct(*key))
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    conflict_columns = all_matching_labels(
        {name: F.min(value) != F.max(value) for name, value in hashes.items()}
    )
    conflicts = (
        keyed.groupBy("key")
        .agg(conflict_columns.alias("disputed"))
        .filter(size("disputed") > 0)
    )
    value = decode(
        col("column_name"), {name: col(name).cast("string") for name in columns}
    )
    return (
        lookup(keyed, conflicts, "key", "inner")
        .withColumn("column_name", explode("disputed"))
        .select("key.*", "column_name", value.alias("value"))
        .dropna(subset="value")
    )


def users_in_several_towns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise active days per town for borrowers who appear in more than one town."""
    loan_feed = Database(spark, data_dir)["raw_loans"]
    user_towns = (
        LOAN_FEED.clean(loan_feed, "user_id", "town", "stopdate")
        .dropna(subset=["user_id", "town"])
        .groupBy("user_id", "town")
        .agg(
            count_distinct("stopdate").alias("n_days"),
            F.min("stopdate").alias("first_day"),
            F.max("stopdate").alias("last_day"),
        )
    )
    multi_town_users = (
        user_towns.groupBy("user_id")
        .agg(count("*").alias("n_towns"))
        .filter(col("n_towns") > 1)
    )
    return lookup(user_towns, multi_town_users, "user_id", "inner").select(
        "user_id", "town", "n_towns", "n_days", "first_day", "last_day"
    )


def loan_feed_losses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loan feed rows by month and outcome: loaded, moved to another town, or dropped."""
    feeds = Database(spark, data_dir)
    loans = LOAN_FEED.clean(
        feeds["raw_loans"], "signature", "user_id", "stopdate", lent_in="town"
    )
    outcome = first_matching_label(
        {
            "no_user_id": col("user_id").isNull(),
            "bad_day": col("stopdate").isNull(),
            "user_not_loaded": ~col("user_loaded"),
            "no_service": ~col("served"),
            "unknown_copy": ~col("catalogued"),
            "moved": ~col("lent_in").eqNullSafe(col("town")),
        },
        otherwise="loaded",
    )
    outcomes = normalise.resolve_loan_references(
        loans, normalise.extract_loan_parents(feeds, {})
    ).select(month_start("stopdate").alias("month_start"), outcome.alias("fate"))
    return count_by(outcomes, ["month_start", "fate"])
