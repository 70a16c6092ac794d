"""Entity resolution and co-occurrence reports: linked accounts, works and co-borrowed books."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, translate

from shelfroute.functions.lending import counts_toward_quota
from shelfroute.operators.components import connected_components
from shelfroute.operators.cooccurrence import find_top_cooccurrences
from shelfroute.operators.joins import lookup
from shelfroute.plans.catalog import BOOK_KEY, assign_book_ids, get_personal_loans
from shelfroute.sources.database import Database, DataDir


def linked_user_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group accounts that are transitively linked by a shared ID card, phone or email.

    Multiple accounts can be used to bypass the quota, so each group includes its total number of
    open loans and reservations. Email matching is case-insensitive for ASCII letters.
    """
    db = Database(spark, data_dir)
    identifiers = (
        db["users"]
        .select(
            "user_id",
            "id_card",
            col("phone").cast("string"),
            translate("email", ascii_uppercase, ascii_lowercase).alias("email"),
        )
        .unpivot("user_id", None, "trait", "value")
        .filter(col("value") != "")
    )
    # Link each account to the lowest user ID with the same identifier to avoid all-pairs edges.
    shared_identifiers = (
        identifiers.groupBy("trait", "value")
        .agg(F.min("user_id").alias("first_owner"), count("*").alias("n_owners"))
        .filter(col("n_owners") > 1)
    )
    edges = lookup(identifiers, shared_identifiers, ["trait", "value"], "inner")
    roots = connected_components(edges.select("user_id", "first_owner")).toDF(
        "user_id", "root"
    )
    members = (
        db["users"]
        .join(roots, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"))
    )
    group_totals = (
        members.join(
            db["loans"].filter(counts_toward_quota()).groupBy("user_id").count(),
            "user_id",
            "left",
        )
        .fillna(0, "count")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("count").alias("group_open"))
    )
    return lookup(members, group_totals, "group_id").select(
        "user_id", "group_id", "group_size", "group_open"
    )


def work_families(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group each author's books into works, treating alternative titles as undirected edges."""
    books = Database(spark, data_dir)["books"]
    nodes = books.select(struct(*BOOK_KEY).alias("node"))
    edges = (
        books.dropna(subset="alt_title")
        .select(
            struct(*BOOK_KEY).alias("book"),
            struct(col("alt_title").alias("title"), "author").alias("node"),
        )
        .transform(lookup, nodes, "node", "left_semi")
    )
    roots = connected_components(edges)
    family_sizes = roots.groupBy("root").agg((count("*") + 1).alias("family_size"))
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return (
        lookup(members, family_sizes, "root")
        .fillna(1, "family_size")
        .select("node.*", col("root.title").alias("family_title"), "family_size")
    )


def co_borrowed_books(
    spark: SparkSession, data_dir: DataDir, *, n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find the top ``n`` other books for each book, ranked by number of shared borrowers."""
    db = Database(spark, data_dir)
    books = assign_book_ids(db["editions"])
    user_books = get_personal_loans(db, books).select("user_id", "book_id")
    return (
        find_top_cooccurrences(user_books, n=n, min_shared=min_shared)
        .join(books.withColumnRenamed("book_id", "id"), "id")
        .transform(
            lookup, books.toDF("other_title", "other_author", "other"), "other", "inner"
        )
        .select(*BOOK_KEY, "place", "other_title", "other_author", "n_shared")
    )
