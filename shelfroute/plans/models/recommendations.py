"""Book recommendations based on what users in the same taste cluster borrow most.

Clusters are found by label propagation on the user-book graph. Each iteration scans every user's
books once and generates no pairs, so the cost is linear in the number of loans, even if one user
has borrowed everything. The top unread books in each user's cluster are then computed exactly.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from shelfroute.operators.joins import lookup, union_all
from shelfroute.operators.ranking import top_n_per_key
from shelfroute.operators.running import with_row_numbers
from shelfroute.plans.catalog import BOOK_KEY, assign_book_ids, get_personal_loans
from shelfroute.plans.models import TRAINING_CUTOFF
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import publishing
from shelfroute.sources.scratch import materialize

PASSES = 4
# Smoothing term added to a book's reader count to down-weight the votes of rarely read books.
PRIOR_READERS = 5
# Fallback cluster shared by all users. It links to every book with score 0, in popularity order.
ANY_TASTE = 0


def recommend_books(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    n: int = 10,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend the top unread books for each user, training on loans before the cutoff.

    Short lists are padded with popular books. Publishes ``suggestions`` and ``quality``, which
    compares the number of users who later borrowed a recommendation with a popularity baseline.
    """
    db = Database(spark, data_dir)
    with publishing(spark, output_dir) as version:
        titles = assign_book_ids(db["editions"])
        loans = materialize(get_personal_loans(db, titles))
        books = materialize(_rank_by_popularity(loans.filter(col("stopdate") < cutoff)))
        history = materialize(
            lookup(loans, books, "book_id", "inner")
            .groupBy("user_id", "book")
            .agg(F.min("stopdate").alias("since"))
        )
        train = history.filter(col("since") < cutoff)
        test = history.filter(col("since") >= cutoff)
        clusters = materialize(_assign_taste_clusters(train))
        top_books = get_top_unread_books(
            train,
            clusters,
            materialize(_score_cluster_books(train, clusters, books)),
            n,
        )
        suggestions = lookup(top_books, books.join(titles, "book_id"), "book", "inner")
        written = version.write_all(
            {
                "suggestions": suggestions.select(
                    "user_id", "place", *BOOK_KEY, "score"
                ),
                "quality": _evaluate_recommendations(top_books, train, test, n),
            }
        )
    return written["suggestions"]


def get_top_unread_books(
    history: DataFrame, clusters: DataFrame, links: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` top-scoring books from each user's clusters, excluding their ``history``.

    ``links`` holds a ``score`` per ``taste`` and ``book``, ranked within each cluster by ``place``.
    Links are scanned in rank order until the next one can no longer enter the user's top ``n``
    (Fagin, Lotem and Naor's threshold algorithm). This gives exact results without joining all of
    a cluster's links to every one of its members.
    """
    history = history.select("user_id", "book")
    clusters = clusters.select("user_id", "taste")
    memberships = clusters.union(
        clusters.withColumn("taste", lit(ANY_TASTE)).distinct()
    )
    final_results = []
    partial_results = []
    prev_depth = 0
    depth = 2 * n
    while True:
        link_batch = links.filter(col("place").between(prev_depth + 1, depth))
        candidates = lookup(memberships, link_batch, "taste", "inner")
        unread = (
            union_all(
                [candidates, *partial_results, history.withColumn("read", lit(True))]
            )
            .groupBy("user_id", "book")
            .agg(F.max("score").alias("score"), count("read").alias("times_read"))
            .filter(col("times_read") == 0)
            .drop("times_read")
        )
        top_books = materialize(
            top_n_per_key(unread, "user_id", [desc("score"), "book"], n)
        )

        next_links = links.filter(col("place") == depth + 1).select(
            "taste", _rank_key("next")
        )
        thresholds = top_books.filter(col("place") == n).select(
            "user_id", _rank_key("last")
        )
        memberships = materialize(
            lookup(
                lookup(memberships, next_links, "taste", "inner"), thresholds, "user_id"
            )
            .filter(col("last").isNull() | (col("next") < col("last")))
            .select("user_id", "taste")
        )
        if memberships.isEmpty():
            return union_all([*final_results, top_books])
        pending_users = memberships.select("user_id").distinct()
        final_results.append(lookup(top_books, pending_users, "user_id", "left_anti"))
        partial_results = [lookup(top_books, pending_users, "user_id", "left_semi")]
        history = materialize(lookup(history, pending_users, "user_id", "left_semi"))
        prev_depth, depth = depth, 8 * depth


def _rank_key(name: str) -> Column:
    """Build a sort key for comparing cluster links with user recommendations. Lower is better."""
    return struct((0 - col("score")).alias("score"), "book").alias(name)


def _rank_by_popularity(loans: DataFrame) -> DataFrame:
    """Rank books by descending loan count, storing the 1-based rank in ``book``."""
    counts = materialize(
        loans.groupBy("book_id").count().withColumn("all_books", lit(True))
    )
    ranked = with_row_numbers(counts, "all_books", [desc("count"), "book_id"])
    return ranked.select(col("place").alias("book"), "book_id")


def _assign_taste_clusters(history: DataFrame) -> DataFrame:
    """Assign each user to one ``taste`` cluster by label propagation.

    The most popular books each seed a cluster, and users start in the cluster of the least popular
    seed they have read. For users who have read none, their most popular book becomes a seed. In
    each iteration, every book votes for the cluster whose reader count most exceeds the expected
    count, and every user moves to the cluster with the most votes from their books.
    """
    n_users, n_reads = history.agg(count_distinct("user_id"), count("*")).first()
    n_seeds = 2 * math.isqrt(n_users)
    rarest_seed = F.max(when(col("book") <= n_seeds, col("book")))
    initial_cluster = coalesce(rarest_seed, F.min("book"))
    clusters = history.groupBy("user_id").agg(initial_cluster.alias("taste"))

    residual = col("count") - col("of_book") * (col("of_taste") / n_reads)
    # Scale votes to integer millionths so that sums do not depend on the order of addition.
    vote = F.round(1e6 * residual / (col("of_book") + PRIOR_READERS)).cast("long")
    # Each reader belongs to one cluster, so these totals are constant across iterations.
    book_totals = materialize(history.groupBy("book").agg(count("*").alias("of_book")))
    for _ in range(PASSES):
        readers = _count_cluster_readers(history, clusters)
        votes = (
            lookup(_with_cluster_total(readers), book_totals, "book")
            .groupBy("book")
            .agg(F.max(struct(vote.alias("vote"), "taste")).alias("best"))
        )
        clusters = (
            lookup(history, votes.select("book", "best.*"), "book")
            .groupBy("user_id", "taste")
            .agg(F.sum("vote").alias("votes"))
            .groupBy("user_id")
            .agg(max_by("taste", struct("votes", "taste")).alias("taste"))
        )
    return clusters


def _count_cluster_readers(history: DataFrame, clusters: DataFrame) -> DataFrame:
    return materialize(
        lookup(history, clusters, "user_id").groupBy("taste", "book").count()
    )


def _with_cluster_total(readers: DataFrame) -> DataFrame:
    """Add each cluster's total read count as ``of_taste``.

    There are usually few clusters. Materializing the totals tells Spark their size, so it can
    broadcast them instead of shuffling ``readers``.
    """
    totals = materialize(readers.groupBy("taste").agg(F.sum("count").alias("of_taste")))
    return lookup(readers, totals, "taste")


def _score_cluster_books(
    history: DataFrame, clusters: DataFrame, books: DataFrame
) -> DataFrame:
    """Score and rank books by their share of each cluster's reads, adding the fallback cluster."""
    scored = _with_cluster_total(_count_cluster_readers(history, clusters)).select(
        "taste", "book", (col("count") / col("of_taste")).alias("score")
    )
    popular = books.select("book", col("book").alias("place"))
    return with_row_numbers(scored, "taste", [desc("score"), "book"]).unionByName(
        popular.withColumns({"taste": lit(ANY_TASTE), "score": lit(0.0)})
    )


def _evaluate_recommendations(
    top_books: DataFrame, train: DataFrame, test: DataFrame, n: int
) -> DataFrame:
    """Count all users, users with a recommendation hit, and users with a popularity baseline hit.

    A hit is a recommended book that the user borrowed in the test period. The baseline has a hit
    if fewer than ``n`` unread books outrank the user's most popular test book.
    """
    best_test_ranks = test.groupBy("user_id").agg(F.min("book").alias("best_later"))
    baseline = (
        lookup(train, best_test_ranks, "user_id")
        .groupBy("user_id", "best_later")
        .agg(count_if(col("book") < col("best_later")).alias("n_read_above"))
    )
    hits = top_books.join(test, ["user_id", "book"], "left_semi").agg(
        count_distinct("user_id")
    )
    return baseline.agg(
        count("*").alias("n_users"),
        count_if(col("best_later") - col("n_read_above") <= n).alias("n_baseline_hits"),
    ).select("n_users", hits.scalar().alias("n_hits"), "n_baseline_hits")
