"""Tests for shuffle behavior when tables are too large to broadcast. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfroute.model import COPIES
from shelfroute.operators.constraints import with_broken_rules
from shelfroute.operators.joins import split_by_bloom_filter, anti_join_keys
from shelfroute.plans.changes.read_counts import book_read_counts
from shelfroute.plans.maintenance.edits import Update
from shelfroute.plans.models.recommendations import PASSES, _assign_taste_clusters
from shelfroute.plans.versions.weekly import commit_loan_versions
from shelfroute.sources.database import Database
from shelfroute.sources.scratch import materialize
from tests.support import (
    timestamp_at,
    book,
    copy,
    day,
    edition,
    loan,
    post,
    make_request,
    rows,
    settings,
    shuffles_of_writes,
    user,
    make_visit,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MANY, FEW = 500, 20


@pytest.fixture
def large_tables(spark):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        yield


def get_shuffle_row_counts(shuffles, *columns):
    """Return the row count of each shuffle containing all given columns, or [0] if none match."""
    return [
        n for schema, n in shuffles if all(f"{name}:" in schema for name in columns)
    ] or [0]


def make_many_editions():
    return [edition(f"I{n}", f"Book {n}") for n in range(MANY)]


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark):
    def get_written_codec():
        (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        return (
            pq.read_metadata(Path(path.removeprefix("file:")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert get_written_codec() == "ZSTD"
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_written_codec() == "SNAPPY"


def make_old_loans():
    return [
        loan(f"C{n}", stopdate=day(-30 - n), returned_at=timestamp_at(-20))
        for n in range(MANY)
    ]


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, large_tables, n_words
):
    monkeypatch.setattr("shelfroute.operators.joins.SIEVE_WORDS", n_words)
    df = spark.range(MANY).selectExpr("id", "nullif(id % 100, 0) AS key")
    for key_type in ("long", "int"):
        keys_df = spark.range(80).selectExpr(
            f"cast(nullif(id % 40, 0) AS {key_type}) AS key"
        )
        candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "key")
        assert rows(candidates_df.union(unmatched_df)) == rows(df)
        assert unmatched_df.join(keys_df, "key").isEmpty()
        assert rows(anti_join_keys(df, keys_df)) == rows(
            df.filter("key IS NULL OR key >= 40")
        )


def test_constraint_checks_do_not_shuffle_full_rows(spark, library):
    copies = [copy(str(n), f"I{n % MANY}") for n in range(10 * MANY)]
    copies += [copy("7", "lost"), copy("X", None), copy(None)]
    db = Database(spark, library(editions=make_many_editions(), copies=copies))
    expected_df = with_broken_rules(db["copies"], COPIES, db)
    with settings(
        spark, {BROADCAST_THRESHOLD_SETTING: "8k"}
    ), shuffles_of_writes() as shuffles:
        actual_df = materialize(with_broken_rules(db["copies"], COPIES, db))
    assert rows(actual_df) == rows(expected_df)
    orphaned_df = actual_df.filter("isbn = 'lost'")
    assert rows(orphaned_df, "broken_rules") == [
        (["shared_key", "no_parent:editions"],)
    ]
    assert get_shuffle_row_counts(shuffles, "remarks") == [0]


def test_taste_clustering_shuffles_reader_counts_twice_per_pass(spark):
    reads_df = spark.range(40_000).selectExpr(
        "id % 400 AS user_id", "1 + pmod(hash(id), 9000) book"
    )
    user_books_df = materialize(reads_df.distinct())
    with settings(
        spark, {BROADCAST_THRESHOLD_SETTING: "4k"}
    ), shuffles_of_writes() as shuffles:
        clusters_df = materialize(_assign_taste_clusters(user_books_df))
    assert rows(clusters_df, "user_id") == [(n,) for n in range(400)]
    assert len(get_shuffle_row_counts(shuffles, "taste", "book", "count")) == 2 * PASSES


def test_weekly_commit_shuffles_only_referenced_copies_posts_and_visits(
    spark, library, large_tables
):
    data_dir = library(
        users=[user()],
        copies=[copy(f"C{n}", f"I{n}") for n in range(MANY)],
        posts=[post(stopdate=day(-1 - n)) for n in range(MANY)],
        raw_busstops=[make_visit(day(n)) for n in range(MANY)],
        desk_requests=[
            make_request(1, "checkout", signature="C1"),
            make_request(2, "reserve", isbn="I2", pickup_date=day(3)),
        ],
    )
    with shuffles_of_writes() as shuffles:
        changes_df = commit_loan_versions(spark, data_dir)
    assert rows(changes_df, "signature", "stopdate") == [
        ("C1", day(14)),
        ("C2", day(3)),
    ]
    assert max(get_shuffle_row_counts(shuffles)) < FEW
