"""Streaming jobs that apply the change-driven rules and book consolidation incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from shelfroute.model import COPIES
from shelfroute.operators.joins import filter_by_keys, union_all
from shelfroute.plans.catalog import BOOK_KEY, count_loans_per_book
from shelfroute.plans.changes.copies import take_changes
from shelfroute.plans.changes.journal import JOURNAL
from shelfroute.plans.changes.posts import GATE_REPORT, gate
from shelfroute.plans.changes.read_counts import (
    increment_read_counts,
    with_default_read_count,
)
from shelfroute.plans.loading.normalise import extract_book_records, consolidate_books
from shelfroute.sources.database import DataDir
from shelfroute.sources.feeds import CATALOG_FEED
from shelfroute.sources.publishing import Version
from shelfroute.sources.scratch import materialize
from shelfroute.streaming.commits import is_commit_consumer_output
from shelfroute.streaming.counters import READ_COUNTS, maintain_read_counts
from shelfroute.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    open_stream,
)


def stream_read_counts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update each book's count in ``read_counts`` as loan rows arrive.

    Loans are read from incoming files or, if ``loans`` is managed by jobs, from the commits of the
    first data directory. When reading commits, returns, deletes and reservation pickups leave the
    counts unchanged, new books get a counter, and a merged book's count moves to the merge target.
    """
    db, output = open_stream(spark, data_dir, output_dir, pacing)
    if db.locate("loans").is_manifest or is_commit_consumer_output(output):
        return maintain_read_counts(db, output)
    initial_counts = with_default_read_count(db["books"].select(*BOOK_KEY))

    def update_counts(loans: DataFrame, version: Version) -> None:
        counts = output.current(READ_COUNTS, initial_counts)
        deltas = materialize(count_loans_per_book(db["editions"], db["copies"], loans))
        upserts = increment_read_counts(
            filter_by_keys(counts, deltas, BOOK_KEY), deltas
        )
        version.write_all(
            output.updated(version, READ_COUNTS, counts, upserts, BOOK_KEY)
        )

    output.run(
        db.stream("loans", pacing.files_per_batch).select("signature"), update_counts
    )
    return output.current(READ_COUNTS, initial_counts)


def stream_gate_posts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route incoming posts to ``passed_posts`` or ``refused_posts`` based on the sender."""
    db, output = open_stream(spark, data_dir, output_dir, pacing)
    passed = col("outcome") == "passed"
    filters = {"passed_posts": passed, "refused_posts": ~passed}

    def route_posts(posts: DataFrame, version: Version) -> None:
        validated = materialize(
            gate(posts, filter_by_keys(db["users"], posts, "user_id"))
        )
        version.write_all(
            {name: validated.filter(condition) for name, condition in filters.items()}
        )

    output.run(
        db.stream("new_posts", pacing.files_per_batch),
        route_posts,
        once_by="submission_id",
    )
    report = gate(db["new_posts"], db["users"]).select(*GATE_REPORT)
    return union_all(output.appended(name, report.schema) for name in filters)


def stream_copy_changes(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update ``copies`` and their deregistration timestamps from changes arriving in any order.

    A late-arriving change can set or invalidate a timestamp between two changes already applied.
    The ``applied_changes`` journal is retained so that the copy can be recomputed from that point.
    Each batch also writes its ``accepted_changes`` and ``refused_changes``.
    """
    db, output = open_stream(spark, data_dir, output_dir, pacing)

    def apply_batch(changes: DataFrame, version: Version) -> None:
        copies = output.current("copies", db["copies"])
        journal = output.history(JOURNAL)
        affected_copies = materialize(filter_by_keys(copies, changes, "signature"))
        validated, applied = take_changes(changes, affected_copies, journal)
        version.write_all(
            {
                "accepted_changes": validated.filter(isnull("reason")).drop("reason"),
                "refused_changes": validated.dropna(subset="reason"),
                JOURNAL.name: journal.compacted().plus(applied.entries),
                **output.updated(version, "copies", copies, applied.copies, COPIES.key),
            }
        )

    output.run(
        db.stream("copy_changes", pacing.files_per_batch),
        apply_batch,
        once_by="change_id",
    )
    return output.current("copies", db["copies"])


def stream_catalog_books(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert consolidated records into ``books`` as catalogue files arrive.

    A stored book is consolidated like any other input record, so arrival order does not matter.
    Rows without a title or an author go to ``quarantined_rows``.
    """
    db, output = open_stream(spark, data_dir, output_dir, pacing)
    empty_books = extract_book_records(db["raw_catalog"]).limit(0)

    def upsert_books(catalog: DataFrame, version: Version) -> None:
        books = output.current("books", empty_books)
        records = extract_book_records(catalog).dropna(subset=BOOK_KEY)
        upserts = consolidate_books(
            filter_by_keys(books, records, BOOK_KEY).unionByName(records)
        )
        null_key = (
            CATALOG_FEED.value("title").isNull()
            | CATALOG_FEED.value("main_author").isNull()
        )
        version.write_all(
            {
                "quarantined_rows": catalog.filter(null_key),
                **output.updated(version, "books", books, upserts, BOOK_KEY),
            }
        )

    output.run(db.stream("raw_catalog", pacing.files_per_batch), upsert_books)
    return output.current("books", empty_books)
