"""Streams that consume the commit log of a live database, regardless of which jobs write to it.

The source is the commit files of the first data folder, one per micro-batch. Commits are numbered
consecutively from 0, so batch n processes commit n and publishes version n: a consumer's output
``as_of`` a version corresponds to the database as of that version. Commits are never batched
together, because a row inserted by one and deleted by the next would be missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfroute.model import TABLES
from shelfroute.operators.differences import change_type, diff_rows
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import (
    COMMITS,
    Version,
    get_versions_by_label,
    list_versions,
)
from shelfroute.sources.scratch import empty_table
from shelfroute.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    StreamOutput,
    open_stream,
)


class Commit:
    """Snapshots of the database ``before`` and ``after`` one commit to its first data folder."""

    def __init__(self, db: Database, number: int):
        self.number = number
        self.before = Database(db.spark, db.data_dirs, as_of=number - 1)
        self.after = Database(db.spark, db.data_dirs, as_of=number)

    def wrote(self, name: str) -> bool:
        """Return whether the commit may have changed a table, using only metadata."""
        if name not in self.before:
            return name in self.after
        return self.before.locate(name) != self.after.locate(name)

    def changes(self, name: str) -> DataFrame:
        """Return each changed key's ``old`` and ``new`` row, treating a missing table as empty."""
        if name in self.before:
            return self.after.changes_since(self.before, name)
        df = table_or_empty(self.after, name)
        return diff_rows(df.limit(0), df, TABLES[name].key)


def table_or_empty(db: Database, name: str) -> DataFrame:
    return db[name] if name in db else empty_table(db.spark, db.schema(name))


def is_commit_consumer_output(output: StreamOutput) -> bool:
    """Return whether :func:`consume_commits` wrote this output. No other stream labels versions."""
    return bool(get_versions_by_label(output.spark, output.folder))


def consume_commits(
    db: Database,
    output: StreamOutput,
    output_name: str,
    handler: Callable[[Commit, Version], object],
) -> None:
    """Call ``handler`` to write a version of ``output_name`` per commit, in order and exactly once.

    Each version is labelled with the output name and its commit's unique folder name. An output
    built from any other source is rejected, because resuming it would skip commits.
    """
    spark, source = db.spark, db.data_dirs[0]

    def get_labels() -> dict[int, str]:
        commits = list_versions(spark, source)
        return {
            commit.number: f"{output_name} of {commit.folder.rpartition('/')[2]}"
            for commit in commits
        }

    last = output.last_version
    if (
        last
        and get_versions_by_label(spark, output.folder).get(
            get_labels().get(last.number)
        )
        != last
    ):
        raise ValueError(
            f"{output.folder} does not hold the {output_name} of the commits in {source}"
        )

    def process_batch(_: DataFrame, version: Version) -> None:
        version.label(get_labels()[version.number])
        handler(Commit(db, version.number), version)

    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    output.run(reader.text(f"{source}/{COMMITS}/[0-9]*"), process_batch)


def stream_table_changes(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    table: str = "loans",
    pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a change data feed of each commit's inserts, updates and deletes on a table.

    ``<table>_feed`` holds the commit ``version``, the ``old`` and ``new`` row and the
    ``change_type`` for every changed key. A key change appears as a delete and an insert. A commit
    that only moves rows between files emits nothing. The baseline is the table in the other data
    folders, or else an empty table, so replaying the feed in order rebuilds any version.
    """
    if table not in TABLES:
        raise ValueError(f"{table} is none of the tables {', '.join(TABLES)}")
    db, output = open_stream(spark, data_dir, output_dir, pacing)
    feed = f"{table}_feed"

    def build_feed_rows(changes: DataFrame, number: int) -> DataFrame:
        version = lit(number).cast("long").alias("version")
        return changes.select(version, "*", change_type().alias("change_type"))

    def write_changes(commit: Commit, version: Version) -> None:
        if commit.wrote(table):
            version.write(feed, build_feed_rows(commit.changes(table), commit.number))

    consume_commits(db, output, feed, write_changes)
    empty = empty_table(spark, Database(spark, data_dir).schema(table))
    return output.appended(
        feed, build_feed_rows(diff_rows(empty, empty, TABLES[table].key), 0).schema
    )
