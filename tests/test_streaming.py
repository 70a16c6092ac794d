import os

import pytest

from shelfroute.plans.changes.read_counts import book_read_counts
from shelfroute.sources.publishing import publish_table, list_versions
from shelfroute.streaming import rules, sql
from shelfroute.streaming.runner import StreamOptions, StreamOutput
from tests.crowded_library import generate_dense_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    change,
    copy,
    day,
    failing_write,
    loan,
    post,
    query,
    make_request,
    rows,
    user,
    make_visit,
    write_table,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class StreamSourceFolder:
    """A streaming source directory that receives a table from the dense dataset as three files."""

    def __init__(self, folder, table, order_by=None):
        self.folder, self.table = folder, table
        self.records = generate_dense_tables(seed=1)[table]
        if order_by:
            self.records.sort(key=lambda record: record[order_by])
        (folder / f"{table}.parquet").mkdir()

    def deliver(self, *parts, overlap_rows=0):
        chunk_size = len(self.records) // 3 + 1
        for part in parts:
            chunk = self.records[
                max(part * chunk_size - overlap_rows, 0) : (part + 1) * chunk_size
            ]
            write_table(
                self.folder / f"{self.table}.parquet/{part}.parquet", self.table, chunk
            )


def test_late_changes_correct_deregistration_time_across_compactions(
    spark, library, tmp_path, output_dir
):
    data_dirs = [tmp_path, library(copies=[copy("C1"), copy("C2")])]
    (tmp_path / "copy_changes.parquet").mkdir()
    events = [
        change(0, "C2", "W"),
        *(change(n, "C1", " DGDDGV"[n]) for n in (1, 4, 5, 6, 2, 3)),
    ]
    for n, event in enumerate(events):
        write_table(
            tmp_path / f"copy_changes.parquet/{n}.parquet", "copy_changes", [event]
        )
        os.utime(tmp_path / f"copy_changes.parquet/{n}.parquet", (n + 1, n + 1))
    options = StreamOptions(files_per_batch=1, batches_per_rewrite=2)
    result_df = rules.stream_copy_changes(spark, data_dirs, output_dir, pacing=options)
    assert rows(result_df, "copy_condition", "deregistered") == [
        ("V", timestamp_at(3)),
        ("W", None),
    ]


def make_busy_library(n_days):
    """Generate base tables, `n_days` of history and 200 new entries.

    Each past day has 50 visits, returned loans, posts, requests and changes. Every tenth new
    entry arrives up to ten days late.
    """

    def make_entry(n, offset):
        signature = f"C{n * 7 % 300}"
        user_id = f"U{n * 11 % 300}"
        request_kinds = ("checkout", "reserve")
        request_fields = dict(
            signature=signature, isbn=signature, pickup_date=day(offset)
        )
        return {
            "desk_requests": make_request(
                n,
                request_kinds[n % 2],
                user_id,
                timestamp_at(offset, n % 24),
                **request_fields,
            ),
            "copy_changes": change(
                n, signature, "GDW"[n % 7 % 3], changed_at=timestamp_at(offset, n % 24)
            ),
            "loans": loan(
                signature,
                user_id,
                day(offset),
                returned_at=timestamp_at(offset, second=n % 60),
            ),
            "posts": post(
                signature, user_id, day(offset), post_date=timestamp_at(offset)
            ),
            "raw_busstops": make_visit(day(offset), town=f"Town {n}"),
        }

    history = [make_entry(1000 + n, -1 - n // 50) for n in range(50 * n_days)]
    tables = {
        "users": [user(f"U{n}") for n in range(300)],
        "copies": [copy(f"C{n}", f"C{n}") for n in range(300)],
        **{
            name: [entry[name] for entry in history]
            for name in ("loans", "posts", "raw_busstops")
        },
    }
    tables["raw_busstops"] += [make_visit(day(offset)) for offset in range(15)]
    return (
        tables,
        history,
        [make_entry(n, 0 if n % 10 else -(n // 20)) for n in range(200)],
    )


def test_partially_failed_batch_is_reprocessed(
    spark, crowded_dir, tmp_path, output_dir
):
    source = StreamSourceFolder(tmp_path, "copy_changes")
    data_dirs = [tmp_path, crowded_dir]
    options = StreamOptions(files_per_batch=1, batches_per_rewrite=2)
    source.deliver(0)
    rules.stream_copy_changes(spark, data_dirs, output_dir, pacing=options)
    source.deliver(1, 2)
    with failing_write("refused_changes"):
        rules.stream_copy_changes(spark, data_dirs, output_dir, pacing=options)
    rules.stream_copy_changes(spark, data_dirs, output_dir, pacing=options)

    compacted_df = list_versions(spark, output_dir)[2].read("copies")
    assert_matches_sql(compacted_df, crowded_dir, sql.STREAM_COPY_CHANGES)
    output = StreamOutput(spark, output_dir)
    log_tables = ("accepted_changes", "refused_changes")
    logged_ids = [rows(output.appended(name, "change_id long")) for name in log_tables]
    input_ids = query(crowded_dir, "SELECT DISTINCT change_id FROM copy_changes")
    assert_same_rows(sum(logged_ids, []), rows(input_ids))


def test_stream_rejects_output_dir_used_as_input_or_missing_checkpoint(
    spark, crowded_dir, output_dir
):
    with pytest.raises(ValueError, match="resumes by itself"):
        rules.stream_copy_changes(spark, [output_dir, crowded_dir], output_dir)
    publish_table("numbers", spark.range(1), output_dir)
    with pytest.raises(ValueError, match="no stream checkpoint"):
        rules.stream_copy_changes(spark, crowded_dir, output_dir)


def test_catalog_rows_without_book_key_are_quarantined(spark, library, output_dir):
    catalog = [
        {"title": "Tides", "main_author": "Ann"},
        {"title": " ", "main_author": "Ann"},
    ]
    books_df = rules.stream_catalog_books(
        spark, library(raw_catalog=catalog), output_dir
    )
    assert rows(books_df, "title") == [("Tides",)]
    assert rows(
        list_versions(spark, output_dir)[0].read("quarantined_rows"), "title"
    ) == [(" ",)]
