"""Tests for history tables, which are read and updated at file granularity."""

import random
import shutil

import pytest
from pyspark.sql.functions import col

from shelfroute.model import DATE, INT, TEXT, build_schema
from shelfroute.plans.maintenance.edits import Delete, Update
from shelfroute.plans.versions import sql
from shelfroute.sources.database import Database
from shelfroute.sources.history import FILE_ROWS_SETTING, History, TableLayout
from shelfroute.sources.publishing import get_latest_version, publishing
from tests.support import (
    assert_same_rows,
    timestamp_at,
    copy,
    day,
    loan,
    post,
    rows,
    count_rows_written,
    settings,
    user,
)

NOTES_LAYOUT = TableLayout(
    "notes", build_schema(day=DATE, who=TEXT, n=INT), "day", "who", period="month"
)


@pytest.fixture
def notes(spark):
    return lambda input_rows: spark.createDataFrame(
        input_rows, NOTES_LAYOUT.schema
    ).coalesce(1)


def commit_and_reload(history, output_dir):
    with publishing(history.spark, output_dir) as version:
        version.write("notes", history)
    return Database(history.spark, output_dir).history(NOTES_LAYOUT)


def test_lookup_prunes_files_by_key(spark, notes, output_dir):
    rng = random.Random(1)
    user_ids = [None, "ñ", "\U0001f4da", *["hot"] * 50, *(f"U{n}" for n in range(100))]
    days = [None, day(-30_000), day(-3), day(-2), day(-1), day()]
    input_rows = [(rng.choice(days), rng.choice(user_ids), n) for n in range(600)]
    with settings(spark, {FILE_ROWS_SETTING: "20"}):
        history = commit_and_reload(
            History(spark, NOTES_LAYOUT).plus(notes(input_rows)), output_dir
        )
    assert_same_rows(rows(history.read()), input_rows)
    assert max(file.n_rows for file in history.files) == 20

    lookup_keys = [
        (None, None, 0),
        (day(), "hot", 0),
        (day(9), "U1", 0),
        *input_rows[:3],
    ]
    scanned_rows = rows(history.near(notes(lookup_keys)).read())
    assert {
        row for row in input_rows if row[:2] in {key[:2] for key in lookup_keys}
    } <= set(scanned_rows)
    assert len(scanned_rows) < 200

    scanned_rows = rows(history.near(notes([(day(-2), "U7", 0)]), onwards=True).read())
    assert {row for row in input_rows if row[1] == "U7" and row[0] in days[3:]} <= set(
        scanned_rows
    )
    assert 0 < len(scanned_rows) <= 100
    assert not history.near(notes([(day(1), "hot", 0)]), onwards=True)


def test_compaction_merges_small_files_and_skips_large_files(spark, notes, output_dir):
    input_rows = [(day(), "U1", n) for n in range(105)]
    history = commit_and_reload(
        History(spark, NOTES_LAYOUT).plus(notes(input_rows[:100])), output_dir
    )
    written_row_counts = []
    for row in input_rows[100:]:
        history = commit_and_reload(history.compacted().plus(notes([row])), output_dir)
        written_row_counts.append(
            len(count_rows_written(get_latest_version(spark, output_dir), "notes"))
        )
    assert written_row_counts == [1, 1, 1, 1, 5]
    assert sorted(file.n_rows for file in history.files) == [5, 100]

    history = commit_and_reload(history.compacted(fully=True), output_dir)
    assert len(history.files) == 1 and rows(history.read()) == input_rows
    assert history.compacted(fully=True) is history


def test_copied_output_dir_is_self_contained(spark, notes, tmp_path, output_dir):
    initial_history = commit_and_reload(
        History(spark, NOTES_LAYOUT).plus(notes([(day(), "A", 1)])), output_dir
    )
    commit_and_reload(initial_history.plus(notes([(day(), "B", 2)])), output_dir)
    copied_history = Database(
        spark, shutil.copytree(output_dir, tmp_path / "other place")
    ).history(NOTES_LAYOUT)
    assert all("other place" in file.path for file in copied_history.files)
    assert rows(copied_history.without_rows_where(col("n") == 1).read(), "who") == [
        ("B",)
    ]
