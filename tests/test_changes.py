import pytest

from shelfroute.plans.changes import read_counts, sql
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    book,
    copy,
    edition,
    loan,
    post,
    read_published,
    records,
    rows,
    sql_for,
    user,
)


@pytest.mark.parametrize("job", [read_counts.book_read_counts])
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, sql_for(job, sql))


def test_read_counts_skip_unknown_copies_and_are_idempotent(spark, library, output_dir):
    data_dir = library(
        books=[book(topic="sea"), book("Dust")],
        editions=[edition()],
        copies=[copy()],
        loans=[loan(), loan(user_id="U2", loan_type="R"), loan("c1")],
    )
    for _ in range(2):
        read_counts.book_read_counts(spark, [output_dir, data_dir], output_dir)
    books_df = read_published(spark, output_dir, "books")
    assert rows(books_df, "title", "topic", "read_count") == [
        ("Dust", None, 0),
        ("Tides", "sea", 2),
    ]
    assert len(records(books_df)[0]) == 10
