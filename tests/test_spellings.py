"""Tests for spelling normalization. The mis-encoded titles and authors are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from shelfroute.model import MORE_AUTHORS
from shelfroute.plans.changes.read_counts import book_read_counts
from shelfroute.plans.maintenance.spellings import unify_book_spellings
from shelfroute.plans.maintenance.sql import UNIFY_BOOK_SPELLINGS
from shelfroute.sources.database import Database
from tests.support import assert_matches_sql, book, copy, edition, loan, rows


def find_orphaned_isbns(db):
    return set(
        rows(db["editions"].join(db["books"], ["title", "author"], "anti"), "isbn")
    )


def test_spellings_match_reference_sql_without_orphaning_editions(
    spark, data_dir, output_dir
):
    mapping_df = unify_book_spellings(spark, data_dir, output_dir)
    assert_matches_sql(mapping_df, data_dir, UNIFY_BOOK_SPELLINGS)
    before = Database(spark, data_dir)
    after = Database(spark, output_dir)
    new_keys_df = (
        mapping_df.filter("is_stored").select("new_title", "new_author").distinct()
    )
    assert rows(after["books"], "title", "author") == rows(new_keys_df)
    assert rows(after["editions"], "isbn") == rows(before["editions"], "isbn")
    assert find_orphaned_isbns(after) <= find_orphaned_isbns(before)


def test_merging_books_combines_attributes_read_counts_and_contributors(
    spark, library, output_dir
):
    titles = ["El niño", "EL NIÑO", "El niÃ±o", " El \tniño\n"]
    double_mojibake = "Ã\u0083Â±"
    data_dir = library(
        books=[
            book(titles[0], topic="sea"),
            book(titles[1], topic="land", awards="Prize"),
            *map(book, [*titles[2:], "El nino", double_mojibake, "", "\t"]),
        ],
        raw_catalog=[
            {"title": "el niño ", "main_author": "ann"},
            {"title": "No author"},
        ],
        editions=[
            edition(f"I{n}", title) for n, title in enumerate([*titles, "Unknown "])
        ],
        copies=[copy(f"C{n}", f"I{n}") for n in range(4)],
        loans=[loan(f"C{n}") for n in range(4)],
    )
    contributors = [
        dict(zip(MORE_AUTHORS.columns, (t, "Ann", "Bo", "ill."))) for t in titles
    ]
    pq.write_table(
        pa.Table.from_pylist(contributors), f"{data_dir}/more_authors.parquet"
    )
    book_read_counts(spark, data_dir, output_dir)

    mapping_df = unify_book_spellings(spark, [output_dir, data_dir], output_dir)
    assert_matches_sql(mapping_df, data_dir, UNIFY_BOOK_SPELLINGS)
    assert ("el niño", "ann", False, "El niño", "Ann", 5) in rows(mapping_df)
    db = Database(spark, output_dir)
    assert rows(db["books"], "title", "topic", "awards", "read_count") == [
        ("", None, None, 0),
        ("El nino", None, None, 0),
        ("El niño", "sea", "Prize", 4),
        ("Ã±", None, None, 0),
    ]
    assert rows(db["editions"], "title") == [("El niño",)] * 4 + [("Unknown ",)]
    assert rows(db["more_authors"]) == [("El niño", "Ann", "Bo", "ill.")]
