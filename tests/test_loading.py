import pytest

from shelfroute.model import TABLES
from shelfroute.plans.loading import sql, staging
from shelfroute.plans.loading.library import RuleViolation, load_library
from shelfroute.plans.quality.sql import CHECK_FEED_FORMATS
from shelfroute.plans.reports.collection import never_lent_books
from shelfroute.sources.publishing import list_versions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    failing_write,
    plans_of_writes,
    read_published,
    query,
    rows,
    sql_for,
    make_visit,
)

CATALOG_ROW = {
    "title": "Tides",
    "main_author": "Ann",
    "other_authors": "Bo",
    "isbn": "I1",
    "national_lib_id": "N1",
    "signature": "C1",
}
# The borrower details are fictitious.
LOAN_ROW = {
    "user_id": "U1",
    "passport": "ID1",
    "first_name": "Eva",
    "surname1": "Paz",
    "birthdate": "1/2/1990",
    "town": "Alba",
    "address": "Here",
    "phone": "600000000",
    "signature": "C1",
    "date_time": "03/03/2025  10:05:00",
    "post": "Good.",
    "post_date": "09/03/2025  08:00:00",
    "likes": "1",
    "dislikes": "0",
}


@pytest.mark.parametrize("table", TABLES)
def test_staged_table_matches_reference_sql(spark, data_dir, output_dir, table):
    job = getattr(staging, f"load_{table}")
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql_for(job, sql))
    assert read_published(spark, output_dir, table).schema == TABLES[table].schema


def test_load_publishes_exactly_the_valid_rows(spark, data_dir, output_dir):
    with plans_of_writes() as plans:
        assert_matches_sql(
            load_library(spark, data_dir, output_dir), data_dir, sql.LOAD_LIBRARY
        )
    assert sum("RLIKE" in plan for plan in plans) == 3, "each feed is parsed once"
    for table in TABLES:
        expected_sql = (
            f"WITH {sql.VALID_TABLES} SELECT * EXCLUDE (sound) FROM published_{table}"
        )
        assert_same_rows(
            rows(read_published(spark, output_dir, table)),
            rows(query(data_dir, expected_sql)),
        )
    invalid_df = read_published(spark, output_dir, "invalid_feed_values")
    assert_matches_sql(invalid_df, data_dir, CHECK_FEED_FORMATS)


def test_quarantine_records_violations_and_cascades_to_child_rows(
    spark, library, output_dir
):
    data_dir = library(
        raw_catalog=[CATALOG_ROW | {"national_lib_id": " ", "series": "s" * 51}],
        raw_busstops=[make_visit(), make_visit()],
        raw_loans=[LOAN_ROW],
    )
    report_df = load_library(spark, data_dir, output_dir)
    violations_by_table = {
        name: rows(
            read_published(spark, output_dir, f"quarantined_{name}"), "broken_rules"
        )[0][0]
        for (name,) in rows(report_df.filter("n_quarantined > 0"), "table_name")
    }
    assert violations_by_table == {
        "editions": ["missing:national_lib_id", "too_wide:series"],
        "copies": ["no_parent:editions"],
        "loans": ["no_parent:copies"],
        "posts": ["no_parent:loans"],
    }
    assert set(rows(report_df, "n_candidates")) == {(1,)}


def test_strict_load_fails_on_violation_and_publishes_nothing(
    spark, library, output_dir
):
    data_dir = library(raw_busstops=[make_visit(), make_visit(population="901")])
    with pytest.raises(RuleViolation, match="municipalities shared_key x2"):
        load_library(spark, data_dir, output_dir, strict=True)
    assert not list_versions(spark, output_dir)


def test_failed_load_can_be_retried(spark, library, output_dir):
    never_lent_row = CATALOG_ROW | {
        "title": "Dust",
        "isbn": "I2",
        "national_lib_id": "N2",
        "signature": "",
    }
    data_dir = library(
        raw_catalog=[CATALOG_ROW, never_lent_row],
        raw_busstops=[make_visit()],
        raw_loans=[LOAN_ROW],
    )
    with failing_write("services"):
        load_library(spark, data_dir, output_dir)
    assert not list_versions(spark, output_dir)

    load_library(spark, data_dir, output_dir, strict=True)
    assert rows(read_published(spark, output_dir, "loans")) == [
        ("C1", "U1", day(), "Alba", "Norte", "L", 605, None)
    ]
    condition_field = read_published(spark, output_dir, "copies").schema[
        "copy_condition"
    ]
    assert condition_field.metadata == {
        "key": False,
        "required": True,
        "width": 1,
        "default": "G",
    }
    assert rows(never_lent_books(spark, output_dir)) == [("Dust", "Ann", 1, 0)]
