import re
from bisect import bisect_left, bisect_right

import pytest

from shelfroute.plans.catalog import assign_book_ids
from shelfroute.plans.reports import (
    audits,
    circulation,
    collection,
    estimates,
    fleet,
    links,
    sql,
)
from shelfroute.plans.reports.ad_hoc import run_sql
from shelfroute.sources.database import Database
from tests.support import (
    assert_matches_sql,
    book,
    copy,
    edition,
    executed_plan,
    loan,
    plans_of_writes,
    query,
    records,
    rows,
    settings,
    sql_for,
    make_visit,
)

REPORTS = [
    collection.unlent_multilingual_books,
    collection.multilingual_books,
    collection.never_lent_books,
    collection.language_slots,
    collection.edition_languages,
    collection.language_demand,
    collection.award_lookup,
    circulation.circulation_totals,
    circulation.daily_open_loans,
    circulation.top_books_by_province,
    circulation.reader_retention,
    circulation.book_post_scores,
    audits.overlapping_loans,
    audits.quota_breaches,
    audits.oldest_overdue_loans,
    fleet.route_count,
    fleet.service_usage,
    fleet.driver_workload,
    links.linked_user_accounts,
    links.work_families,
    links.co_borrowed_books,
    estimates.approx_popular_authors,
]


@pytest.mark.parametrize("job", REPORTS)
def test_report_matches_reference_sql(spark, data_dir, job):
    with plans_of_writes() as plans:
        report_df = job(spark, data_dir)
    assert_matches_sql(report_df, data_dir, sql_for(job, sql))
    slow_operator_pattern = r"\w*(?:Cartesian|NestedLoop|Python|InArrow|InPandas)\w*"
    arrow_operators = {"FlatMapGroupsInArrow", "FlatMapCoGroupsInArrow"}
    allowed = arrow_operators if job is links.co_borrowed_books else set()
    assert (
        set(
            re.findall(
                slow_operator_pattern, "".join([*plans, executed_plan(report_df)])
            )
        )
        <= allowed
    )


@pytest.mark.parametrize("job", REPORTS)
def test_report_handles_empty_tables(spark, library, job):
    data_dir = library()
    assert_matches_sql(
        job(spark, data_dir), data_dir, sql_for(job, sql), may_be_empty=True
    )


@pytest.mark.parametrize("job", [audits.overlapping_loans, audits.quota_breaches])
def test_splitting_hot_key_preserves_audit_results(
    spark, crowded_dir, small_pieces, job
):
    assert_matches_sql(job(spark, crowded_dir), crowded_dir, sql_for(job, sql))


def test_book_ids_follow_title_order_across_partitions(spark, crowded_dir):
    editions_df = Database(spark, crowded_dir)["editions"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        book_ids_df = assign_book_ids(editions_df)
    assert len(book_ids_df.inputFiles()) > 1
    sorted_by_id = [row[1:] for row in rows(book_ids_df, "book_id", "title", "author")]
    assert sorted_by_id == sorted(set(rows(editions_df, "title", "author")))


def test_unlent_multilingual_books_edge_cases(spark, library):
    data_dir = library(
        editions=[
            edition("I1", "four languages", alt_languages="engfreger"),
            edition("I2", "lent", alt_languages="engfreger"),
            edition("I3", "two languages and a stub", alt_languages="engfr"),
            edition("I4", "Spread over editions", alt_languages="eng"),
            edition("I5", "Spread over editions", main_language="Spanish"),
            edition("I6", "reserved in another edition", alt_languages="engfreger"),
            edition("I7", "reserved in another edition", main_language=""),
            edition("I8", "ñ fifth code ignored", alt_languages="engfregerita"),
        ],
        copies=[copy("C1", "I1"), copy("C2", "I2"), copy("C7", "I7")],
        loans=[loan("C2"), loan("C7", loan_type="R"), loan("gone")],
    )
    report_df = collection.unlent_multilingual_books(spark, data_dir)
    assert [(row["title"], row["language_count"]) for row in records(report_df)] == [
        ("Spread over editions", 3),
        ("four languages", 4),
        ("ñ fifth code ignored", 4),
    ]
    assert "ReadSchema: struct<signature:string>" in executed_plan(report_df)


@pytest.mark.parametrize("prompt, message", [("Routes: ", "Routes: 2"), (None, "2")])
def test_route_count_accepts_custom_or_null_prompt(spark, library, prompt, message):
    data_dir = library(
        raw_busstops=[make_visit(route_id=name) for name in ("R1", " R1", "r1", " ")]
    )
    assert rows(fleet.route_count(spark, data_dir, prompt=prompt)) == [(2, message)]


def test_award_lookup_accepts_any_awards_dataframe(spark, library):
    long_name = "x" * 101
    awards = ["Gold", "Silver", "Silver", long_name, None]
    db = Database(
        spark, library(books=[book(str(n), awards=a) for n, a in enumerate(awards)])
    )
    lookup_keys_df = spark.createDataFrame(
        [(name,) for name in [*awards, "gold"]], "award string"
    )
    assert rows(collection.look_up_awards(lookup_keys_df, db["books"])) == [
        ("Gold", 1, "Gold"),
        ("Silver", 2, "error"),
        ("gold", 0, "error"),
        (long_name, 1, "error"),
        (None, 0, "error"),
    ]


def test_sql_lookup_functions_match_reference_sql(spark, data_dir):
    awards_sql = "SELECT DISTINCT nullif(trim(awards), '') AS awards FROM raw_catalog"
    lookup_df = run_sql(
        spark,
        data_dir,
        query=f"SELECT awards, award_lookup(awards) FROM ({awards_sql})",
    )
    assert rows(lookup_df) == rows(query(data_dir, sql.AWARD_LOOKUP), "award", "answer")
    assert "NestedLoop" not in executed_plan(lookup_df)

    ((n_routes, message),) = rows(query(data_dir, sql.ROUTE_COUNT))
    counts_df = spark.sql(
        "SELECT route_count(?), route_count(NULL)", [fleet.ROUTE_PROMPT]
    )
    assert rows(counts_df) == [(message, str(n_routes))]


def test_approx_monthly_readers_are_within_tolerance(spark, data_dir):
    actual = rows(estimates.approx_monthly_readers(spark, data_dir))
    exact = rows(query(data_dir, sql.EXACT_MONTHLY_READERS))
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    durations = dict(rows(query(data_dir, sql.ALL_LOAN_DURATIONS)))
    actual = rows(estimates.approx_loan_durations(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, len(values)) for name, values in durations.items()
    ]
    for province, n_loans, *quantiles in actual:
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank, upper_rank = (
                f(durations[province], seconds) for f in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank / n_loans - 0.002
                <= probability
                <= upper_rank / n_loans + 0.002
            )
