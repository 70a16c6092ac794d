"""Test reports against small datasets with manually calculated expected results."""

from datetime import date
from shelfroute.plans.desk.standing import checkout_precheck
from shelfroute.plans.quality import feeds, rules
from shelfroute.plans.reports import circulation, fleet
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
    user,
    make_visit,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_circulation_totals_roll_up_counts_with_distinct_users(spark, library):
    loans = [
        loan(),
        loan(stopdate=FEBRUARY, returned_at=timestamp_at()),
        loan("C2", "U2", loan_type="R"),
        loan("C3", town="Brea", loan_type="X"),
    ]
    assert rows(circulation.circulation_totals(spark, library(loans=loans))) == [
        ("month", "Norte", "Alba", FEBRUARY, 1, 0, 0, 1),
        ("month", "Norte", "Alba", MARCH, 1, 1, 2, 2),
        ("month", "Norte", "Brea", MARCH, 0, 0, 1, 1),
        ("province", "Norte", None, None, 2, 1, 3, 2),
        ("total", None, None, None, 2, 1, 3, 2),
        ("town", "Norte", "Alba", None, 2, 1, 2, 2),
        ("town", "Norte", "Brea", None, 0, 0, 1, 1),
    ]


def test_daily_open_loans_includes_days_without_activity(spark, library):
    loans = [
        loan("open"),
        loan("back", returned_at=timestamp_at(2)),
        loan("brief", returned_at=timestamp_at(0)),
        loan("early", stopdate=day(9), returned_at=timestamp_at(8)),
        loan("held", stopdate=day(9), loan_type="R"),
    ]
    assert rows(circulation.daily_open_loans(spark, library(loans=loans))) == [
        ("Norte", day(0), 3, 1, 2),
        ("Norte", day(1), 0, 0, 2),
        ("Norte", day(2), 0, 1, 1),
    ]


def test_retention_cohorts_use_calendar_months_and_exclude_reservations(spark, library):
    loans = [
        loan(stopdate=date(2025, 1, 31)),
        loan("C2"),
        loan("C3"),
        loan(user_id="U2", stopdate=JANUARY),
        loan(user_id="U3", stopdate=JANUARY, loan_type="R"),
        loan(user_id="U3"),
    ]
    assert rows(circulation.reader_retention(spark, library(loans=loans))) == [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 2, 1, 0.5),
        (MARCH, 0, 1, 1, 1.0),
    ]


def test_top_post_has_most_likes_with_ties_broken_by_earliest_date(spark, library):
    data_dir = library(
        editions=[edition(), edition("I2", "Dust")],
        copies=[copy(), copy("C2"), copy("C3", "I2")],
        posts=[
            post(likes=3, dislikes=2, post_text="later", post_date=timestamp_at(2)),
            post("C2", likes=3, post_text=" earlier "),
            post("C3"),
            post("lost", likes=9),
        ],
    )
    assert rows(circulation.book_post_scores(spark, data_dir)) == [
        ("Dust", "Ann", 1, 1, 0, 0, None, "Good."),
        ("Tides", "Ann", 2, 1, 6, 2, 0.75, " earlier "),
    ]


def test_driver_workload_counts_distinct_noncompliant_days(spark, library):
    visits = [
        *[make_visit(cont_end="03.03.2025", next_itv="03.03.2025")] * 2,
        make_visit(town="Brea", route_id="R2"),
        make_visit(day(1), cont_end="03.03.2025", next_itv="03.03.2025"),
        make_visit(day(1), town=" ", route_id=None, cont_start="05.03.2025"),
        make_visit(day(2), lib_passport=" "),
    ]
    assert rows(fleet.driver_workload(spark, library(raw_busstops=visits))) == [
        ("P1", MARCH, 2, 3, 1, 1, 1)
    ]


def test_service_usage_includes_visits_without_loans_and_days_since_previous_visit(
    spark, library
):
    data_dir = library(
        raw_busstops=[make_visit(), make_visit(town=" Alba "), make_visit(day(28))],
        loans=[loan(), loan("C2", loan_type="R"), loan(stopdate=day(14))],
    )
    assert rows(fleet.service_usage(spark, data_dir)) == [
        ("Alba", "Norte", day(0), 1, 1, 1, None),
        ("Alba", "Norte", day(28), 0, 0, 0, 28),
    ]


def test_catalog_conflicts_compare_years_numerically_and_strings_by_code_point(
    spark, library
):
    base_row = {"title": "Tides", "main_author": "Ann", "isbn": "I1"}
    catalog = [
        base_row | {"pub_date": "0999", "topic": "sea", "publisher": "acme"},
        base_row | {"pub_date": "1000", "topic": " sea ", "publisher": "Zeta"},
        base_row | {"pub_date": "n/a"},
    ]
    assert rows(feeds.catalog_conflicts(spark, library(raw_catalog=catalog))) == [
        ("book", "Tides", "Ann", "pub_date", 2, "999"),
        ("edition", "I1", None, "publisher", 2, "Zeta"),
    ]


def test_each_loan_feed_row_has_exactly_one_load_outcome(spark, library):
    base_row = {
        "user_id": "U1",
        "town": "Alba",
        "signature": "C1",
        "date_time": "03/03/2025  10:00:00",
    }
    row_overrides = [
        *[{}] * 2,
        {"town": None},
        {"signature": "c1"},
        {"date_time": "04/03/2025"},
        {"user_id": "U2", "town": "Nova"},
        {"date_time": "30/02/2025"},
        {"user_id": " "},
    ]
    data_dir = library(
        raw_catalog=[{"signature": "C1"}],
        raw_busstops=[make_visit()],
        raw_loans=[base_row | overrides for overrides in row_overrides],
    )
    assert rows(feeds.loan_feed_losses(spark, data_dir)) == [
        (MARCH, "loaded", 2),
        (MARCH, "moved", 1),
        (MARCH, "no_service", 1),
        (MARCH, "no_user_id", 1),
        (MARCH, "unknown_copy", 1),
        (MARCH, "user_not_loaded", 1),
        (None, "bad_day", 1),
    ]


def test_key_checks_flag_conflicting_rows_and_ignore_exact_duplicates(spark, library):
    base_row = dict(
        title="Tides", main_author="Ann", isbn="I1", national_lib_id="N", signature="C1"
    )
    data_dir = library(
        raw_catalog=[base_row, base_row, base_row | {"isbn": None}],
        raw_busstops=[make_visit(), make_visit(), make_visit(plate="BUS2")],
    )
    assert rows(rules.check_primary_keys(spark, data_dir)) == [
        ("copies", "C1", None, None, "repeated", 2),
        ("editions", None, None, None, "null_key", 1),
        ("services", "Alba", "Norte", "2025-03-03", "repeated", 2),
    ]
    assert rows(rules.check_unique_keys(spark, data_dir)) == [
        ("assign_bus", "2025-03-03", "R1", 2),
        ("editions", "N", None, 2),
    ]


def test_foreign_key_check_accepts_orphan_rows_as_parents(spark, library):
    data_dir = library(
        raw_busstops=[make_visit(town=" Alba")],
        books=[book("tides")],
        editions=[edition()],
        copies=[copy()],
        users=[user()],
        loans=[loan(), loan(user_id="U2"), loan(user_id="U2", stopdate=day(1))],
        posts=[post(user_id="U2"), post("C2")],
    )
    assert rows(rules.check_foreign_keys(spark, data_dir)) == [
        ("editions_books", "Tides", "Ann", None, 1),
        ("loans_services", "Alba", "Norte", "2025-03-04", 1),
        ("loans_users", "U2", None, None, 2),
        ("posts_loans", "C2", "U1", "2025-03-03", 1),
    ]


def test_row_rules_at_boundary_values(spark, library):
    data_dir = library(
        raw_busstops=[
            make_visit(
                lib_phone="99999999", cont_end="01.01.2020", next_itv="01.01.2024"
            ),
            make_visit(
                lib_passport="P2", plate="BUS2", lib_phone="?", cont_end="02.01.2020"
            ),
        ],
        copies=[copy(), copy("C2", copy_condition="g")],
        users=[user(phone=100_000_000), user("U2", phone=99_999_999)],
        loans=[
            loan(returned_at=timestamp_at(0, 0)),
            loan("C2", returned_at=timestamp_at(0, 0, second=1)),
        ],
        posts=[post(), post("C2", post_date=timestamp_at(0, 0))],
    )
    assert rows(rules.check_row_rules(spark, data_dir)) == [
        ("bus_dates", "BUS1", None, None),
        ("copy_condition", "C2", None, None),
        ("driver_dates", "P1", None, None),
        ("driver_phone", "P1", None, None),
        ("loan_dates", "C1", "U1", "2025-03-03"),
        ("post_dates", "C2", "U1", "2025-03-03"),
        ("user_phone", "U2", None, None),
    ]


def test_reservation_overrides_all_other_checkout_checks(spark, library):
    data_dir = library(
        users=[user(ban_up2=day()), user("U2")],
        copies=[copy("C2")],
        loans=[loan(loan_type="R"), loan(stopdate=day(14))],
        desk_requests=[
            make_request(request_id, "checkout", user_id, signature=signature)
            for request_id, (user_id, signature) in enumerate(
                [("U1", "C1"), ("U2", "C1"), ("U1", "C2"), ("U2", "C2"), (None, None)]
            )
        ],
    )
    assert rows(checkout_precheck(spark, data_dir)) == [
        (0, True, True, True, True, True, False, None),
        (1, True, False, True, False, False, False, -20004),
        (2, True, False, False, True, True, True, -20005),
        (3, True, False, False, False, False, True, None),
        (4, False, False, False, False, False, False, -20010),
    ]
