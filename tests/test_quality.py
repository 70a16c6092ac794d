import pytest

from shelfroute.plans.quality import feeds, rules, sql
from tests.support import (
    assert_matches_sql,
    read_published,
    query,
    rows,
    sql_for,
    make_visit,
)

AUDITS = [
    rules.check_primary_keys,
    rules.check_unique_keys,
    rules.check_foreign_keys,
    rules.check_staged_foreign_keys,
    rules.check_required_values,
    rules.check_widths,
    rules.check_row_rules,
    feeds.check_feed_formats,
    feeds.catalog_conflicts,
    feeds.users_in_several_towns,
    feeds.loan_feed_losses,
]


@pytest.mark.parametrize("job", AUDITS)
def test_audit_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, sql_for(job, sql))


def test_writes_keys_of_not_null_violations(spark, library, output_dir):
    data_dir = library(
        raw_busstops=[make_visit(population="many"), make_visit(town="Brea")]
    )
    null_counts_df = rules.check_required_values(spark, data_dir, output_dir)
    assert null_counts_df.count() == 38
    assert rows(null_counts_df.filter("n_null > 0")) == [
        ("municipalities", "population", 2, 1)
    ]
    assert rows(read_published(spark, output_dir, "missing_values")) == [
        ("municipalities", "population", "Alba", "Norte", None)
    ]


def test_widths_count_code_points_and_digits(spark, library, output_dir):
    valid_visit = make_visit(town="Brea", province="📚" * 22, population="-99999")
    rules.check_widths(
        spark,
        library(raw_busstops=[make_visit(population="100000"), valid_visit]),
        output_dir,
    )
    assert rows(read_published(spark, output_dir, "oversized_values")) == [
        ("municipalities", "Alba", "Norte", None, "population", 5, 6)
    ]


def test_feed_profile_is_exact_except_for_approx_distinct_count(spark, data_dir):
    actual = rows(feeds.approx_feed_profile(spark, data_dir))
    exact = rows(query(data_dir, sql.EXACT_FEED_PROFILE))
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )
