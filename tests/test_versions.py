"""Compare multi-commit jobs with a sequential reference implementation outside Spark."""

from datetime import timedelta, timezone
from unittest import mock

import duckdb
import pytest
from shelfroute.plans.versions import weekly
from shelfroute.policy import STANDARD_TERMS
from shelfroute.sources.database import Database
from shelfroute.sources.publishing import CommitConflictError, appended, list_versions
from tests.crowded_library import generate_dense_tables
from tests.serial_desk import SerialDesk
from tests.support import (
    assert_same_rows,
    day,
    query,
    records,
    rows,
    count_rows_written,
)


def index_by_loan_key(loans):
    return {row[:3]: row for row in loans}


def get_request_week_start(request):
    request_date = request["requested_at"].astimezone(timezone.utc).date()
    return request_date - timedelta(days=request_date.weekday())


def test_each_week_commits_one_version_and_writes_closed_loans_incrementally(
    spark, library, output_dir
):
    tables = generate_dense_tables(seed=3)
    weeks = [day(0), day(14), day(28)]
    requests = [
        request
        for request in tables["desk_requests"]
        if get_request_week_start(request) in weeks
    ]
    data_dir = library(**tables | {"desk_requests": requests})
    desk = SerialDesk(data_dir, kinds=())
    snapshots = [index_by_loan_key(desk.loan_rows())]
    expected = []
    for week_start in weeks:
        for _, request in sorted(
            {request["request_id"]: request for request in requests}.items()
        ):
            if (
                get_request_week_start(request) == week_start
                and request["kind"] in desk.actions
            ):
                desk.actions[request["kind"]](request)
        old = snapshots[-1]
        new = index_by_loan_key(desk.loan_rows())
        snapshots.append(new)
        for key in old.keys() | new.keys():
            change_type = (
                "inserted" if key not in old else "updated" if key in new else "deleted"
            )
            if old.get(key) != new.get(key):
                expected.append((week_start, *key, change_type, *(old | new)[key][3:]))
    assert {row[4] for row in expected} == {"inserted", "updated", "deleted"}

    commit_week = weekly.commit_week

    def fail_on_second_week(db, target_dir, week_start, terms):
        if week_start == weeks[1]:
            raise OSError("simulated outage")
        commit_week(db, target_dir, week_start, terms)

    with mock.patch.object(weekly, "commit_week", fail_on_second_week):
        with pytest.raises(OSError, match="simulated outage"):
            weekly.commit_loan_versions(spark, data_dir, output_dir)
    assert_same_rows(
        rows(weekly.commit_loan_versions(spark, data_dir, output_dir)), expected
    )

    previously_closed = set()
    for version, snapshot in zip(
        list_versions(spark, output_dir), snapshots, strict=True
    ):
        assert_same_rows(
            rows(Database(spark, output_dir, version.number)["loans"]),
            snapshot.values(),
        )
        closed = {row for row in snapshot.values() if row[-1]}
        assert_same_rows(
            count_rows_written(version, "closed_loans"), closed - previously_closed
        )
        previously_closed = closed
    with pytest.raises(CommitConflictError):
        stale_db = Database(spark, [output_dir, data_dir], as_of=1)
        commit_week(stale_db, output_dir, weeks[1], STANDARD_TERMS)
