import json

import pytest

from shelfroute.cli import JOBS, main
from tests.support import copy, day, loan, read_published, rows, user, make_visit


@pytest.mark.parametrize("name", JOBS)
def test_job_help_shows_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_imported_helper_is_not_registered_as_job():
    assert "open_stream" not in JOBS


def test_report_is_printed_to_stdout(spark, library, capsys):
    main(
        [
            "route_count",
            "--data",
            library(raw_busstops=[make_visit()]),
            "--prompt",
            "Routes: ",
        ],
        spark,
    )
    assert "Routes: 1" in capsys.readouterr().out


def test_report_accepts_policy_and_date_options_and_publishes_output(
    spark, library, output_dir
):
    data_dir = library(users=[user(ban_up2=day())], loans=[loan()])
    options = ["--quota", "1", "--today", str(day(1))]
    main(["user_standing", "--data", data_dir, "--output", output_dir, *options], spark)
    standing_df = read_published(spark, output_dir, "user_standing")
    assert rows(standing_df, "at_quota", "banned") == [(True, False)]


def test_run_sql_executes_ad_hoc_query(spark, library, capsys):
    sql = "SELECT concat(count(*), ' open') FROM loans WHERE returned_at IS NULL"
    main(["run_sql", "--data", library(loans=[loan()]), "--query", sql], spark)
    assert "1 open" in capsys.readouterr().out


def test_edits_are_read_from_json_file(spark, library, output_dir, tmp_path):
    edits_path = tmp_path / "edits.json"
    edits_path.write_text(
        json.dumps([{"action": "delete", "table": "copies", "where": "isbn = 'I1'"}])
    )
    data_dir = library(copies=[copy("C1"), copy("C2")], loans=[loan("C1")])
    main(
        [
            "edit_tables",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--edits",
            str(edits_path),
        ],
        spark,
    )
    assert rows(read_published(spark, output_dir, "copies"), "signature") == [("C1",)]


def test_creates_empty_tables(spark, output_dir):
    main(["create_empty_tables", "--output", output_dir], spark)
    assert rows(read_published(spark, output_dir, "services")) == []


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["load_library", "--data", "feeds"])
    assert "--output" in capsys.readouterr().err
