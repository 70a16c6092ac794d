"""Test data builders and assertion helpers. All names and personal details are fictitious."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from threading import Lock
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from shelfroute.sources.database import SCHEMAS
from shelfroute.sources.history import History
from shelfroute.sources.publishing import Version, get_latest_version

FILE_NAMES = {
    name: "library_users" if name == "users" else name
    for name in (
        "raw_catalog",
        "raw_busstops",
        "raw_loans",
        "books",
        "editions",
        "copies",
        "users",
        "loans",
        "posts",
        "desk_requests",
        "new_posts",
        "copy_changes",
        "key_edits",
    )
}

TODAY = date(2025, 3, 3)
HOME_LOCATION = {"town": "Alba", "province": "Norte"}

# Jobs write tables from multiple threads, which share stdout.
_STDOUT_LOCK = Lock()


def day(offset=0):
    return TODAY + timedelta(days=offset)


def timestamp_at(offset=0, hour=12, **time_kwargs):
    return datetime.combine(day(offset), time(hour, **time_kwargs), timezone.utc)


def book(title="Tides", author="Ann", **values):
    return {"title": title, "author": author, **values}


def edition(isbn="I1", title="Tides", **values):
    return (
        book(title, isbn=isbn, main_language="spa", national_lib_id=f"N-{isbn}")
        | values
    )


def copy(signature="C1", isbn="I1", **values):
    return {"signature": signature, "isbn": isbn, "copy_condition": "G", **values}


def user(user_id="U1", **values):
    details = {
        "id_card": f"ID-{user_id}",
        "first_name": "Eva",
        "surname1": "Paz",
        "address": "-",
    }
    required = {"birthdate": date(1980, 1, 1), "phone": 600000000, "user_type": "P"}
    return {"user_id": user_id, **HOME_LOCATION, **details, **required, **values}


def loan(signature="C1", user_id="U1", stopdate=TODAY, **values):
    key = {"signature": signature, "user_id": user_id, "stopdate": stopdate}
    return {
        **key,
        **HOME_LOCATION,
        "loan_type": "L",
        "loan_minute": 0,
        "returned_at": None,
        **values,
    }


def post(signature="C1", user_id="U1", stopdate=TODAY, **values):
    key = {"signature": signature, "user_id": user_id, "stopdate": stopdate}
    return {
        **key,
        "post_date": timestamp_at(1),
        "post_text": "Good.",
        "likes": 0,
        "dislikes": 0,
        **values,
    }


def make_visit(stopdate=TODAY, **values):
    """Build a valid record for the raw bus stop feed."""
    return {
        **HOME_LOCATION,
        "population": "900",
        "address": "Plaza 1",
        "has_library": "N",
        "route_id": "R1",
        "stopdate": f"{stopdate:%d-%m-%Y}",
        "stoptime": "10:00",
        "plate": "BUS1",
        "last_itv": "01.01.2024 // 09:00:00",
        "next_itv": "01.01.2026",
        "lib_passport": "P1",
        "lib_email": "p1@fleet.example",
        "lib_fullname": "Gil Sol",
        "lib_birthdate": "02-03-1971",
        "lib_phone": "600000001",
        "lib_address": "Calle 2",
        "cont_start": "01.01.2020",
        **values,
    }


def make_request(request_id, kind, user_id="U1", requested_at=None, **values):
    timestamp = requested_at or timestamp_at()
    return dict(
        request_id=request_id,
        kind=kind,
        user_id=user_id,
        requested_at=timestamp,
        **values,
    )


def change(change_id, signature="C1", copy_condition=None, **values):
    """Build a copy change record. ``changed_at`` defaults to day offset ``change_id % 1000``."""
    base_fields = {
        "change_id": change_id,
        "changed_at": timestamp_at(change_id % 1000),
        "signature": signature,
    }
    return {**base_fields, "copy_condition": copy_condition, "remarks": None, **values}


def write_table(path, name, records):
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def write_library(data_dir, **tables):
    assert set(tables) <= set(FILE_NAMES)
    Path(data_dir).mkdir(exist_ok=True)
    for name, file_name in FILE_NAMES.items():
        write_table(f"{data_dir}/{file_name}.parquet", name, list(tables.get(name, [])))
    return str(data_dir)


def query(data_dir, sql):
    """Run DuckDB SQL over a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in FILE_NAMES.values():
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def records(table):
    """Return the rows of a DataFrame or an Arrow table as dictionaries."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def rows(table, *columns):
    """Return the rows as tuples, sorted by value (nulls last) for deterministic comparison."""
    tuples = [
        tuple(record[name] for name in columns or record) for record in records(table)
    ]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected):
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"unexpected {extra[:3]}, missing {missing[:3]}"


def assert_matches_sql(result_df, data_dir, sql, *, may_be_empty=False):
    expected = query(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert may_be_empty or expected.num_rows, "the comparison would prove nothing"
    assert_same_rows(rows(result_df), rows(expected))


def sql_for(job, sql_module):
    """Return the SQL constant in ``sql_module`` that is named after ``job``."""
    return getattr(sql_module, job.__name__.upper())


def read_published(spark, output_dir, name):
    return get_latest_version(spark, output_dir).read(name)


def count_rows_written(version, name):
    """Return the rows this version wrote to a history table, excluding inherited files."""
    files_dir = Path(version.folder.removeprefix("file:"), f"{name}.files")
    return [
        row
        for path in files_dir.rglob("*.parquet")
        for row in rows(pq.ParquetFile(path).read())
    ]


@contextmanager
def history_files_opened():
    """Capture every history table file passed to Spark for scanning."""
    scanned_files = set()
    original_scan = History._scan

    def scan_and_capture(history, files):
        scanned_files.update(files)
        return original_scan(history, files)

    with mock.patch.object(History, "_scan", scan_and_capture):
        yield scanned_files


def measure_bytes_read(spark, action):
    """Return the bytes ``action`` reads from all files, using Hadoop FileSystem statistics."""

    def get_total_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    # Disable vectored reads because they bypass the counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def executed_plan(df):
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def plans_of_writes():
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_and_capture):
        yield plans


@contextmanager
def shuffles_of_writes():
    """Capture the schema and row count of every shuffle upstream of a Parquet write."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def collect_shuffles(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffles(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffles(plan.plan())
        if node_type == "ShuffleExchangeExec":
            n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((plan.schema().catalogString(), n_rows))
        children = plan.children()
        for index in range(children.size()):
            collect_shuffles(children.apply(index))

    def write_and_capture(writer, *args, **kwargs):
        execution = writer._df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        collect_shuffles(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_and_capture):
        yield shuffles


@contextmanager
def failing_write(table):
    """Inject a failure when ``table`` is written and assert that the job raises it."""
    original_write = Version.write

    def write_or_fail(version, name, df):
        if name == table:
            raise OSError("simulated outage")
        return original_write(version, name, df)

    with mock.patch.object(Version, "write", write_or_fail):
        with pytest.raises(Exception, match="simulated outage"):
            yield
