from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from shelfroute.model import TABLES
from shelfroute.sources.changesets import build_changeset, changeset_name
from shelfroute.sources.database import Database
from shelfroute.sources.publishing import (
    CommitConflictError,
    get_latest_version,
    publish_table,
    publishing,
    list_versions,
)
from shelfroute.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.support import timestamp_at, copy, loan, rows, user


def test_data_model_declares_all_constraints():
    fields = [field for table in TABLES.values() for field in table.fields]
    foreign_keys = [fk for table in TABLES.values() for fk in table.foreign_keys]
    assert (
        len(TABLES),
        len(foreign_keys),
        sum(fk.cascades for fk in foreign_keys),
    ) == (15, 17, 7)
    assert sum(field.required for field in fields) == 38
    assert sum(field.default is not None for field in fields) == 5
    assert sum(len(table.checks) for table in TABLES.values()) == 7


def test_parent_tables_are_declared_before_child_tables():
    tables = list(TABLES.values())
    assert all(
        fk.parent in tables[:n] for n, t in enumerate(tables) for fk in t.foreign_keys
    )


def test_failed_run_publishes_nothing_and_preserves_latest_version(spark, output_dir):
    publish_table("numbers", spark.range(2), output_dir)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), publishing(
        spark, output_dir
    ) as version:
        failing_df = spark.range(1).selectExpr("1 / id AS x")
        version.write_all({"numbers": spark.range(9), "doomed": failing_df})
    assert rows(get_latest_version(spark, output_dir).read("numbers")) == [(0,), (1,)]

    publish_table("numbers", spark.range(1), output_dir)
    assert [version.number for version in list_versions(spark, output_dir)] == [0, 1]
    assert rows(Database(spark, output_dir).read("numbers")) == [(0,)]


def test_exactly_one_concurrent_commit_succeeds(spark, output_dir):
    barrier = Barrier(6, timeout=120)

    def write(n):
        with publishing(spark, output_dir) as version:
            version.write("numbers", spark.range(n, n + 1, 1, 1))
            barrier.wait()

    with ThreadPoolExecutor(barrier.parties) as pool:
        futures = [pool.submit(write, n) for n in range(barrier.parties)]
    errors = [future.exception() for future in futures]
    assert (
        sum(isinstance(error, CommitConflictError) for error in errors)
        == barrier.parties - 1
    )
    assert len(list_versions(spark, output_dir)) == 1
    assert rows(Database(spark, output_dir).read("numbers")) == [(errors.index(None),)]


def test_commit_conflict_is_detected_on_non_local_file_system(spark, library, tmp_path):
    mount_key = "fs.viewfs.mounttable.mounted.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    output_uri = "viewfs://mounted/data/output"
    loans = Database(
        spark, library(loans=[loan("C1"), loan("C2", returned_at=timestamp_at(1))])
    ).loans()
    with pytest.raises(CommitConflictError), publishing(
        spark, output_uri
    ) as slow_writer:
        slow_writer.write("loans", loans.open)
        with publishing(spark, output_uri) as fast_writer:
            fast_writer.write("loans", loans)
    assert rows(Database(spark, output_uri)["loans"], "signature") == [("C1",), ("C2",)]


def test_commit_from_stale_snapshot_is_rejected(spark, output_dir):
    publish_table("numbers", spark.range(1), output_dir)
    stale_db = Database(spark, Path(output_dir))
    publish_table("numbers", spark.range(2), output_dir)
    for snapshot in (stale_db, Database(spark, output_dir, as_of=0)):
        assert snapshot.read("numbers").count() == 1
        with pytest.raises(CommitConflictError), snapshot.publishing(
            f"file:{output_dir}/"
        ):
            pytest.fail("no work is done for a version that is taken")
    with stale_db.under(output_dir).publishing(output_dir) as version:
        assert version.number == 2


def test_scratch_tables_are_removed_from_shared_folder_when_job_ends(spark, output_dir):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    initial_paths = set(shared_dir.iterdir())
    with publishing(spark, output_dir) as version:
        published_df = version.write("numbers", materialize(spark.range(3)))
        assert set(shared_dir.iterdir()) > initial_paths
    assert set(shared_dir.iterdir()) == initial_paths
    assert published_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "k8s://cluster.example"]
)
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_output_dir_overlays_data_dir(spark, library, output_dir):
    data_dir = library(copies=[copy("C1"), copy("C2")], users=[user()])
    publish_table(
        "copies",
        Database(spark, data_dir)["copies"].filter("signature = 'C2'"),
        output_dir,
    )
    db = Database(spark, [output_dir, data_dir])
    db.create_views()
    assert rows(spark.sql("SELECT signature FROM copies")) == [("C2",)]
    assert rows(spark.sql("SELECT user_id FROM users")) == [("U1",)]
    with pytest.raises(FileNotFoundError, match="no table routes"):
        db["routes"]


def test_changeset_merge_keeps_latest_change_per_key(spark, output_dir):
    def make_df(*values):
        return spark.createDataFrame(values, "k string, v int")

    publish_table("t", make_df(("a", 0), ("b", 0), ("c", 0), (None, 0)), output_dir)
    first_changeset = build_changeset(
        make_df(("a", 1), (None, 1)), make_df(("b", 0)), ["k"], 1
    )
    publish_table(changeset_name("t"), first_changeset, output_dir)
    publish_table(
        changeset_name("t"),
        build_changeset(make_df(("b", 2)), make_df(("a", 0)), ["k"], 2),
        output_dir,
    )
    assert rows(Database(spark, output_dir).read("t")) == [
        ("b", 2),
        ("c", 0),
        (None, 1),
    ]
