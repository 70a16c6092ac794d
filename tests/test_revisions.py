"""Tests for incremental writes to keyed tables, where a job writes only the changed rows."""

import random
import shutil
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from shelfroute.model import COPIES
from shelfroute.plans.changes.read_counts import recompute_read_counts
from shelfroute.plans.maintenance.edits import Delete, Insert, Update
from shelfroute.sources import publishing
from shelfroute.sources.changesets import Revision
from shelfroute.sources.database import Database
from shelfroute.sources.publishing import CommitConflictError, get_latest_version
from tests.support import (
    assert_same_rows,
    book,
    change,
    copy,
    day,
    edition,
    loan,
    rows,
    user,
)

KEYED_TABLES = ("books", "editions", "copies", "users")


def seed_output_tables(spark, data_dir, output_dir):
    """Write full snapshots of the keyed tables, including read counts, to the output directory."""
    db = Database(spark, [output_dir, data_dir])
    with db.publishing(output_dir) as version:
        version.write_all(
            {name: db[name] for name in KEYED_TABLES}
            | {"books": recompute_read_counts(db)}
        )
    return db.data_dirs


def get_written_row_counts(spark, output_dir):
    version_dir = Path(
        get_latest_version(spark, output_dir).folder.removeprefix("file:")
    )
    return {
        path.stem: pq.read_table(path).num_rows
        for path in version_dir.glob("*.parquet")
        if path.name.removeprefix("library_").partition(".")[0] in KEYED_TABLES
    }


def revise_copies(db, output_dir, remarks, changed_keys):
    copies = [
        (signature, "I1", "G", remark, None) for signature, remark in remarks.items()
    ]
    copies = db.spark.createDataFrame(copies, COPIES.schema).coalesce(1)
    keys_df = db.spark.range(1).select(explode(lit(changed_keys)).alias("signature"))
    with db.publishing(output_dir) as version:
        return version.write("copies", Revision(copies, keys_df))


def test_every_version_stays_readable_across_compactions(spark, tmp_path, output_dir):
    rng = random.Random(1)
    remarks = {f"C{n}": None for n in range(100)}
    snapshots, full_write_flags = [], []
    with mock.patch.object(publishing, "MAX_CHANGE_SETS", 3):
        for version_number, n_changed in enumerate([1, 4, 4, 4, 4, 12, 12]):
            changed_keys = [f"C{n}" for n in rng.sample(range(92, 104), n_changed)]
            remarks = remarks | dict.fromkeys(changed_keys, f"v{version_number}")
            del remarks[changed_keys[0]]
            stored_df = revise_copies(
                Database(spark, output_dir), output_dir, remarks, changed_keys * 2
            )
            assert_same_rows(rows(stored_df, "signature", "remarks"), remarks.items())
            snapshots.append(remarks)
            full_write_flags.append(
                "copies" in get_written_row_counts(spark, output_dir)
            )
    assert full_write_flags == [True, False, False, False, True, False, True]

    relocated_dir = shutil.copytree(output_dir, tmp_path / "other place")
    for version_number, snapshot in enumerate(snapshots):
        stored_df = Database(spark, relocated_dir, as_of=version_number)["copies"]
        assert_same_rows(rows(stored_df, "signature", "remarks"), snapshot.items())


def test_changesets_apply_only_to_their_base_snapshot(spark, library, output_dir):
    remarks = {f"C{n}": None for n in range(50)}
    data_dir = library(copies=map(copy, remarks))
    revise_copies(
        Database(spark, data_dir), output_dir, remarks | {"C1": "torn"}, ["C1"]
    )
    revise_copies(
        Database(spark, data_dir), output_dir, remarks | {"C2": "wet"}, ["C2"]
    )
    db = Database(spark, output_dir)
    assert rows(db["copies"].dropna(subset="remarks"), "remarks") == [("wet",)]

    with db.publishing(output_dir) as version:
        evolved_df = db["copies"].withColumn("shelf", lit(1))
        version.write(
            "copies", Revision(evolved_df, evolved_df.select("signature").limit(0))
        )
    assert get_written_row_counts(spark, output_dir) == {"copies": 50}
    with pytest.raises(CommitConflictError):
        revise_copies(db, output_dir, remarks, ["C2"])
