"""Publish multiple tables atomically.

Each run writes to its own version folder, then creates the commit file for that version number::

    <output_dir>/v00000003-1f0c9a7e/copies.parquet/
    <output_dir>/v00000003-1f0c9a7e/refused_changes.parquet/
    <output_dir>/_commits/00000003

The commit file points to the folder, and readers see only committed folders. Each number can be
committed once, so if two writers start from the same version, one fails and publishes nothing.
Tables are never overwritten or deleted, so every version stays readable and an interrupted run can
safely be retried.

A job that updates a table in its own output folder writes only the changed rows, for example as
``copies.changes.parquet``. Readers merge these changesets into the latest full snapshot.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfroute.sources import files
from shelfroute.sources.changesets import (
    MAX_CHANGE_SETS,
    MAX_CHANGED_SHARE,
    Revision,
    build_changeset,
    changeset_name,
)
from shelfroute.sources.folders import TableResolver, table_path
from shelfroute.sources.history import History
from shelfroute.sources.loans import CLOSED_LOANS, OPEN_LOANS, LoanStore
from shelfroute.sources.parallel import run_in_parallel
from shelfroute.sources.scratch import (
    empty_table,
    materialize,
    new_scratch_path,
    scratch_scope,
)

COMMITS = "_commits"
_CLAIM = "_CLAIM"
_LABEL = "_LABEL"

AnyTable = TypeVar("AnyTable", DataFrame, History, LoanStore)


class CommitConflictError(Exception):
    """Another writer has committed since this one read the tables. Nothing was published."""


@dataclass(frozen=True)
class Version:
    """A folder of tables committed together. During a write, ``base`` resolves the job's inputs."""

    spark: SparkSession
    number: int
    folder: str
    base: TableResolver | None = field(default=None, compare=False, repr=False)

    def read(self, name: str) -> DataFrame:
        """Read a table that this version wrote or updated, as of this version."""
        has_changeset = files.exists(
            self.spark, table_path(self.folder, changeset_name(name))
        )
        previous_folders = self._earlier().folders if has_changeset else []
        return TableResolver(self.spark, [self.folder, *previous_folders]).read(name)

    def write(self, name: str, table: AnyTable | Revision) -> AnyTable:
        """Write or append to a table, and return the stored result to avoid recomputation."""
        if isinstance(table, Revision):
            return self._revise(name, table)
        if isinstance(table, LoanStore):
            parts = self.write_all(
                {OPEN_LOANS: table.open, CLOSED_LOANS.name: table.closed}
            )
            return LoanStore(*parts.values())
        if isinstance(table, History):
            return table.published_in(self.folder)
        path = table_path(self.folder, name)
        table.write.parquet(
            path, mode="append", compression=files.get_parquet_codec(self.spark)
        )
        return self.spark.read.schema(table.schema).parquet(path)

    def write_all(
        self, tables: Mapping[str, AnyTable | Revision]
    ) -> dict[str, AnyTable]:
        return run_in_parallel(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )

    def label(self, text: str) -> None:
        """Label this version with its job step, so that a restarted job can skip that step."""
        files.create(self.spark, f"{self.folder}/{_LABEL}", text)

    def _revise(self, name: str, revision: Revision) -> DataFrame:
        df = revision.rows
        key_cols = revision.touched.columns
        if max_changed_rows := self._room_for_changes(name, df):
            keys = materialize(revision.touched.distinct())
            if keys.count() <= max_changed_rows:
                upserts = materialize(
                    df.join(keys, key_cols, "semi").select(*df.columns)
                )
                deletes = keys.join(upserts, key_cols, "anti")
                self.write(
                    changeset_name(name),
                    build_changeset(upserts, deletes, key_cols, self.number),
                )
                return self.read(name).select(*df.columns)
        return self.write(name, df)

    def _room_for_changes(self, name: str, df: DataFrame) -> int:
        """Return how many more changeset rows the table allows before it needs a full rewrite.

        Returns 0 if the job read the table from elsewhere or changed its schema, so an output
        folder's changesets never depend on another folder.
        """
        previous = self._earlier()
        if self.base is None or name not in previous or name not in self.base:
            return 0
        path, _, change_paths = location = previous.locate(name)
        if location != self.base.locate(name) or len(change_paths) >= MAX_CHANGE_SETS:
            return 0
        snapshot = self.spark.read.parquet(path)
        if dict(snapshot.dtypes) != dict(df.dtypes):
            return 0
        n_changeset_rows = (
            self.spark.read.parquet(*change_paths).count() if change_paths else 0
        )
        return max(int(MAX_CHANGED_SHARE * snapshot.count()) - n_changeset_rows, 0)

    def _earlier(self) -> TableResolver:
        published = reversed(list_versions(self.spark, self.folder.rpartition("/")[0]))
        return TableResolver(
            self.spark, [v.folder for v in published if v.number < self.number]
        )


def list_versions(spark: SparkSession, output_dir: str) -> list[Version]:
    """Return the published versions of an output folder, oldest first."""
    versions = []
    for commit_path in files.glob(spark, f"{output_dir}/{COMMITS}/[0-9]*"):
        root, _, number = commit_path.rsplit("/", 2)
        versions.append(
            Version(spark, int(number), f"{root}/{files.read_text(spark, commit_path)}")
        )
    return versions


def get_latest_version(spark: SparkSession, output_dir: str) -> Version:
    published = list_versions(spark, output_dir)
    if not published:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return published[-1]


def get_versions_by_label(spark: SparkSession, output_dir: str) -> dict[str, Version]:
    """Return the published versions that have a label, keyed by label."""
    return {
        files.read_text(spark, path): version
        for version in list_versions(spark, output_dir)
        if files.exists(spark, path := f"{version.folder}/{_LABEL}")
    }


def appended(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Return the union of the rows written to table ``name`` by all published versions."""
    paths = [
        table_path(version.folder, name) for version in list_versions(spark, output_dir)
    ]
    paths = [path for path in paths if files.exists(spark, path)]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


@contextmanager
def publishing(
    spark: SparkSession,
    output_dir: str | None,
    number: int | None = None,
    base: TableResolver | None = None,
) -> Iterator[Version]:
    """Open the next version, and commit it if the block exits without an error.

    Raises :class:`CommitConflictError` if the number is already committed, on entry or on exit. A
    job whose writes depend on what it read from the folder should use ``Database.publishing``.

    ``output_dir`` defaults to a new folder inside the shared folder. Tables materialized inside
    the block are deleted on exit; keep only the results of :meth:`Version.write`.
    """
    output_dir = files.qualify_path(
        spark, os.fspath(output_dir or new_scratch_path(spark, "output"))
    )
    if number is None:
        number = max(
            (version.number + 1 for version in list_versions(spark, output_dir)),
            default=0,
        )
    name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    commit_path = f"{output_dir}/{COMMITS}/{number:08d}"
    conflict = CommitConflictError(
        f"another writer has published version {number} in {output_dir}"
    )
    if files.exists(spark, commit_path):
        raise conflict
    with scratch_scope(spark):
        yield Version(spark, number, f"{output_dir}/{name}", base)
        files.create(spark, staged_path := f"{output_dir}/{name}/{_CLAIM}", name)
        if not files.commit_file_if_absent(spark, staged_path, commit_path):
            raise conflict


def publish_table(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish a version that holds a single table, and return that table."""
    with publishing(df.sparkSession, output_dir) as version:
        return version.write(name, df)
