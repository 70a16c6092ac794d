"""Resolve a table from a list of folders, regardless of its storage format."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfroute.model import LOANS
from shelfroute.sources import files
from shelfroute.sources.changesets import changeset_name, apply_changeset
from shelfroute.sources.history import History, TableLayout, manifest_path
from shelfroute.sources.loans import CLOSED_LOANS, OPEN_LOANS, LoanStore

# The live database export and the load job use different names for the users table.
EXPORTED_USERS = "library_users"
_FILE_NAMES = dict.fromkeys((EXPORTED_USERS, "users"), (EXPORTED_USERS, "users"))
_MANIFEST_NAMES = {"loans": CLOSED_LOANS.name}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


class TableLocation(NamedTuple):
    """The latest full snapshot or manifest of a table, and any subsequent changesets."""

    path: str
    is_manifest: bool
    change_paths: tuple[str, ...]


class TableResolver:
    """Resolves tables across folders. The first folder containing a table takes precedence."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self.spark, self.folders = spark, folders
        self._locations: dict[str, TableLocation | None] = {}

    def __contains__(self, name: str) -> bool:
        if name not in self._locations:
            self._locations[name] = self._search(name)
        return self._locations[name] is not None

    def locate(self, name: str) -> TableLocation:
        if name not in self:
            raise FileNotFoundError(f"no table {name} in {', '.join(self.folders)}")
        return self._locations[name]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, applying the changesets streams have published since its last snapshot."""
        path, is_manifest, change_paths = self.locate(name)
        if is_manifest:
            return self._laid_out(name).read()
        snapshot = (
            self.spark.read.schema(schema) if schema else self.spark.read
        ).parquet(path)
        if not change_paths:
            return snapshot
        return apply_changeset(snapshot, self.spark.read.parquet(*change_paths))

    def history(self, layout: TableLayout) -> History:
        """Load a history table for modification, or an empty one if it does not exist.

        A plain Parquet table is converted to ``layout`` when it is written.
        """
        if layout.name not in self:
            return History(self.spark, layout)
        if self.locate(layout.name).is_manifest:
            return self._laid_out(layout.name)
        return History(self.spark, layout).plus(self.read(layout.name, layout.schema))

    def loans(self) -> LoanStore:
        """Load ``loans`` for modification, split into open and closed loans."""
        if self.locate("loans").is_manifest:
            return self._laid_out("loans")
        return LoanStore.of(self.read("loans", LOANS.schema))

    def _laid_out(self, name: str) -> History | LoanStore:
        history = History.from_manifest(self.spark, self.locate(name).path)
        return (
            LoanStore(self.read(OPEN_LOANS, LOANS.schema), history)
            if name == "loans"
            else history
        )

    def _search(self, name: str) -> TableLocation | None:
        file_names = _FILE_NAMES.get(name, (name,))
        change_paths = []
        for folder in self.folders:
            for file_name in file_names:
                if files.exists(self.spark, path := table_path(folder, file_name)):
                    return TableLocation(path, False, tuple(change_paths))
            path = manifest_path(folder, _MANIFEST_NAMES.get(name, name))
            if files.exists(self.spark, path):
                return TableLocation(path, True, ())
            for file_name in file_names:
                if files.exists(
                    self.spark, path := table_path(folder, changeset_name(file_name))
                ):
                    change_paths.append(path)
        return None
