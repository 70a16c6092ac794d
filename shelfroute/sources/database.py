"""Read feeds, stored tables and logs from a data directory using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfroute.model import (
    BOOKS,
    DATE,
    LONG,
    POSTS,
    TABLES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from shelfroute.operators.differences import diff_rows, compute_row_digests
from shelfroute.operators.joins import filter_by_keys
from shelfroute.sources import files
from shelfroute.sources.feeds import FEEDS
from shelfroute.sources.folders import TableResolver
from shelfroute.sources.publishing import Version, publishing, list_versions

DataDir = str | os.PathLike | Sequence[str | os.PathLike]

# A log may deliver a row late or more than once; rows with the same id are identical.
LOG_SCHEMAS = {
    "desk_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        kind=TEXT,
        user_id=TEXT,
        signature=TEXT,
        isbn=TEXT,
        pickup_date=DATE,
    ),
    "new_posts": StructType([StructField("submission_id", LONG), *POSTS.schema]),
    "copy_changes": build_schema(
        change_id=LONG,
        changed_at=TIMESTAMP,
        signature=TEXT,
        copy_condition=TEXT,
        remarks=TEXT,
    ),
    "key_edits": build_schema(
        edit_id=LONG,
        table_name=TEXT,
        kind=TEXT,
        row_key=ArrayType(TEXT),
        new_key=ArrayType(TEXT),
    ),
}

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    **{table.name: table.schema for table in TABLES.values()},
    **LOG_SCHEMAS,
}

# ``books`` may have an added ``read_count`` column, which jobs must preserve when rewriting it.
BOOKS_WITH_READ_COUNT_SCHEMA = BOOKS.schema.add("read_count", LONG)


class Database(TableResolver):
    """The tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

    A job's output directory is also a data directory: each table is read from the latest version
    that contains it. With several directories, earlier ones take precedence, so
    ``[output_dir, data_dir]`` gives the state after a job. Only versions published before this
    object was created are visible. ``as_of`` limits the first directory to versions up to and
    including that number.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, as_of: int | None = None
    ):
        is_single = isinstance(data_dir, (str, os.PathLike))
        self.data_dirs = [
            os.fspath(path) for path in ([data_dir] if is_single else data_dir)
        ]
        self._next_numbers: dict[str, int] = {}
        search_paths = []
        for root in dict.fromkeys(
            files.qualify_path(spark, path) for path in self.data_dirs
        ):
            versions = list_versions(spark, root)
            if as_of is not None and not search_paths:
                versions = [version for version in versions if version.number <= as_of]
            self._next_numbers[root] = versions[-1].number + 1 if versions else 0
            search_paths += [*(version.folder for version in reversed(versions)), root]
        super().__init__(spark, search_paths)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, self.schema(name))

    def schema(self, name: str) -> StructType:
        """Return a table's schema, even if the table is absent, without listing history files."""
        has_counter = (
            name == "books" and name in self and "read_count" in self.read(name).columns
        )
        return BOOKS_WITH_READ_COUNT_SCHEMA if has_counter else SCHEMAS[name]

    def under(self, overlay_dir: str) -> Database:
        """Reopen this database at its latest versions, with ``overlay_dir`` taking precedence."""
        return Database(self.spark, [overlay_dir, *self.data_dirs])

    def publishing(self, output_dir: str | None) -> AbstractContextManager[Version]:
        """Open the version after the last one that this database has seen in ``output_dir``.

        Uses optimistic concurrency: if another writer has published there since, the data read is
        stale and the commit fails.
        """
        root = output_dir and files.qualify_path(self.spark, os.fspath(output_dir))
        return publishing(
            self.spark, output_dir, self._next_numbers.get(root), base=self
        )

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table, using its manifest, if any, to prune files that cannot match ``keys``."""
        if not self.locate(name).is_manifest:
            return self[name]
        return self._laid_out(name).near(keys).read()

    def by_key(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a table whose primary key is in ``keys``."""
        return filter_by_keys(self.near(name, keys), keys, TABLES[name].key)

    def changes_since(
        self, base: Database, name: str, *, by_digest: bool = False
    ) -> DataFrame:
        """Compare a table with its earlier version in ``base`` using :func:`diff_rows`.

        With ``by_digest``, compare the output of :func:`compute_row_digests` instead of full rows.
        History files shared by both versions are skipped. If both versions build on the same full
        snapshot, only the keys in the changesets between them are compared.
        """
        new_location = self.locate(name)
        old_location = base.locate(name)
        key = TABLES[name].key

        def prepare(df: DataFrame) -> DataFrame:
            return compute_row_digests(df, self.schema(name), key) if by_digest else df

        if new_location == old_location:
            before = after = prepare(self[name].limit(0))
        elif new_location.is_manifest and old_location.is_manifest:
            old = base._laid_out(name)
            new = self._laid_out(name)
            before, after = map(
                prepare, (old.apart_from(new).read(), new.apart_from(old).read())
            )
        elif new_location.path == old_location.path:
            changeset_paths = set(new_location.change_paths) ^ set(
                old_location.change_paths
            )
            keys = self.spark.read.parquet(*changeset_paths).select("key.*")
            before, after = (
                filter_by_keys(prepare(db[name]), keys, key) for db in (base, self)
            )
        else:
            before = prepare(base[name])
            after = prepare(self[name])
        return diff_rows(before, after, key)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of the files that arrive in its directory."""
        path, is_manifest, change_paths = self.locate(name)
        if is_manifest or change_paths:
            raise ValueError(
                f"{name} is kept by jobs; a stream needs a folder of delivered files"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(self.spark, path):
            # The file source accepts directories and glob patterns, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def create_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        for name in SCHEMAS:
            if name in self:
                self[name].createOrReplaceTempView(name)
