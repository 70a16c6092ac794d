"""Time-partitioned history tables, laid out for efficient selective reads and updates.

Each table is written as Parquet, partitioned by period and sorted by day and key. A *manifest*
lists its files with their min/max ranges. A job reads only the files whose ranges overlap its
input rows, and publishes a manifest listing both the new and the unchanged files::

    v00000000-5be1d2c4/closed_loans.files/90a1c2d3/period=2025-02-01/part-00000.parquet
    v00000001-1f0c9a7e/closed_loans.files/77e0b9f1/period=2025-03-01/part-00000.parquet
    v00000001-1f0c9a7e/closed_loans.manifest.json
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    substring_index,
    trunc,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from shelfroute.functions.dates import to_day
from shelfroute.operators.joins import bloom_prefilter, union_all, anti_join_keys
from shelfroute.sources import files
from shelfroute.sources.scratch import empty_table, is_small

FILE_ROWS_SETTING = "spark.shelfroute.fileRows"
DEFAULT_FILE_ROWS = 4_000_000

# Within a day, keys are ordered by hash bucket. The bucket count caps the distinct positions that
# a lookup needs per day, regardless of its row count.
NUM_BUCKETS = 4096
# Number of similarly sized runs that triggers compaction, and the size ratio between tiers.
RUNS_PER_TIER = 4

_PERIOD_COL = "period"
_NULL_DAY_SENTINEL = -(2**31)


def manifest_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.manifest.json"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and its lookup columns: ``time`` (a date or timestamp) and ``key``.

    Files are partitioned by the day, week or month of ``time``, or of ``period_of`` if set.
    """

    name: str
    schema: StructType
    time: str
    key: str
    period: str = "day"
    period_of: str | None = None

    def period_start(self) -> Column:
        day = self._day(self.period_of or self.time)
        return day if self.period == "day" else trunc(day, self.period)

    def position(self) -> Column:
        """Return a numeric sort key that orders rows by day, then by the key's hash bucket."""
        day = coalesce(unix_date(self._day(self.time)), lit(_NULL_DAY_SENTINEL)).cast(
            "long"
        )
        key = col(self.key).cast(self.schema[self.key].dataType)
        return day * NUM_BUCKETS + pmod(xxhash64(key), lit(NUM_BUCKETS))

    def _day(self, column: str) -> Column:
        return (
            col(column)
            if self.schema[column].dataType == DateType()
            else to_day(column)
        )


class DataFile(NamedTuple):
    """A data file with its row count and min/max :meth:`TableLayout.position`."""

    path: str
    n_rows: int
    low: int
    high: int

    @property
    def run(self) -> str:
        """The parent folder, which identifies a run: the files one write added to one partition."""
        return self.path.rpartition("/")[0]


@dataclass(frozen=True)
class History:
    """A table's data ``files``, plus any pending (``loose``) rows that are not yet written.

    Instances are immutable. Transformations return a new table, which ``Version.write`` publishes.
    """

    spark: SparkSession
    layout: TableLayout
    files: tuple[DataFile, ...] = ()
    loose: tuple[DataFrame, ...] = ()

    @classmethod
    def from_manifest(cls, spark: SparkSession, path: str) -> History:
        manifest, root = json.loads(files.read_text(spark, path)), files.qualify_path(
            spark, path
        )
        root = root.rsplit("/", 2)[0]
        data_files = [
            DataFile(name if ":/" in name else f"{root}/{name}", *stats)
            for name, *stats in manifest.pop("files")
        ]
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        return cls(spark, TableLayout(**manifest), tuple(data_files))

    def __bool__(self) -> bool:
        return bool(self.files or self.loose)

    def read(self) -> DataFrame:
        stored = [self._scan(self.files)] if self.files else []
        return union_all(
            [*stored, *self.loose] or [empty_table(self.spark, self.layout.schema)]
        )

    def near(self, df: DataFrame, *, onwards: bool = False) -> History:
        """Prune to the files that may contain the keys of ``df`` on their respective days.

        With ``onwards``, also keep files that may contain those keys on later days.
        """
        if not self.files:
            return self
        position = col("position")
        lookup = df.select(self.layout.position().alias("position"))
        lookup = lookup.filter(position <= max(file.high for file in self.files))
        if onwards:
            lookup = lookup.groupBy(pmod(position, NUM_BUCKETS)).agg(
                F.min(position).alias("position")
            )
        else:
            lookup = lookup.filter(
                position >= min(file.low for file in self.files)
            ).distinct()
        positions = np.sort(lookup.toArrow()["position"].to_numpy())

        def may_contain_keys(file: DataFile) -> bool:
            if not onwards:
                return positions.searchsorted(file.low) < positions.searchsorted(
                    file.high, "right"
                )
            start = np.maximum(positions, file.low)
            return bool((start + (positions - start) % NUM_BUCKETS <= file.high).any())

        return replace(self, files=tuple(filter(may_contain_keys, self.files)))

    def apart_from(self, other: History) -> History:
        """Exclude the files and pending rows shared with another version or subset of the table."""
        pending = tuple(
            df
            for df in self.loose
            if all(df is not other_df for other_df in other.loose)
        )
        return replace(self._leaving(other.files), loose=pending)

    def plus(self, df: DataFrame) -> History:
        return replace(self, loose=(*self.loose, df.select(*self.layout.schema.names)))

    def without(self, keys: DataFrame) -> History:
        """Delete the rows matching ``keys``, which must have the layout's time and key columns."""
        return self._removing(
            self.near(keys).files,
            lambda df: bloom_prefilter(df, keys, keys.columns).join(
                keys, keys.columns, "semi"
            ),
            lambda df: anti_join_keys(df, keys),
        )

    def without_rows_where(self, condition: Column) -> History:
        return self._removing(
            self.files,
            lambda df: df.filter(condition),
            lambda df: df.filter(~condition.eqNullSafe(True)),
        )

    def compacted(self, *, fully: bool = False) -> History:
        """Apply size-tiered compaction to each partition, or merge all its runs if ``fully``.

        Tiering keeps both write amplification and the number of runs per partition logarithmic.
        """
        run_sizes = Counter()
        for file in self.files:
            run_sizes[file.run] += file.n_rows
        tiers = {
            run: (run.rpartition("/")[2], fully or _compaction_tier(n))
            for run, n in run_sizes.items()
        }
        n_runs = Counter(tiers.values())
        min_runs = 2 if fully else RUNS_PER_TIER
        to_compact = [
            file for file in self.files if n_runs[tiers[file.run]] >= min_runs
        ]
        return (
            self._leaving(to_compact).plus(self._scan(to_compact))
            if to_compact
            else self
        )

    def stored_in(self, folder: str) -> History:
        """Write the pending rows. Skewed keys are spread across as many files as needed."""
        if not self.loose:
            return self
        layout = self.layout
        position = self.layout.position()
        parent = f"{folder}/{layout.name}.files"
        path = f"{parent}/{uuid.uuid4().hex[:8]}"
        sort_cols = {
            _PERIOD_COL: layout.period_start(),
            "_position": position,
            "_spread": xxhash64(*layout.schema.names),
        }
        df = union_all(self.loose)
        # Small inputs can skip the sampling and shuffle of range partitioning.
        is_small_write = is_small(df)
        df = (
            df.coalesce(1)
            if is_small_write
            else df.repartitionByRange(*sort_cols.values())
        )
        # Add the hash columns after the shuffle, because they would not compress in it.
        df = (
            df.withColumns(sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("_position", "_spread")
        )
        max_rows_per_file = self.spark.conf.get(
            FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)
        )
        writer = df.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
            _PERIOD_COL
        )
        writer.parquet(path, compression=files.get_parquet_codec(self.spark))

        reader = self.spark.read.schema(layout.schema).option(
            "recursiveFileLookup", True
        )
        written = reader.parquet(path).select(_file_path_suffix().alias("file"), "*")
        written = written.coalesce(1) if is_small_write else written
        # One row per file.
        file_stats = written.groupBy("file").agg(
            count("*"), F.min(position), F.max(position)
        )
        added = [
            DataFile(f"{parent}/{suffix}", *stats)
            for suffix, *stats in file_stats.collect()
        ]
        return replace(self, files=(*self.files, *sorted(added)), loose=())

    def published_in(self, folder: str) -> History:
        """Write the pending rows and manifest. Relative paths let the output folder be moved."""
        stored = self.stored_in(folder)
        root = folder.rpartition("/")[0]
        entries = [
            [path.removeprefix(f"{root}/"), *stats] for path, *stats in stored.files
        ]
        manifest = vars(self.layout) | {
            "schema": self.layout.schema.jsonValue(),
            "files": entries,
        }
        files.create(
            self.spark, manifest_path(folder, self.layout.name), json.dumps(manifest)
        )
        return stored

    def _removing(
        self,
        candidates: Collection[DataFile],
        select_deleted: Callable[[DataFrame], DataFrame],
        select_retained: Callable[[DataFrame], DataFrame],
    ) -> History:
        """Delete rows using copy-on-write, rewriting only the files that contain a deleted row."""
        matched_files = []
        if candidates:
            deleted = select_deleted(
                self._scan(candidates).withColumn("_file", _file_path_suffix())
            )
            suffixes = {
                suffix for (suffix,) in deleted.select("_file").distinct().collect()
            }
            matched_files = [
                file
                for file in candidates
                if "/".join(file.path.split("/")[-3:]) in suffixes
            ]
        affected = replace(self, files=tuple(matched_files))
        return (
            self.apart_from(affected).plus(select_retained(affected.read()))
            if affected
            else self
        )

    def _leaving(self, excluded: Iterable[DataFile]) -> History:
        excluded = set(excluded)
        return replace(
            self, files=tuple(file for file in self.files if file not in excluded)
        )

    def _scan(self, data_files: Iterable[DataFile]) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet(
            *[file.path for file in data_files]
        )


def _compaction_tier(n_rows: int) -> int:
    return (
        0 if n_rows < RUNS_PER_TIER else 1 + _compaction_tier(n_rows // RUNS_PER_TIER)
    )


def _file_path_suffix() -> Column:
    """Return the write ID, partition and name of a row's file, none of which needs escaping."""
    return substring_index("_metadata.file_path", "/", -3)
