"""Stream runner that publishes each micro-batch exactly once, atomically across its tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfroute.sources import files
from shelfroute.sources.changesets import (
    build_changeset,
    changeset_name,
    apply_changeset,
)
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.folders import TableResolver
from shelfroute.sources.history import History, TableLayout
from shelfroute.sources.publishing import Version, appended, publishing, list_versions
from shelfroute.sources.scratch import materialize, new_scratch_path, scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Marker file for a full snapshot. Later batches do not need to read any older version.
_REWRITTEN = "_REWRITTEN"


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction settings for a stream."""

    # If unset, one batch reads all available files. Desk decision streams always read them all.
    files_per_batch: int | None = None
    # Trigger interval, such as "1 minute". If set, the job runs until its query is stopped.
    interval: str | None = None
    # Keyed tables are fully rewritten every N batches. Other batches write only changed rows.
    batches_per_rewrite: int = 32


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamOutput:
    """The output directory of a streaming job. Batch n is published as version n."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        pacing: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ):
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "output")
        self.checkpoint = f"{self.folder}/_checkpoint"
        self.pacing = pacing
        # Versions since the last full snapshot (inclusive), newest first.
        self._recent: list[Version] = []
        for version in reversed(list_versions(spark, self.folder)):
            self._recent.append(version)
            if files.exists(spark, f"{version.folder}/{_REWRITTEN}"):
                break

    @property
    def last_version(self) -> Version | None:
        return self._recent[0] if self._recent else None

    @property
    def next_batch(self) -> int:
        return self.last_version.number + 1 if self.last_version else 0

    def was_interrupted(self) -> bool:
        """Return whether an interrupted run already checkpointed the next batch's offsets."""
        return files.exists(self.spark, f"{self.checkpoint}/offsets/{self.next_batch}")

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Version], object],
        *,
        once_by: str | None = None,
    ) -> None:
        """Write one version per batch with ``write_batch``, deduplicating on ``once_by`` if set.

        Spark replays a batch if it stopped before committing it. A replayed batch whose version is
        already published is skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                if once_by:
                    # Read even skipped batches so their IDs reach the state store. This also moves
                    # the batch out of the streaming session, where adaptive execution is disabled.
                    batch_df = materialize(batch_df, self.spark)
                if batch_id < self.next_batch:
                    return
                with publishing(self.spark, self.folder, batch_id) as version:
                    write_batch(batch_df, version)
                    if self._rewrites(version):
                        files.create(self.spark, f"{version.folder}/{_REWRITTEN}")
                self._recent = (
                    [version] if self._rewrites(version) else [version, *self._recent]
                )

        interval = self.pacing.interval
        query = self._start(
            (stream.dropDuplicates([once_by]) if once_by else stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Return the rows written to ``name`` across all published batches."""
        return appended(self.spark, self.folder, name, schema)

    def history(self, layout: TableLayout) -> History:
        """Return the current state of a history table that every batch publishes."""
        return self._published().history(layout)

    def derived(self, layout: TableLayout, df: DataFrame, source: str) -> History:
        """Return ``df``, derived from the files at ``source``, as a history table for key lookups.

        Publish the result in every batch under its layout name. The source is then read once and
        reread only when its files change.
        """
        layout = replace(
            layout, name=f"{layout.name}-{files.fingerprint_path(self.spark, source)}"
        )
        return self.history(layout) or History(self.spark, layout).plus(df)

    def over(self, db: Database) -> Database:
        """Return ``db`` overlaid with the batches published so far."""
        return Database(self.spark, [*self._published().folders, *db.data_dirs])

    def current(self, name: str, initial_df: DataFrame) -> DataFrame:
        """Return a keyed table's current state, or ``initial_df`` if it is not yet published."""
        published = self._published()
        return (
            published.read(name, initial_df.schema) if name in published else initial_df
        )

    def updated(
        self,
        version: Version,
        name: str,
        current_df: DataFrame,
        upserts: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Return the changeset or snapshot to write to apply ``upserts`` and ``deletes``."""
        changes = build_changeset(
            upserts.select(*current_df.columns), deletes, key, version.number
        )
        if not self._rewrites(version) and name in self._published():
            return {changeset_name(name): changes}
        return {name: apply_changeset(current_df, materialize(changes))}

    def _published(self) -> TableResolver:
        return TableResolver(self.spark, [version.folder for version in self._recent])

    def _rewrites(self, version: Version) -> bool:
        return version.number % self.pacing.batches_per_rewrite == 0

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, using the RocksDB state store unless the session sets a provider.

        The deduplication state holds every ID ever seen, which is too large for the JVM heap.
        """
        if self.spark.conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        self.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(STATE_STORE_SETTING)


def open_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None,
    pacing: StreamOptions,
) -> tuple[Database, StreamOutput]:
    """Open a stream's input and output, rejecting directories that would lose or duplicate rows."""
    db = Database(spark, data_dir)
    output = StreamOutput(spark, output_dir, pacing)
    if output.folder in db.data_dirs:
        raise ValueError(
            "a stream resumes by itself; leave its output out of the data folders"
        )
    if list_versions(spark, output.folder) and not files.exists(
        spark, output.checkpoint
    ):
        raise ValueError(
            f"{output.folder} has published versions but no stream checkpoint"
        )
    return db, output
