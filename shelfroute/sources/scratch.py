"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructType

from shelfroute.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_BYTES = 8 << 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shelfroute-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, optionally reading it back in another session.

    Writing to Parquet is preferred to ``checkpoint()`` because it allows downstream column pruning
    and gives Spark accurate size statistics for join planning.
    """
    spark = spark or df.sparkSession
    path = f"{_scope.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=files.get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and collect aggregate metrics in the same Spark job."""
    observation = Observation()
    metrics = [expr.alias(name) for name, expr in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), Row(**observation.get)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high after joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether :func:`estimated_bytes` is at most ``SMALL_TABLE_BYTES``."""
    return estimated_bytes(df) <= SMALL_TABLE_BYTES


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
