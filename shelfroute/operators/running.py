"""Running aggregates per key that avoid sorting a hot key in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfroute.operators.joins import JoinKey, key_columns, lookup, union_all
from shelfroute.sources.scratch import materialize

CHUNK_ROWS_SETTING = "spark.shelfroute.pieceRows"
DEFAULT_CHUNK_ROWS = 200_000

CHUNK_COL = "piece"
_CHUNK_ID_COL = "_piece"
_CARRY_COL = "_carried"
_KEY_HASH_COL = "_key_hash"

# An aggregate function and its input. It must be able to merge partial results: sum, min or max.
Aggregate = tuple[Callable[[str], Column], Column]


def get_max_chunk_rows(spark: SparkSession) -> int:
    """Return the number of rows per key above which the key is split into chunks."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def split_hot_keys(
    df: DataFrame,
    key: JoinKey,
    order_by: Sequence[Column | str],
    chunk_col: str = CHUNK_COL,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (``None`` if there are none).

    Hot rows get a chunk ID in ``chunk_col`` that increases with ``order_by`` and splits each key
    into ranges of about :func:`get_max_chunk_rows` rows. They are materialized because the range
    boundaries are sampled and must not change when a task is retried.
    """
    key_cols = key_columns(key)
    max_chunk_rows = get_max_chunk_rows(df.sparkSession)
    # A regular key whose hash collides with a hot key is chunked too, which is harmless.
    hashed = df.withColumn(_KEY_HASH_COL, xxhash64(*key_cols))
    hot_key_counts = (
        hashed.groupBy(_KEY_HASH_COL).count().filter(col("count") > max_chunk_rows)
    )
    n_hot_rows = hot_key_counts.agg(F.sum("count")).first()[0]
    if not n_hot_rows:
        return df, None
    hot_keys = materialize(hot_key_counts.select(_KEY_HASH_COL))
    regular_rows, hot_rows = (
        lookup(hashed, hot_keys, _KEY_HASH_COL, how).drop(_KEY_HASH_COL)
        for how in ("anti", "semi")
    )
    chunks = hot_rows.repartitionByRange(
        math.ceil(n_hot_rows / max_chunk_rows), *key_cols, *order_by
    )
    return regular_rows, materialize(chunks.withColumn(chunk_col, spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    key: JoinKey,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
    *,
    inclusive: bool = False,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, ordered by ``order_by``.

    With ``inclusive``, the window also covers the current row and its ties. Detecting hot keys
    costs an extra scan of the key columns; pass ``may_be_hot=False`` if there are known to be none.

    Regular keys use a single window. Hot keys are split into chunks, each starting with an extra
    carry-over row that holds the aggregates of all preceding chunks.
    """
    key_cols = key_columns(key)
    regular_rows, hot_rows = (
        split_hot_keys(df, key_cols, order_by, _CHUNK_ID_COL)
        if may_be_hot
        else (df, None)
    )
    window = Window.partitionBy(*key_cols).orderBy(*order_by)
    result = _apply_window_aggregates(
        _with_aggregate_inputs(regular_rows, aggregates), window, aggregates, inclusive
    )
    if hot_rows is None:
        return result
    hot_rows = with_chunked_running_aggregates(
        hot_rows, key_cols, order_by, aggregates, inclusive, _CHUNK_ID_COL
    )
    return result.unionByName(hot_rows.drop(_CHUNK_ID_COL))


def with_chunked_running_aggregates(
    df: DataFrame,
    key: JoinKey,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
    inclusive: bool = False,
    chunk_col: str = CHUNK_COL,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, given a ``chunk_col`` that increases with ``order_by``."""
    key_cols = key_columns(key)
    df = _with_aggregate_inputs(df, aggregates)
    chunk_totals = df.groupBy(*key_cols, chunk_col).agg(
        *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
    )
    carry_rows = _apply_window_aggregates(
        chunk_totals,
        Window.partitionBy(*key_cols).orderBy(chunk_col),
        aggregates,
        False,
    )
    chunks = union_all([df, carry_rows.withColumn(_CARRY_COL, lit(True))])
    chunk_window = Window.partitionBy(*key_cols, chunk_col).orderBy(
        desc_nulls_last(_CARRY_COL), *order_by
    )
    aggregated = _apply_window_aggregates(chunks, chunk_window, aggregates, inclusive)
    return aggregated.filter(col(_CARRY_COL).isNull()).drop(_CARRY_COL)


def with_row_numbers(
    df: DataFrame, key: JoinKey, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per key as ``place``. ``order_by`` must not produce ties."""
    return with_running_aggregates(
        df, key, order_by, {"place": (F.sum, lit(1))}, inclusive=True
    )


def _with_aggregate_inputs(
    df: DataFrame, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    return df.withColumns({name: value for name, (_, value) in aggregates.items()})


def _apply_window_aggregates(
    df: DataFrame,
    window: WindowSpec,
    aggregates: Mapping[str, Aggregate],
    inclusive: bool,
) -> DataFrame:
    frame = window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: agg_func(name).over(frame) for name, (agg_func, _) in aggregates.items()}
    )
