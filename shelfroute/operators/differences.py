"""Row-level diffs between two versions of a keyed table, and three-way merges of those diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfroute.functions.choices import first_matching_label


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each changed key (null-safe) with its ``old`` and ``new`` row, null where absent."""
    row = struct(*after.columns)
    before = before.unionByName(after.limit(0), allowMissingColumns=True)
    joined = before.select(*key, row.alias("old")).join(
        after.select(*key, row.alias("new")), list(key), "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new")))


def compute_row_digests(
    df: DataFrame, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Return each row's key and a 64-bit ``digest`` of its non-key columns.

    Digests allow change detection without shuffling the values. Missing columns count as null.
    """
    existing_columns = set(df.columns)
    values = [
        (col(field.name) if field.name in existing_columns else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if field.name not in key
    ]
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving to the next column.
    return df.select(
        *key, xxhash64(array(*map(isnull, values)), *values).alias("digest")
    )


def change_type() -> Column:
    """Classify a row from :func:`diff_rows` as inserted, deleted or updated."""
    return first_matching_label(
        {"inserted": isnull("old"), "deleted": isnull("new")}, "updated"
    )


def merge_diffs(theirs: DataFrame, ours: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge two :func:`diff_rows` results with a common base, where ``theirs`` is already committed.

    ``outcome`` is ``theirs`` or ``ours`` if only that side changed the row, ``agreed`` if both
    produced the same row, and ``conflict`` otherwise. Each key has a ``base_row``, ``their_row``,
    ``our_row`` and ``merged_row``. The merged row is ours only if their side made no change.
    """
    their_diff, our_diff = col("they"), col("we")
    joined = theirs.select(*key, struct("old", "new").alias("they")).join(
        ours.select(*key, struct("old", "new").alias("we")), list(key), "full"
    )
    base = coalesce(their_diff.old, our_diff.old)
    outcomes = {
        "theirs": our_diff.isNull(),
        "ours": their_diff.isNull(),
        "agreed": their_diff.new.eqNullSafe(our_diff.new),
    }
    return joined.select(
        *key,
        first_matching_label(outcomes, "conflict").alias("outcome"),
        base.alias("base_row"),
        when(their_diff.isNull(), base).otherwise(their_diff.new).alias("their_row"),
        when(our_diff.isNull(), base).otherwise(our_diff.new).alias("our_row"),
        when(their_diff.isNull(), our_diff.new)
        .otherwise(their_diff.new)
        .alias("merged_row"),
    )
