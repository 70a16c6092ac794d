"""Merge-on-read changesets: publish only the changed rows instead of rewriting a table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

# Compaction thresholds: a table is fully rewritten before its changesets exceed this count or
# fraction of its rows. This keeps merge-on-read cheap and amortizes rewrites over small commits.
MAX_CHANGE_SETS = 16
MAX_CHANGED_SHARE = 0.2


class Revision(NamedTuple):
    """All ``rows`` of a keyed table's next version, and the inserted, deleted or updated keys.

    ``touched`` has only the key columns and may contain duplicate or unchanged keys. Both
    DataFrames are lazy, so a writer computes only what it stores.
    """

    rows: DataFrame
    touched: DataFrame


def changeset_name(table: str) -> str:
    return f"{table}.changes"


def build_changeset(
    upserts: DataFrame, deletes: DataFrame | None, key: Sequence[str], version: int
) -> DataFrame:
    """Build one change record per ``key``, with its new ``row`` or null for a delete."""
    changes = upserts.select(
        struct(*key).alias("key"), struct(*upserts.columns).alias("row")
    )
    if deletes is not None:
        tombstones = deletes.select(struct(*key).alias("key"))
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    return changes.withColumn("version", lit(version).cast("long"))


def apply_changeset(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change for each key to ``snapshot``. Key matching is null-safe."""
    keyed = snapshot.withColumn("key", struct(*changes.schema["key"].dataType.names))
    latest_changes = changes.groupBy("key").agg(max_by("row", "version").alias("row"))
    return (
        keyed.join(changes.select("key"), "key", "left_anti")
        .drop("key")
        .unionByName(latest_changes.filter(col("row").isNotNull()).select("row.*"))
    )
