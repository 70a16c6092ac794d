"""Apply a log of deletes and key updates, each of which targets one row by its primary key."""

from __future__ import annotations

from collections.abc import MutableMapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from shelfroute.functions.choices import any_of, first_matching_label
from shelfroute.model import DATE, TABLES, Table, get_child_tables
from shelfroute.operators.cascades import delete_cascading, judge_deletes
from shelfroute.operators.constraints import BROKEN_RULES_COLUMN
from shelfroute.operators.joins import lookup, bloom_prefilter, union_all
from shelfroute.operators.writes import OLD_KEY, apply_writes, validate_writes
from shelfroute.plans.loading.library import enforce_rules
from shelfroute.plans.loading.normalise import staging
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.parallel import PendingTables, run_in_parallel
from shelfroute.sources.scratch import materialize

DELETE, REKEY = "delete", "rekey"

Tables = MutableMapping[str, DataFrame]


def apply_key_edits(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds, apply the ``key_edits`` log, and return the outcome of every edit.

    Child tables are edited before their parents, so deleting a row and its dependents works
    regardless of edit id order. Within a table, deletes run before rekeys. If several edits of the
    same kind target a row, the lowest id takes precedence and the others are ``superseded``.

    A delete cascades, or is ``blocked`` if it would orphan a row. A rekey is ``blocked`` if the row
    is referenced, ``duplicate_key`` if the new key already exists, and ``breaks_rule`` if the key
    is too long, has no parent or is assigned twice. An edit can also be ``malformed``, or its row
    ``not_found``. Publishes ``key_edit_outcomes`` and all fifteen tables.
    """
    db = Database(spark, data_dir)
    with db.publishing(output_dir) as version:
        edits = materialize(db["key_edits"].distinct())
        with staging(db) as staged:
            tables, _ = enforce_rules(spark, staged, lambda _, df: materialize(df))

        report = edits.join(_apply_all_edits(edits, tables), "edit_id", "left")
        report = report.select("edit_id", "table_name", "kind", "outcome")
        report = report.fillna("malformed", "outcome")
        return version.write_all({**tables, "key_edit_outcomes": report})[
            "key_edit_outcomes"
        ]


def _apply_all_edits(edits: DataFrame, tables: Tables) -> DataFrame:
    """Edit child tables before their parents, processing independent tables in parallel."""
    children_first = list(reversed(TABLES.values()))
    supported_edits = edits.filter(
        col("table_name").isin(*TABLES) & col("kind").isin(*_STEPS)
    )
    # Safe to collect: at most two rows per table.
    requested_ops = set(
        map(tuple, supported_edits.select("table_name", "kind").distinct().collect())
    )
    empty_outcomes = edits.selectExpr("edit_id", "'' AS outcome").limit(0)

    def edit_table(name: str) -> DataFrame:
        table = TABLES[name]
        for earlier in children_first[: children_first.index(table)]:
            if _get_affected_tables(earlier) & _get_related_tables(
                table
            ) or _get_affected_tables(table) & _get_related_tables(earlier):
                outcomes.wait_for(earlier.name)
        kinds = [kind for kind in _STEPS if (name, kind) in requested_ops]
        return union_all(
            [
                empty_outcomes,
                *(_apply_table_edits(edits, kind, table, tables) for kind in kinds),
            ]
        )

    with PendingTables(edits.sparkSession) as outcomes:
        outcomes.start(reversed(TABLES), edit_table)
    return union_all(outcomes.values())


def _get_affected_tables(table: Table) -> set[Table]:
    """Return ``table`` and every table its edits can cascade to."""
    return {table}.union(
        *(
            _get_affected_tables(child)
            for child, fk in get_child_tables(table)
            if fk.cascades
        )
    )


def _get_related_tables(table: Table) -> set[Table]:
    children = {
        child
        for affected in _get_affected_tables(table)
        for child, _ in get_child_tables(affected)
    }
    return {table, *children, *(fk.parent for fk in table.foreign_keys)}


def _parse_valid_edits(edits: DataFrame, table: Table, kind: str) -> DataFrame:
    """Return the well-formed edits of ``kind`` for ``table``, with keys parsed to typed structs."""
    is_valid = isnotnull(OLD_KEY) if kind == DELETE else col(OLD_KEY) != col("new_key")
    return (
        edits.filter((col("table_name") == table.name) & (col("kind") == kind))
        .withColumns(
            {
                OLD_KEY: _parse_key("row_key", table),
                "new_key": _parse_key("new_key", table),
            }
        )
        .filter(is_valid)
        .select("edit_id", OLD_KEY, "new_key")
    )


def _parse_key(column: str, table: Table) -> Column:
    """Parse a string array into a key struct, or null if it is malformed.

    The array must have one non-empty string per key column, with dates formatted as YYYY-MM-DD.
    """
    parts = []
    for index, name in enumerate(table.key):
        part = nullif(get(column, index), lit(""))
        if table.schema[name].dataType == DATE:
            part = when(part.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), part.try_cast(DATE))
        parts.append(part.alias(name))
    is_malformed = (size(column) != len(parts)) | any_of(map(isnull, parts))
    return when(~is_malformed, struct(*parts))


def _apply_table_edits(
    edits: DataFrame, kind: str, table: Table, tables: Tables
) -> DataFrame:
    """Apply the first edit per key to ``tables`` in place, and return every edit's outcome."""
    edits = materialize(_parse_valid_edits(edits, table, kind))
    first_edits = edits.groupBy(OLD_KEY).agg(
        F.min("edit_id").alias("first_id"),
        min_by("new_key", "edit_id").alias("new_key"),
    )
    candidates = bloom_prefilter(
        tables[table.name], edits.select(f"{OLD_KEY}.*"), table.key
    )
    rows = candidates.withColumn(OLD_KEY, struct(*table.key)).join(first_edits, OLD_KEY)
    row_outcomes, changed = _STEPS[kind](rows, table, tables)
    tables.update(
        run_in_parallel(
            edits.sparkSession, changed, lambda name: materialize(changed[name])
        )
    )
    outcome = first_matching_label(
        {
            "not_found": isnull("outcome"),
            "superseded": col("edit_id") != col("first_id"),
        },
        otherwise=col("outcome"),
    )
    edit_outcomes = lookup(
        edits, row_outcomes.select(OLD_KEY, "first_id", "outcome"), OLD_KEY
    )
    return materialize(edit_outcomes.select("edit_id", outcome.alias("outcome")))


def _delete_rows(
    rows: DataFrame, table: Table, tables: Tables
) -> tuple[DataFrame, Tables]:
    matched_keys = materialize(rows.select(OLD_KEY, "first_id")).select(
        f"{OLD_KEY}.*", "*"
    )
    checked_deletes = judge_deletes(tables, table, matched_keys)
    outcome = when(col("blocked"), "blocked").otherwise("deleted")
    outcomes = materialize(checked_deletes.withColumn("outcome", outcome))
    return outcomes, delete_cascading(tables, table, outcomes.filter("NOT blocked"))


def _rekey_rows(
    rows: DataFrame, table: Table, tables: Tables
) -> tuple[DataFrame, Tables]:
    rekeyed = rows.withColumns({name: col("new_key")[name] for name in table.key})
    rekeyed = rekeyed.withColumn(BROKEN_RULES_COLUMN, array().cast("array<string>"))
    outcomes = validate_writes(tables, table, rekeyed, may_rekey=True)
    return outcomes, {table.name: apply_writes(tables[table.name], table, outcomes)}


_STEPS = {DELETE: _delete_rows, REKEY: _rekey_rows}
