"""Ad hoc inserts, updates and deletes on any of the fifteen tables.

Each selected row is accepted or rejected individually, and all constraints hold after every edit.
For stored loans and posts, only files containing an edited row are rewritten. For other tables
already in the output directory, only the edited rows are written, unless a cascade affects them.
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from shelfroute.functions.choices import all_matching_labels
from shelfroute.functions.dates import day_start
from shelfroute.functions.lending import is_newly_deteriorated
from shelfroute.model import COPIES, LOANS, POSTS, TABLES, Table
from shelfroute.operators.cascades import delete_cascading, judge_deletes
from shelfroute.operators.constraints import BROKEN_RULES_COLUMN, conform_to_schema
from shelfroute.operators.joins import union_all
from shelfroute.operators.writes import (
    ACCEPTED_OUTCOMES,
    OLD_KEY,
    apply_writes,
    validate_writes,
)
from shelfroute.plans.changes.posts import gate, lacks_text
from shelfroute.plans.changes.read_counts import (
    build_read_count_updates,
    with_default_read_count,
)
from shelfroute.plans.loading.library import enforce_rules
from shelfroute.plans.loading.normalise import staging, extract_timetable_parent_keys
from shelfroute.policy import EXPORT_DAY
from shelfroute.sources.changesets import Revision
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.history import History
from shelfroute.sources.loans import POST_HISTORY, LoanStore
from shelfroute.sources.parallel import run_in_parallel
from shelfroute.sources.publishing import Version, publishing
from shelfroute.sources.scratch import materialize

Tables = Mapping[str, DataFrame]


class EditResult(NamedTuple):
    """An edit's report, the updated ``tables``, and the target's added rows and removed keys.

    ``touched`` holds the keys that may have changed, for the tables where those keys are known.
    """

    report: DataFrame
    tables: Tables
    added: DataFrame | None
    removed: DataFrame | None
    touched: Tables


@dataclass(frozen=True)
class Insert:
    """Insert the result of a SQL query that references tables by placeholder, e.g. ``{copies}``.

    Omitted columns use their defaults. Posts must also pass the ``gate`` checks, and loans
    increment the books' read counts where present.
    """

    table: str
    query: str

    def apply(self, tables: Tables, today: date) -> EditResult:
        target = TABLES[self.table]
        stored = tables[self.table]
        query_tables = {
            name: tables[name]
            for _, name, _, _ in Formatter().parse(self.query)
            if name
        }
        source = stored.sparkSession.sql(self.query, **query_tables)
        _require_columns(target, source.columns)
        rows = _cast_to_stored_schema(
            stored, target, with_default_read_count(conform_to_schema(source, target))
        )
        null_key = when(lit(False), struct(*target.key))
        outcomes = validate_writes(tables, target, rows.withColumn(OLD_KEY, null_key))
        if target is POSTS:
            checked_posts = gate(
                outcomes.withColumnRenamed("outcome", "by_rules"), tables["users"]
            )
            rejection_reason = nullif(col("outcome"), lit("passed"))
            outcomes = checked_posts.withColumn(
                "outcome", coalesce(rejection_reason, "by_rules")
            )
        outcomes = materialize(outcomes)

        changed = {self.table: apply_writes(stored, target, outcomes)}
        inserted = outcomes.filter(col("outcome") == "inserted")
        affected_keys = {self.table: inserted.select(*target.key)}
        if target is LOANS:
            for name, revision in build_read_count_updates(tables, inserted).items():
                changed[name], affected_keys[name] = revision
        return EditResult(
            _build_write_report(outcomes, target),
            changed,
            inserted,
            None,
            affected_keys,
        )


@dataclass(frozen=True)
class Update:
    """Update columns, including key columns, on the rows matching ``where``.

    The condition and values are SQL expressions evaluated against the original row. A copy that
    becomes deteriorated is deregistered as of today.
    """

    table: str
    where: str
    set: Mapping[str, str]

    def apply(self, tables: Tables, today: date) -> EditResult:
        target = TABLES[self.table]
        stored = tables[self.table]
        _require_columns(target, self.set)
        old_values = {OLD_KEY: struct(*target.key), "old": struct(*stored.columns)}
        new_values = {name: expr(value) for name, value in self.set.items()}
        rows = stored.filter(self.where).withColumns(old_values).withColumns(new_values)
        if target is COPIES:
            deregistered_at = when(
                is_newly_deteriorated("old.copy_condition"), day_start(lit(today))
            )
            rows = rows.withColumn(
                "deregistered", coalesce(deregistered_at, "deregistered")
            )
        rows = _cast_to_stored_schema(stored, target, rows, OLD_KEY)
        may_rekey = any(name in target.key for name in self.set)
        outcomes = materialize(
            validate_writes(tables, target, rows, may_rekey=may_rekey)
        )
        changed = {self.table: apply_writes(stored, target, outcomes)}
        updated = outcomes.filter(col("outcome").isin(*ACCEPTED_OUTCOMES))
        old_keys = updated.select(f"{OLD_KEY}.*")
        affected_keys = {self.table: old_keys.unionByName(updated.select(*target.key))}
        return EditResult(
            _build_write_report(outcomes, target),
            changed,
            updated,
            old_keys,
            affected_keys,
        )


@dataclass(frozen=True)
class Delete:
    """Delete the rows matching the SQL condition ``where`` and apply cascading deletes."""

    table: str
    where: str

    def apply(self, tables: Tables, today: date) -> EditResult:
        target = TABLES[self.table]
        matched_keys = tables[self.table].filter(self.where).select(*target.key)
        outcomes = materialize(judge_deletes(tables, target, matched_keys))
        dependent_counts = [
            when(col(name) > 0, format_string(f"{name}=%d", name))
            for name in outcomes.drop(*target.key, "blocked").columns
        ]
        report = outcomes.select(
            to_json(struct(*target.key)).alias(OLD_KEY),
            lit(None).cast("string").alias("new_key"),
            when(col("blocked"), "blocked").otherwise("deleted").alias("outcome"),
            concat_ws(", ", *dependent_counts).alias("detail"),
        )
        deleted_keys = outcomes.filter(~col("blocked")).select(*target.key)
        changed = delete_cascading(tables, target, deleted_keys)
        return EditResult(
            report, changed, None, deleted_keys, {self.table: deleted_keys}
        )


Edit = Insert | Update | Delete


def edit_tables(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    edits: Sequence[Edit],
    today: date = EXPORT_DAY,
) -> DataFrame:
    """Apply edits in order, rejecting changes that would violate a constraint or orphan a row.

    If ``municipalities`` and ``services`` are not stored, the foreign keys of users and loans are
    checked against the timetable. Publishes the changed tables and returns the outcome for each
    selected row.
    """
    db = Database(spark, data_dir)
    if missing_tables := [edit.table for edit in edits if edit.table not in db]:
        raise FileNotFoundError(f"no table {missing_tables[0]} to edit")
    fallback_parents = (
        extract_timetable_parent_keys(db["raw_busstops"])
        if "raw_busstops" in db
        else {}
    )
    tables = ChainMap(
        {}, {name: df for name, df in fallback_parents.items() if name not in db}, db
    )
    histories = (
        {"loans": db.loans(), "posts": db.history(POST_HISTORY)}
        if "loans" in db
        else {}
    )
    with db.publishing(output_dir) as version:
        return _edit_and_write(tables, histories, edits, today, version)


def load_and_edit_tables(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    edits: Sequence[Edit],
    today: date = EXPORT_DAY,
) -> DataFrame:
    """Load the valid rows from the feeds, apply the edits, and publish all fifteen tables."""
    with publishing(spark, output_dir) as version:
        with staging(Database(spark, data_dir)) as staged:
            valid_tables, _ = enforce_rules(
                spark, staged, lambda _, df: materialize(df)
            )
        return _edit_and_write(ChainMap(valid_tables), {}, edits, today, version)


def _edit_and_write(
    tables: ChainMap,
    histories: dict[str, LoanStore | History],
    edits: Sequence[Edit],
    today: date,
    version: Version,
) -> DataFrame:
    """Apply the edits into the first mapping of ``tables``, then write every table in it.

    ``histories`` are updated incrementally with only the added and removed rows. A post shares its
    loan's key, so a cascading delete removes the same keys from both.
    """
    if not edits:
        raise ValueError("no edits were given")
    reports, keys_by_table = [], defaultdict(list)
    for step, edit in enumerate(edits, 1):
        report, changed, added, removed, affected_keys = edit.apply(tables, today)
        for name in changed.keys() - histories.keys():
            keys_by_table[name].append(affected_keys.get(name))
        for name in changed.keys() & histories.keys():
            retained = (
                histories[name] if removed is None else histories[name].without(removed)
            )
            histories[name] = retained if added is None else retained.plus(added)
            tables[name] = histories[name].read()
        snapshots = {name: df for name, df in changed.items() if name not in histories}
        tables.update(
            snapshots
            if step == len(edits)
            else _materialize_all(version.spark, snapshots)
        )
        step_columns = lit(step).alias("step_number"), lit(edit.table).alias(
            "table_name"
        )
        reports.append(report.select(*step_columns, "*"))
    outputs = {name: histories.get(name, df) for name, df in tables.maps[0].items()}
    for name, key_dfs in keys_by_table.items():
        if all(key_df is not None for key_df in key_dfs):
            outputs[name] = Revision(outputs[name], union_all(key_dfs))
    return version.write_all({**outputs, "edit_outcomes": union_all(reports)})[
        "edit_outcomes"
    ]


def _materialize_all(spark: SparkSession, tables: Tables) -> Tables:
    return run_in_parallel(spark, tables, lambda name: materialize(tables[name]))


def _require_columns(
    table: Table, column_names: Sequence[str] | Mapping[str, str]
) -> None:
    if unknown := sorted(set(column_names) - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown)}")


def _cast_to_stored_schema(
    stored: DataFrame, target: Table, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Cast ``df`` to the stored schema, recording invalid values in ``broken_rules``."""
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in stored.schema
    }
    violations = {
        f"invalid:{name}": isnotnull(name) & isnull(casts[name]) for name in casts
    }
    if target is POSTS:
        violations["missing:post_text"] = lacks_text()
    columns = [value.alias(name) for name, value in casts.items()]
    return df.select(
        *columns,
        *extra_columns,
        all_matching_labels(violations).alias(BROKEN_RULES_COLUMN),
    )


def _build_write_report(outcomes: DataFrame, target: Table) -> DataFrame:
    return outcomes.select(
        to_json(OLD_KEY).alias(OLD_KEY),
        to_json(struct(*target.key)).alias("new_key"),
        "outcome",
        array_join(BROKEN_RULES_COLUMN, ", ").alias("detail"),
    )
