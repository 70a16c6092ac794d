"""Validate tables against the constraints in :mod:`shelfroute.model` with expressions and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from shelfroute.functions.choices import all_matching_labels, any_null
from shelfroute.model import INT, Field, ForeignKey, Table
from shelfroute.operators.joins import is_broadcastable, flag_matches
from shelfroute.sources.parallel import run_in_parallel
from shelfroute.sources.scratch import materialize

BROKEN_RULES_COLUMN = "broken_rules"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, using defaults for missing ones. Existing nulls are preserved."""
    input_cols = set(df.columns)
    return df.select(
        *[
            name if name in input_cols else table.default(name).alias(name)
            for name in table.columns
        ]
    )


def add_column_metadata(df: DataFrame, table: Table) -> DataFrame:
    """Attach keys, widths and defaults as column metadata so output files are self-describing."""
    columns = []
    for field in table.fields:
        properties = {
            "key": field.name in table.key,
            "required": field.required,
            "width": field.width,
            "default": field.default,
        }
        metadata = {
            name: value for name, value in properties.items() if value is not None
        }
        columns.append(col(field.name).alias(field.name, metadata=metadata))
    return df.select(*columns)


def value_width(field: Field) -> Column:
    """Return the number of code points in a string, or digits in a number excluding its sign."""
    value = col(field.name)
    return length(
        F.abs(value.cast("long")).cast("string") if field.type == INT else value
    )


def missing_values(table: Table) -> dict[str, Column]:
    return {
        f"missing:{field.name}": col(field.name).isNull()
        for field in table.fields
        if field.required or field.name in table.key
    }


def width_violations(table: Table) -> dict[str, Column]:
    return {
        f"too_wide:{field.name}": value_width(field) > field.width
        for field in table.fields
        if field.width
    }


def check_violations(table: Table) -> dict[str, Column]:
    return {name: ~predicate() for name, predicate in table.checks.items()}


def row_violations(table: Table) -> dict[str, Column]:
    """Return the violation condition for each row-level constraint, keyed by rule name."""
    return {
        **missing_values(table),
        **width_violations(table),
        **check_violations(table),
    }


def count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``columns`` with ``n_rows``, ignoring any that contain a null."""
    return count_by(df.dropna(subset=columns), columns).filter(col("n_rows") > 1)


def select_as_foreign_key(
    parent_df: DataFrame, fk: ForeignKey, *extra_cols: str
) -> DataFrame:
    """Select the parent's primary key, aliased to the child's foreign key column names."""
    key_cols = [col(key).alias(name) for key, name in zip(fk.parent.key, fk.columns)]
    return parent_df.select(*key_cols, *extra_cols)


def find_orphaned_values(
    df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return foreign key values that have no matching parent row, with ``n_rows``."""
    fk_counts = count_by(df.dropna(subset=fk.columns), fk.columns)
    return fk_counts.join(
        select_as_foreign_key(parent_df, fk), list(fk.columns), "left_anti"
    )


def with_broken_rules(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``broken_rules`` column listing every constraint that each row violates.

    All rows with a duplicate primary or unique key are flagged, since none takes precedence.
    ``parents`` holds the referenced tables, whose keys must be unique.
    """
    if is_broadcastable(df):
        flagged_df, unique_violations = flag_duplicates(df, table, df)
        flagged_df, fk_violations = flag_orphans(flagged_df, table, parents)
        key_violations = unique_violations | fk_violations
    else:
        flagged_df, key_violations = _flag_key_violations(df, table, parents)
    violations = row_violations(table) | key_violations
    return flagged_df.select(
        *df.columns, all_matching_labels(violations).alias(BROKEN_RULES_COLUMN)
    )


def _flag_key_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Find duplicate and orphaned keys using only the key columns, then flag the matching rows.

    There are usually few. Once Spark knows their size, it can avoid shuffling full rows per rule.
    """
    queries = {
        rule: find_duplicate_values(df, columns)
        for rule, columns in _get_unique_constraints(table).items()
    }
    for fk in table.foreign_keys:
        parent = fk.parent.name
        queries[f"no_parent:{parent}"] = find_orphaned_values(df, fk, parents[parent])
    results = run_in_parallel(
        df.sparkSession, queries, lambda rule: materialize(queries[rule])
    )
    for rule, invalid_keys in results.items():
        df = flag_matches(df, invalid_keys.drop("n_rows"), rule)
    return df, {rule: col(rule) for rule in results}


def _get_unique_constraints(table: Table) -> dict[str, Sequence[str]]:
    rules = {"shared_key": table.key, "shared_unique_value": table.unique}
    return {rule: columns for rule, columns in rules.items() if columns}


def flag_duplicates(
    df: DataFrame, table: Table, comparison_df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag rows whose primary or unique key occurs more than once in ``comparison_df``.

    Return the flagged DataFrame and the violation conditions, keyed by rule name.
    """
    violations = {}
    for rule, columns in _get_unique_constraints(table).items():
        df = flag_matches(
            df, find_duplicate_values(comparison_df, columns).select(*columns), rule
        )
        violations[rule] = col(rule)
    return df, violations


def flag_orphans(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag whether each row's foreign keys have a match in ``parents``.

    Return the flagged DataFrame and the violation conditions, keyed by rule name.
    """
    violations = {}
    for fk in table.foreign_keys:
        match_col = f"_in_{fk.parent.name}"
        df = flag_matches(
            df, select_as_foreign_key(parents[fk.parent.name], fk), match_col
        )
        violations[f"no_parent:{fk.parent.name}"] = ~col(match_col) & ~any_null(
            fk.columns
        )
    return df, violations
