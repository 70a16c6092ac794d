"""Inserts, updates and primary key changes that enforce the declared constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, lit, size, struct

from shelfroute.functions.choices import (
    all_matching_labels,
    any_of,
    first_matching_label,
)
from shelfroute.model import Table, get_child_tables
from shelfroute.operators.constraints import (
    BROKEN_RULES_COLUMN,
    flag_orphans,
    flag_duplicates,
    row_violations,
)
from shelfroute.operators.joins import (
    flag_matches,
    lookup,
    bloom_prefilter,
    union_all,
    upsert,
)
from shelfroute.sources.scratch import materialize

OLD_KEY = "old_key"
ACCEPTED_OUTCOMES = ("inserted", "updated", "rekeyed")


def validate_writes(
    tables: Mapping[str, DataFrame],
    target: Table,
    writes: DataFrame,
    *,
    may_rekey: bool = False,
) -> DataFrame:
    """Validate writes to ``target``, appending to ``broken_rules`` and adding an ``outcome``.

    ``old_key`` holds the key of the existing row being replaced, or null for an insert. Rows are
    validated against the current table, so a key that another write would free still counts as a
    duplicate. Key updates never cascade: a row referenced by a foreign key cannot change its key.
    Otherwise valid rows that share a key are all rejected; invalid rows are ignored in that check.
    """
    key = struct(*target.key)
    old_key = col(OLD_KEY)
    writes, parent_keys = materialize(writes), {}
    for fk in target.foreign_keys:
        fk_values = writes.select(*fk.columns).toDF(*fk.parent.key)
        existing_keys = tables[fk.parent.name].select(*fk.parent.key)
        parent_keys[fk.parent.name] = bloom_prefilter(
            existing_keys, fk_values, fk.parent.key
        ).distinct()
    validated, fk_violations = flag_orphans(writes, target, parent_keys)
    validated = _add_violations(validated, row_violations(target) | fk_violations)

    duplicate_checks = []
    for owner_col, unique_cols in {
        "_key_owner": target.key,
        "_value_owner": target.unique,
    }.items():
        if unique_cols:
            candidates = bloom_prefilter(tables[target.name], writes, unique_cols)
            owner_keys = candidates.groupBy(*unique_cols).agg(
                F.min(key).alias(owner_col)
            )
            validated = lookup(validated, owner_keys, unique_cols)
            duplicate_checks.append(
                col(owner_col).isNotNull() & ~col(owner_col).eqNullSafe(old_key)
            )

    is_blocked = lit(False)
    if may_rekey and get_child_tables(target):
        referenced_keys = union_all(
            tables[child.name].select(*fk.columns).toDF(*target.key)
            for child, fk in get_child_tables(target)
        )
        referenced_keys = bloom_prefilter(
            referenced_keys, writes.select(f"{OLD_KEY}.*"), target.key
        )
        validated = flag_matches(
            validated,
            referenced_keys.select(key.alias(OLD_KEY)).distinct(),
            "_referred",
        )
        is_blocked = col("_referred") & (old_key != key)

    outcome = first_matching_label(
        {
            "blocked": is_blocked,
            "duplicate_key": any_of(duplicate_checks),
            "breaks_rule": size(BROKEN_RULES_COLUMN) > 0,
            "inserted": old_key.isNull(),
            "updated": old_key == key,
        },
        otherwise="rekeyed",
    )
    row_outcomes = materialize(
        validated.select(*writes.columns, outcome.alias("outcome"))
    )

    is_valid = col("outcome").isin(*ACCEPTED_OUTCOMES)
    flagged, duplicate_flags = flag_duplicates(
        row_outcomes, target, row_outcomes.filter(is_valid)
    )
    batch_conflicts = {
        rule: is_valid & condition for rule, condition in duplicate_flags.items()
    }
    outcome = first_matching_label(
        {"breaks_rule": any_of(batch_conflicts.values())}, col("outcome")
    )
    return _add_violations(flagged, batch_conflicts).select(
        *writes.columns, outcome.alias("outcome")
    )


def _add_violations(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    return df.withColumn(
        BROKEN_RULES_COLUMN,
        array_union(BROKEN_RULES_COLUMN, all_matching_labels(violations)),
    )


def apply_writes(existing: DataFrame, target: Table, validated: DataFrame) -> DataFrame:
    """Upsert the writes that :func:`validate_writes` accepted into ``existing``."""
    accepted = validated.filter(col("outcome").isin(*ACCEPTED_OUTCOMES))
    replaced_keys = accepted.select(f"{OLD_KEY}.*")
    return upsert(
        existing, accepted.select(*existing.columns), target.key, replaced_keys.dropna()
    )
