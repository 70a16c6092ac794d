"""The full load: stage the fifteen tables, enforce their rules and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, explode, lit, size

from shelfroute.model import TABLES
from shelfroute.operators.constraints import (
    BROKEN_RULES_COLUMN,
    add_column_metadata,
    conform_to_schema,
    with_broken_rules,
)
from shelfroute.operators.joins import lookup, union_all
from shelfroute.plans.loading.normalise import staging
from shelfroute.plans.quality.feeds import count_invalid_values
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.parallel import PendingTables
from shelfroute.sources.publishing import publishing
from shelfroute.sources.scratch import is_small


class RuleViolation(Exception):
    """Raised when a strict load finds rows that violate a declared rule."""


def load_library(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Normalise the three feeds into fifteen validated tables and report their row counts.

    Rows that violate a rule go to ``quarantined_<table>`` with the rule names, as do their child
    rows. With ``strict``, any violation fails the load instead. Feed values that could not be
    parsed are listed in ``invalid_feed_values``. All tables are published atomically.
    """
    feeds, sizes = Database(spark, data_dir), {}

    def write_and_count(name: str, df: DataFrame) -> DataFrame:
        observation = Observation()
        written_df = version.write(name, df.observe(observation, count("*").alias("n")))
        sizes[name] = observation.get["n"]
        return written_df

    with feeds.publishing(output_dir) as version:
        with staging(feeds) as staged, PendingTables(spark) as audit:
            audit.start(
                ["invalid_feed_values"],
                lambda name: write_and_count(name, count_invalid_values(staged)),
            )
            _, quarantined = enforce_rules(spark, staged, write_and_count)
        if strict:
            _raise_if_quarantined(quarantined)
        return version.write("load_report", _build_load_report(spark, sizes))


def create_empty_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Publish the fifteen tables with no rows, to initialise a new library."""
    empty_df = spark.range(0).select()
    with publishing(spark, output_dir) as version:
        version.write_all(
            {
                name: add_column_metadata(conform_to_schema(empty_df, table), table)
                for name, table in TABLES.items()
            }
        )
    return _build_load_report(spark, {})


def enforce_rules(
    spark: SparkSession,
    staged: Mapping[str, DataFrame],
    store: Callable[[str, DataFrame], DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split every staged table into valid and quarantined rows, and pass both through ``store``.

    Parent tables are validated first and child tables are checked against valid parent rows only,
    which preserves referential integrity across the valid tables.
    """
    quarantined = {}

    def validate_table(name: str) -> DataFrame:
        table = TABLES[name]
        checked_df = with_broken_rules(staged[name], table, valid_tables)
        quarantined[name] = store(
            f"quarantined_{name}", checked_df.filter(size(BROKEN_RULES_COLUMN) > 0)
        )
        # Rows that share a key all pass or all fail, so an anti join on the key is sufficient.
        invalid_keys = quarantined[name].select(*table.key)
        invalid_keys = (
            invalid_keys if is_small(invalid_keys) else invalid_keys.distinct()
        )
        valid_df = lookup(
            staged[name].dropna(subset=table.key), invalid_keys, table.key, "left_anti"
        )
        # Write in the background so that validation of child tables is not blocked.
        stored_tables.start(
            [name], lambda _: store(name, add_column_metadata(valid_df, table))
        )
        return valid_df

    with PendingTables(spark) as stored_tables, PendingTables(spark) as valid_tables:
        valid_tables.start(TABLES, validate_table)
    return {name: stored_tables[name] for name in TABLES}, quarantined


def _raise_if_quarantined(quarantined: Mapping[str, DataFrame]) -> None:
    violations = union_all(
        df.select(
            lit(name).alias("table_name"), explode(BROKEN_RULES_COLUMN).alias("rule")
        )
        for name, df in quarantined.items()
    )
    # Safe to collect: at most one row per declared rule.
    counts = violations.groupBy("table_name", "rule").count().collect()
    if counts:
        raise RuleViolation(
            "; ".join(f"{name} {rule} x{n}" for name, rule, n in sorted(counts))
        )


def _build_load_report(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    counts = [
        (name, sizes.get(f"quarantined_{name}", 0), sizes.get(name, 0))
        for name in TABLES
    ]
    report = [
        {
            "table_name": name,
            "n_candidates": n_invalid + n_valid,
            "n_quarantined": n_invalid,
            "n_published": n_valid,
        }
        for name, n_invalid, n_valid in counts
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report)).coalesce(1)
