"""Data quality checks, one per constraint type. Each check writes the violations it finds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shelfroute.functions.choices import (
    all_matching_labels,
    any_null,
    any_of,
    first_matching_label,
)
from shelfroute.model import TABLES, Table
from shelfroute.operators import constraints
from shelfroute.operators.joins import union_all
from shelfroute.plans.loading.normalise import (
    extract_all_candidates,
    extract_candidates,
    extract_timetable_parent_keys,
)
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.feeds import STOP_FEED
from shelfroute.sources.publishing import publish_table, publishing
from shelfroute.sources.scratch import materialize

LONGEST_KEY = max(len(table.key) for table in TABLES.values())
LONGEST_UNIQUE_VALUE = max(len(table.unique) for table in TABLES.values())
STORED_TABLES = ("books", "editions", "copies", "users", "loans", "posts")


def check_primary_keys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Find primary keys in the staged tables that contain nulls or are duplicated."""

    def find_violations(table: Table, df: DataFrame) -> DataFrame:
        violation_type = first_matching_label(
            {"null_key": any_null(table.key), "repeated": col("n_rows") > 1},
            otherwise=None,
        )
        return (
            constraints.count_by(df, table.key)
            .select(
                _table_name_column(table),
                *_as_text_keys(table.key),
                violation_type.alias("problem"),
                "n_rows",
            )
            .dropna(subset="problem")
        )

    with publishing(spark, output_dir) as version:
        staged = extract_all_candidates(Database(spark, data_dir))
        violations = union_all(
            find_violations(TABLES[name], df) for name, df in staged.items()
        )
        return version.write("primary_key_violations", violations)


def check_unique_keys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate national ids in staged editions, and routes run by several buses on one day."""
    feeds = Database(spark, data_dir)
    violations = union_all(
        constraints.find_duplicate_values(
            extract_candidates(feeds, table.name), table.unique
        ).select(
            _table_name_column(table),
            *_as_text_keys(table.unique, LONGEST_UNIQUE_VALUE),
            "n_rows",
        )
        for table in TABLES.values()
        if table.unique
    )
    return publish_table("unique_key_violations", violations, output_dir)


def check_foreign_keys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Find orphaned rows in the stored tables. Town and service keys come from the timetable."""
    db = Database(spark, data_dir)
    tables = {name: db[name] for name in STORED_TABLES} | extract_timetable_parent_keys(
        db["raw_busstops"]
    )
    return publish_table(
        "foreign_key_violations", _find_orphans(STORED_TABLES, tables), output_dir
    )


def check_staged_foreign_keys(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Check every foreign key for staged rows whose parent is missing from the feeds."""
    with publishing(spark, output_dir) as version:
        staged = extract_all_candidates(Database(spark, data_dir))
        return version.write("foreign_key_violations", _find_orphans(TABLES, staged))


def check_required_values(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Count nulls in each required column of the staged tables and write the affected row keys."""
    required_columns = {
        table.name: columns
        for table in TABLES.values()
        if (columns := [field.name for field in table.fields if field.required])
    }

    def flag_nulls(table: Table, df: DataFrame) -> DataFrame:
        """List each row's null required columns, keeping the key only for invalid rows.

        Valid rows then aggregate into one group, so a single pass yields violations and totals.
        """
        columns = required_columns[table.name]
        null_columns = all_matching_labels(
            {name: col(name).isNull() for name in columns}
        )
        key = when(any_null(columns), struct(*_as_text_keys(table.key)))
        return df.select(
            _table_name_column(table), null_columns.alias("empty"), key.alias("key")
        )

    table_specs = [
        struct(lit(table).alias("table_name"), lit(columns).alias("required"))
        for table, columns in required_columns.items()
    ]
    is_null = array_contains("empty", col("column_name"))
    with publishing(spark, output_dir) as version:
        staged = extract_all_candidates(Database(spark, data_dir))
        flagged = union_all(
            flag_nulls(TABLES[name], staged[name]) for name in required_columns
        )
        row_counts = materialize(constraints.count_by(flagged, flagged.columns))
        null_counts = (
            spark.range(1)
            .select(inline(array(*table_specs)))
            .join(
                row_counts.groupBy("table_name", "empty").agg(_sum_row_counts()),
                "table_name",
                "left",
            )
            .withColumn("column_name", explode("required"))
            .groupBy("table_name", "column_name")
            .agg(_sum_row_counts(), F.sum(when(is_null, col("n_rows"))).alias("n_null"))
            .fillna(0)
        )
        violations = row_counts.select(
            "table_name", explode("empty").alias("column_name"), "key.*"
        )
        written = version.write_all(
            {"missing_values": violations, "missing_value_counts": null_counts}
        )
    return written["missing_value_counts"]


def check_widths(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Find staged columns with values over the declared width and write the affected row keys."""

    def find_violations(table: Table, df: DataFrame) -> DataFrame:
        widths = [
            struct(
                lit(field.name).alias("column_name"),
                lit(field.width).alias("declared_width"),
                constraints.value_width(field).alias("width"),
            )
            for field in table.fields
            if field.width
        ]
        return (
            df.filter(any_of(constraints.width_violations(table).values()))
            .select(
                _table_name_column(table),
                *_as_text_keys(table.key),
                inline(array(*widths)),
            )
            .filter(col("width") > col("declared_width"))
        )

    with publishing(spark, output_dir) as version:
        staged = extract_all_candidates(Database(spark, data_dir))
        violations = version.write(
            "oversized_values",
            union_all(find_violations(TABLES[name], df) for name, df in staged.items()),
        )
    return violations.groupBy("table_name", "column_name", "declared_width").agg(
        count("*").alias("n_rows"), F.max("width").alias("widest")
    )


def check_row_rules(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Find rows that violate a check constraint on condition codes, phone numbers or date order."""
    db = Database(spark, data_dir)
    # Check every bus driver row in the feed, including rows that the load would skip.
    contracts = STOP_FEED.clean(
        db["raw_busstops"],
        "cont_start",
        "cont_end",
        passport="lib_passport",
        phone="lib_phone",
    )
    tables = {
        **{name: db[name] for name in STORED_TABLES if TABLES[name].checks},
        "drivers": contracts,
        "bibuses": extract_candidates(db, "bibuses"),
    }

    def find_violations(table: Table, df: DataFrame) -> DataFrame:
        failure_conditions = constraints.check_violations(table)
        return df.filter(any_of(failure_conditions.values())).select(
            explode(all_matching_labels(failure_conditions)).alias("rule_name"),
            *_as_text_keys(table.key),
        )

    violations = union_all(
        find_violations(TABLES[name], df) for name, df in tables.items()
    )
    return publish_table("check_violations", violations.distinct(), output_dir)


def _find_orphans(
    child_tables: Iterable[str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    return union_all(
        constraints.find_orphaned_values(
            tables[child], fk, tables[fk.parent.name]
        ).select(
            lit(f"{child}_{fk.parent.name}").alias("rule_name"),
            *_as_text_keys(fk.columns),
            "n_rows",
        )
        for child in child_tables
        for fk in TABLES[child].foreign_keys
    )


def _sum_row_counts() -> Column:
    return F.sum("n_rows").alias("n_rows")


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _as_text_keys(columns: Sequence[str], n_columns: int = LONGEST_KEY) -> list[Column]:
    """Cast columns to strings ``key1``, ``key2``, etc., null-padded so all tables share one schema."""
    parts = [col(name) for name in columns] + [lit(None)] * (n_columns - len(columns))
    return [
        part.cast("string").alias(f"key{index}") for index, part in enumerate(parts, 1)
    ]
