"""One staging job per table. Each writes the table's candidate rows without validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfroute.plans.loading.normalise import extract_candidates
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import publish_table


def load_books(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalogue to one row per book, taking the minimum of each attribute."""
    return _load_table("books", spark, data_dir, output_dir)


def load_more_authors(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract each book's additional authors as unsplit strings, with the maximum ``mentions``."""
    return _load_table("more_authors", spark, data_dir, output_dir)


def load_editions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalogue to one row per ISBN, defaulting a missing language to Spanish."""
    return _load_table("editions", spark, data_dir, output_dir)


def load_copies(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the physical copies from the catalogue, all in the default condition."""
    return _load_table("copies", spark, data_dir, output_dir)


def load_municipalities(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract one row per distinct municipality and population value in the feed."""
    return _load_table("municipalities", spark, data_dir, output_dir)


def load_routes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the route identifiers from the bus stop feed."""
    return _load_table("routes", spark, data_dir, output_dir)


def load_drivers(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the bus drivers that have a birthdate, correcting one known invalid date."""
    return _load_table("drivers", spark, data_dir, output_dir)


def load_bibuses(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract each bus with its most recent inspection and earliest next inspection date."""
    return _load_table("bibuses", spark, data_dir, output_dir)


def load_assign_drv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the daily assignments of bus drivers to routes."""
    return _load_table("assign_drv", spark, data_dir, output_dir)


def load_assign_bus(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the daily assignments of buses to routes."""
    return _load_table("assign_bus", spark, data_dir, output_dir)


def load_stops(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract each town's bus stop with its route and arrival time in minutes since midnight."""
    return _load_table("stops", spark, data_dir, output_dir)


def load_services(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract every visit to a town, with its bus and driver."""
    return _load_table("services", spark, data_dir, output_dir)


def load_users(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate borrowers to one row each, taking province and user type from the matched stop."""
    return _load_table("users", spark, data_dir, output_dir)


def load_loans(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the loans of catalogued copies made on a date when a bus visited the user's town."""
    return _load_table("loans", spark, data_dir, output_dir)


def load_posts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the reviews of the loans that are loaded."""
    return _load_table("posts", spark, data_dir, output_dir)


def _load_table(
    name: str, spark: SparkSession, data_dir: DataDir, output_dir: str | None
) -> DataFrame:
    return publish_table(
        name, extract_candidates(Database(spark, data_dir), name), output_dir
    )
