"""Schemas and constraints for the library's fifteen tables.

Parquet does not enforce these constraints. They are metadata that drives the validation, quarantine
and cascading deletes in :mod:`shelfroute.operators`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfroute.functions.dates import day_start
from shelfroute.policy import COPY_CONDITIONS

TEXT = StringType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampType()
LONG = LongType()

MIN_PHONE_NUMBER = 100_000_000


def build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is a limit in code points for text and digits for numbers."""

    name: str
    type: DataType
    width: int | None = None
    required: bool = False
    default: str | int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of ``parent``. Parent deletes cascade or are restricted."""

    columns: tuple[str, ...]
    parent: Table
    cascades: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Nulls do not violate check, unique or foreign key constraints."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    def default(self, name: str) -> Column:
        column = self.fields[self.columns.index(name)]
        return lit(column.default).cast(column.type)


BOOKS = Table(
    "books",
    fields=(
        Field("title", TEXT, 200),
        Field("author", TEXT, 100),
        Field("country", TEXT, 50),
        Field("original_language", TEXT, 50),
        Field("pub_date", INT, 4),
        Field("alt_title", TEXT, 200),
        Field("topic", TEXT, 200),
        Field("content_notes", TEXT, 2500),
        Field("awards", TEXT, 200),
    ),
    key=("title", "author"),
)

MORE_AUTHORS = Table(
    "more_authors",
    fields=(
        Field("title", TEXT, 200),
        Field("main_author", TEXT, 100),
        Field("alt_authors", TEXT, 200),
        Field("mentions", TEXT, 200),
    ),
    key=("title", "main_author", "alt_authors"),
    foreign_keys=(ForeignKey(("title", "main_author"), BOOKS),),
)

EDITIONS = Table(
    "editions",
    fields=(
        Field("isbn", TEXT, 20),
        Field("title", TEXT, 200, required=True),
        Field("author", TEXT, 100, required=True),
        Field("main_language", TEXT, 50, required=True, default="Spanish"),
        Field("alt_languages", TEXT, 50),
        Field("edition", TEXT, 50),
        Field("publisher", TEXT, 100),
        Field("extent", TEXT, 50),
        Field("series", TEXT, 50),
        Field("copyright", TEXT, 20),
        Field("pub_place", TEXT, 50),
        Field("dimensions", TEXT, 50),
        Field("phy_features", TEXT, 200),
        Field("materials", TEXT, 200),
        Field("notes", TEXT, 500),
        Field("national_lib_id", TEXT, 20, required=True),
        Field("url", TEXT, 200),
    ),
    key=("isbn",),
    unique=("national_lib_id",),
    foreign_keys=(ForeignKey(("title", "author"), BOOKS),),
)

COPIES = Table(
    "copies",
    fields=(
        Field("signature", TEXT, 5),
        Field("isbn", TEXT, 20, required=True),
        Field("copy_condition", TEXT, 1, required=True, default="G"),
        Field("remarks", TEXT, 20),
        Field("deregistered", TIMESTAMP),
    ),
    key=("signature",),
    foreign_keys=(ForeignKey(("isbn",), EDITIONS),),
    checks={"copy_condition": lambda: col("copy_condition").isin(*COPY_CONDITIONS)},
)

MUNICIPALITIES = Table(
    "municipalities",
    fields=(
        Field("town", TEXT, 50),
        Field("province", TEXT, 22),
        Field("population", INT, 5, required=True),
    ),
    key=("town", "province"),
)

ROUTES = Table("routes", fields=(Field("route_id", TEXT, 5),), key=("route_id",))

DRIVERS = Table(
    "drivers",
    fields=(
        Field("passport", TEXT, 17),
        Field("email", TEXT, 100, required=True),
        Field("fullname", TEXT, 80, required=True),
        Field("birthdate", DATE, required=True),
        Field("phone", INT, 9, required=True),
        Field("address", TEXT, 100, required=True),
        Field("cont_start", DATE, required=True),
        Field("cont_end", DATE),
    ),
    key=("passport",),
    checks={
        "driver_phone": lambda: col("phone") >= MIN_PHONE_NUMBER,
        "driver_dates": lambda: col("cont_start") < col("cont_end"),
    },
)

BIBUSES = Table(
    "bibuses",
    fields=(
        Field("plate", TEXT, 8),
        Field("last_itv", TIMESTAMP, required=True),
        Field("next_itv", DATE, required=True),
    ),
    key=("plate",),
    checks={"bus_dates": lambda: col("last_itv") < day_start("next_itv")},
)

ASSIGN_DRV = Table(
    "assign_drv",
    fields=(
        Field("passport", TEXT, 17),
        Field("taskdate", DATE),
        Field("route_id", TEXT, 5),
    ),
    key=("passport", "taskdate"),
    foreign_keys=(
        ForeignKey(("passport",), DRIVERS, cascades=True),
        ForeignKey(("route_id",), ROUTES, cascades=True),
    ),
)

ASSIGN_BUS = Table(
    "assign_bus",
    fields=(
        Field("plate", TEXT, 8),
        Field("taskdate", DATE),
        Field("route_id", TEXT, 5, required=True),
    ),
    key=("plate", "taskdate"),
    unique=("taskdate", "route_id"),
    foreign_keys=(
        ForeignKey(("plate",), BIBUSES, cascades=True),
        ForeignKey(("route_id",), ROUTES, cascades=True),
    ),
)

STOPS = Table(
    "stops",
    fields=(
        Field("town", TEXT, 50),
        Field("province", TEXT, 22),
        Field("address", TEXT, 100, required=True),
        Field("route_id", TEXT, 5, required=True),
        Field("stoptime", INT, 4, required=True),
    ),
    key=("town", "province"),
    foreign_keys=(
        ForeignKey(("town", "province"), MUNICIPALITIES, cascades=True),
        ForeignKey(("route_id",), ROUTES),
    ),
)

SERVICES = Table(
    "services",
    fields=(
        Field("town", TEXT, 50),
        Field("province", TEXT, 22),
        Field("bus", TEXT, 8, required=True),
        Field("taskdate", DATE),
        Field("passport", TEXT, 17, required=True),
    ),
    key=("town", "province", "taskdate"),
    foreign_keys=(
        ForeignKey(("town", "province"), STOPS, cascades=True),
        ForeignKey(("bus", "taskdate"), ASSIGN_BUS),
        ForeignKey(("passport", "taskdate"), ASSIGN_DRV),
    ),
)

USERS = Table(
    "users",
    fields=(
        Field("user_id", TEXT, 10),
        Field("id_card", TEXT, 17, required=True),
        Field("first_name", TEXT, 80, required=True),
        Field("surname1", TEXT, 80, required=True),
        Field("surname2", TEXT, 80),
        Field("birthdate", DATE, required=True),
        Field("town", TEXT, 50, required=True),
        Field("province", TEXT, 22, required=True),
        Field("address", TEXT, 150, required=True),
        Field("email", TEXT, 100),
        Field("phone", INT, 9, required=True),
        Field("user_type", TEXT, 1, required=True),
        Field("ban_up2", DATE),
    ),
    key=("user_id",),
    foreign_keys=(ForeignKey(("town", "province"), MUNICIPALITIES),),
    checks={"user_phone": lambda: col("phone") >= MIN_PHONE_NUMBER},
)

LOANS = Table(
    "loans",
    fields=(
        Field("signature", TEXT, 5),
        Field("user_id", TEXT, 10),
        Field("stopdate", DATE),
        Field("town", TEXT, 50, required=True),
        Field("province", TEXT, 22, required=True),
        Field("loan_type", TEXT, 1, required=True),
        Field("loan_minute", INT, 5, required=True, default=0),
        Field("returned_at", TIMESTAMP),
    ),
    key=("signature", "user_id", "stopdate"),
    foreign_keys=(
        ForeignKey(("user_id",), USERS),
        ForeignKey(("signature",), COPIES),
        ForeignKey(("town", "province", "stopdate"), SERVICES),
    ),
    checks={"loan_dates": lambda: col("returned_at") > day_start("stopdate")},
)

POSTS = Table(
    "posts",
    fields=(
        Field("signature", TEXT, 5),
        Field("user_id", TEXT, 10),
        Field("stopdate", DATE),
        Field("post_date", TIMESTAMP, required=True),
        Field("post_text", TEXT, 2000, required=True),
        Field("likes", INT, 7, required=True, default=0),
        Field("dislikes", INT, 7, required=True, default=0),
    ),
    key=("signature", "user_id", "stopdate"),
    foreign_keys=(
        ForeignKey(("signature", "user_id", "stopdate"), LOANS, cascades=True),
    ),
    checks={"post_dates": lambda: col("post_date") > day_start("stopdate")},
)

# In dependency order: parent tables come before their children.
TABLES = {
    table.name: table
    for table in (
        BOOKS,
        MORE_AUTHORS,
        EDITIONS,
        COPIES,
        MUNICIPALITIES,
        ROUTES,
        DRIVERS,
        BIBUSES,
        ASSIGN_DRV,
        ASSIGN_BUS,
        STOPS,
        SERVICES,
        USERS,
        LOANS,
        POSTS,
    )
}


def get_child_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return every table that references ``parent``, paired with the referencing foreign key."""
    return [
        (child, fk)
        for child in TABLES.values()
        for fk in child.foreign_keys
        if fk.parent is parent
    ]
