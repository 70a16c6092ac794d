"""Extract the candidate rows of each table from the feeds.

A feed repeats each entity on many rows, sometimes with conflicting values. Books, editions, buses
and users are deduplicated to one row per key. The other tables keep every distinct record, leaving
conflicts to be caught by validation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from shelfroute.functions.choices import decode
from shelfroute.model import COPIES, EDITIONS, LOANS, POSTS, TABLES, USERS
from shelfroute.operators.constraints import conform_to_schema
from shelfroute.operators.joins import flag_matches, lookup
from shelfroute.operators.ranking import first_per_key
from shelfroute.policy import INSTITUTION, LOAN, PERSON
from shelfroute.sources.database import Database
from shelfroute.sources.feeds import CATALOG_FEED, FEEDS, LOAN_FEED, STOP_FEED
from shelfroute.sources.parallel import PendingTables
from shelfroute.sources.scratch import is_small, materialize

# Book and edition attributes, mapped to their source columns in the catalogue.
BOOK_ATTRIBUTES = {
    "country": "pub_country",
    "original_language": "original_language",
    "pub_date": "pub_date",
    "alt_title": "alt_title",
    "topic": "topic",
    "content_notes": "content_notes",
    "awards": "awards",
}
EDITION_ATTRIBUTES = {
    "title": "title",
    "author": "main_author",
    "main_language": "main_language",
    "alt_languages": "other_languages",
    "edition": "edition",
    "publisher": "publisher",
    "extent": "extent",
    "series": "series",
    "copyright": "copyright",
    "pub_place": "pub_place",
    "dimensions": "dimensions",
    "phy_features": "physical_features",
    "materials": "attached_materials",
    "notes": "notes",
    "national_lib_id": "national_lib_id",
    "url": "url",
}

# A borrower at a stop that has a library is classified as an institution.
USER_TYPE_BY_LIBRARY_FLAG = {"Y": INSTITUTION, "N": PERSON}


def extract_book_records(catalog: DataFrame) -> DataFrame:
    """Select the cleaned book key and attributes from each catalogue row."""
    return CATALOG_FEED.clean(catalog, "title", author="main_author", **BOOK_ATTRIBUTES)


def consolidate_books(book_records: DataFrame) -> DataFrame:
    """Return one row per book using each attribute's minimum, which may mix source records."""
    return book_records.groupBy("title", "author").agg(
        *[F.min(name).alias(name) for name in BOOK_ATTRIBUTES]
    )


def books(catalog: DataFrame) -> DataFrame:
    return consolidate_books(extract_book_records(catalog))


def more_authors(catalog: DataFrame) -> DataFrame:
    return (
        CATALOG_FEED.clean(
            catalog,
            "title",
            "main_author",
            alt_authors="other_authors",
            mentions="mention_authors",
        )
        .dropna(subset="alt_authors")
        .groupBy("title", "main_author", "alt_authors")
        .agg(F.max("mentions").alias("mentions"))
    )


def editions(catalog: DataFrame) -> DataFrame:
    return (
        CATALOG_FEED.clean(catalog, "isbn", **EDITION_ATTRIBUTES)
        .groupBy("isbn")
        .agg(*[F.min(name).alias(name) for name in EDITION_ATTRIBUTES])
        .withColumn(
            "main_language",
            coalesce("main_language", EDITIONS.default("main_language")),
        )
    )


def copies(catalog: DataFrame) -> DataFrame:
    copy_records = CATALOG_FEED.clean(catalog, "signature", "isbn").dropna(
        subset="signature"
    )
    return conform_to_schema(copy_records.distinct(), COPIES)


def municipalities(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(busstops, "town", "province", "population").distinct()


def routes(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(busstops, "route_id").distinct()


def drivers(busstops: DataFrame) -> DataFrame:
    driver_records = STOP_FEED.clean(
        busstops,
        "written_birthdate",
        passport="lib_passport",
        email="lib_email",
        fullname="lib_fullname",
        birthdate="repaired_birthdate",
        phone="lib_phone",
        address="lib_address",
        cont_start="cont_start",
        cont_end="cont_end",
    )
    return (
        driver_records.dropna(subset="written_birthdate")
        .drop("written_birthdate")
        .distinct()
    )


def bibuses(busstops: DataFrame) -> DataFrame:
    return (
        STOP_FEED.clean(busstops, "plate", "last_itv", "next_itv")
        .groupBy("plate")
        .agg(F.max("last_itv").alias("last_itv"), F.min("next_itv").alias("next_itv"))
    )


def assign_drv(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(
        busstops, passport="lib_passport", taskdate="stopdate", route_id="route_id"
    ).distinct()


def assign_bus(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(
        busstops, "plate", taskdate="stopdate", route_id="route_id"
    ).distinct()


def stops(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(
        busstops, "town", "province", "address", "route_id", "stoptime"
    ).distinct()


def services(busstops: DataFrame) -> DataFrame:
    return STOP_FEED.clean(
        busstops,
        "town",
        "province",
        bus="plate",
        taskdate="stopdate",
        passport="lib_passport",
    ).distinct()


def visits(busstops: DataFrame) -> DataFrame:
    """Return the bus timetable as distinct, non-null ``(town, province, stopdate)`` rows."""
    return STOP_FEED.clean(busstops, "town", "province", "stopdate").dropna().distinct()


def extract_timetable_parent_keys(busstops: DataFrame) -> dict[str, DataFrame]:
    """Extract keys for the parent tables of users and loans that the live database export omits."""
    return {
        "municipalities": STOP_FEED.clean(busstops, "town", "province").distinct(),
        "services": visits(busstops).withColumnRenamed("stopdate", "taskdate"),
    }


def users(loan_feed: DataFrame, busstops: DataFrame) -> DataFrame:
    """Return one row per borrower, taken from their earliest loan that matches a bus stop.

    The loan feed has no province, so province and user type come from the stop. The remaining
    columns act as tie-breakers, which makes the result independent of row order.
    """
    stop_records = STOP_FEED.clean(
        busstops, "town", "stopdate", "province", "has_library"
    )
    stops_with_user_type = stop_records.withColumn(
        "user_type", decode(col("has_library"), USER_TYPE_BY_LIBRARY_FLAG)
    )
    # Only one stop per town name and date can be selected, so deduplicate to avoid join fan-out.
    deduplicated_stops = first_per_key(
        stops_with_user_type,
        ["town", "stopdate"],
        [asc_nulls_last("province"), asc_nulls_last("user_type")],
    )
    borrowers = LOAN_FEED.clean(
        loan_feed,
        "user_id",
        "first_name",
        "surname1",
        "surname2",
        "birthdate",
        "town",
        "address",
        "email",
        "phone",
        "stopdate",
        id_card="passport",
    )
    tiebreak_columns = [
        name for name in USERS.columns if name not in ("user_id", "ban_up2")
    ]
    earliest_records = first_per_key(
        lookup(borrowers, deduplicated_stops, ["town", "stopdate"], "inner"),
        "user_id",
        [asc_nulls_last(name) for name in ("stopdate", *tiebreak_columns)],
    )
    return conform_to_schema(earliest_records, USERS)


def resolve_loan_references(
    loan_records: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Join loan feed rows to their user's home town, regardless of where the loan was made.

    Adds ``town`` and ``province``, and the flags ``user_loaded``, ``served`` (a bus visited that
    town on the loan date) and ``catalogued`` (the copy exists).
    """
    user_locations = parents["users"].select("user_id", "town", "province")
    timetable = parents["services"].select(
        "town", "province", col("taskdate").alias("stopdate")
    )
    return (
        lookup(loan_records, user_locations, "user_id")
        .withColumn("user_loaded", col("town").isNotNull())
        .transform(flag_matches, timetable.distinct(), "served")
        .transform(
            flag_matches, parents["copies"].select("signature").distinct(), "catalogued"
        )
    )


def filter_loadable_loans(
    loan_feed: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep loan feed rows with a matching user, service and copy. Posts use the same filter."""
    columns = [
        *LOANS.key,
        "loan_minute",
        "returned_at",
        "post_date",
        "likes",
        "dislikes",
    ]
    resolved_df = resolve_loan_references(
        LOAN_FEED.clean(loan_feed, *columns, post_text="post"), parents
    )
    return resolved_df.filter(col("user_loaded") & col("served") & col("catalogued"))


def loans(loadable: DataFrame) -> DataFrame:
    return conform_to_schema(
        loadable.withColumn("loan_type", lit(LOAN)), LOANS
    ).distinct()


def posts(loadable: DataFrame) -> DataFrame:
    return conform_to_schema(loadable.dropna(subset="post_text"), POSTS).distinct()


_CATALOG_EXTRACTORS = {
    "books": books,
    "more_authors": more_authors,
    "editions": editions,
    "copies": copies,
}
_STOP_FEED_EXTRACTORS = {
    "municipalities": municipalities,
    "routes": routes,
    "drivers": drivers,
    "bibuses": bibuses,
    "assign_drv": assign_drv,
    "assign_bus": assign_bus,
    "stops": stops,
    "services": services,
}
_LOAN_FEED_EXTRACTORS = {"loans": loans, "posts": posts}
_PARSING_TASKS = 3


def extract_candidates(
    feeds: Mapping[str, DataFrame],
    name: str,
    precomputed: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Extract one table's candidate rows from the feeds, before validation.

    ``precomputed`` may hold the candidates of other tables, to avoid extracting them again.
    """
    if name in _CATALOG_EXTRACTORS:
        return _CATALOG_EXTRACTORS[name](feeds["raw_catalog"])
    if name in _STOP_FEED_EXTRACTORS:
        return _STOP_FEED_EXTRACTORS[name](feeds["raw_busstops"])
    if name == "users":
        return users(feeds["raw_loans"], feeds["raw_busstops"])
    loadable = filter_loadable_loans(
        feeds["raw_loans"], extract_loan_parents(feeds, precomputed or {})
    )
    return _LOAN_FEED_EXTRACTORS[name](loadable)


def extract_loan_parents(
    feeds: Mapping[str, DataFrame], precomputed: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the candidate rows of the three parent tables that loans reference."""
    names = [foreign_key.parent.name for foreign_key in LOANS.foreign_keys]
    return {
        name: (
            precomputed[name]
            if name in precomputed
            else extract_candidates(feeds, name)
        )
        for name in names
    }


def extract_all_candidates(feeds: Database) -> dict[str, DataFrame]:
    """Extract the candidate rows of every table, for callers that read them once.

    Only ``users`` is materialized, because three tables need it. The rest stay lazy so that Spark
    can apply column pruning and predicate pushdown.
    """
    precomputed = {"users": materialize(extract_candidates(feeds, "users"))}
    return {
        name: extract_candidates(feeds, name, precomputed)
        for name in TABLES
        if name not in precomputed
    } | precomputed


@contextmanager
def staging(
    feeds: Database, names: Collection[str] = TABLES
) -> Iterator[Mapping[str, DataFrame]]:
    """Materialize the candidate rows of several tables in the background, for repeated reads.

    Each feed is scanned and parsed once for all tables, and is also exposed under its own name.
    Loans and posts share the joins that resolve their foreign keys.
    """
    required_feeds = (
        [STOP_FEED] if _STOP_FEED_EXTRACTORS.keys() >= set(names) else FEEDS
    )
    parsers = {feed.name: feed.parse for feed in required_feeds}

    def parse_feed(name: str) -> DataFrame:
        if not is_small(raw_df := feeds[name]):
            return materialize(parsers[name](raw_df))
        # A small feed is a single split. Repartition it so downstream work doesn't wait on one core.
        return materialize(parsers[name](raw_df.repartition(_PARSING_TASKS)))

    def stage_loadable_loans(_: str) -> DataFrame:
        return materialize(
            filter_loadable_loans(
                staged["raw_loans"], extract_loan_parents(staged, staged)
            )
        )

    def stage_loan_feed_table(name: str) -> DataFrame:
        return materialize(_LOAN_FEED_EXTRACTORS[name](staged["loadable"]))

    with PendingTables(feeds.spark) as staged:
        staged.start(parsers, parse_feed)
        non_loan_tables = [name for name in names if name not in _LOAN_FEED_EXTRACTORS]
        staged.start(
            non_loan_tables, lambda name: materialize(extract_candidates(staged, name))
        )
        if loan_feed_tables := [
            name for name in names if name in _LOAN_FEED_EXTRACTORS
        ]:
            staged.start(["loadable"], stage_loadable_loans)
            staged.start(loan_feed_tables, stage_loan_feed_table)
        yield staged
