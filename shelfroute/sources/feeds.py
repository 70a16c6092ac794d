"""The three raw feeds. Every column arrives as a string and is mapped to its parser."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, substring, trim, when
from pyspark.sql.types import StringType, StructField, StructType

from shelfroute.functions.parsing import (
    date,
    minute_of_day,
    number,
    evaluate_once,
    text,
    timestamp,
)

ColumnParser = Callable[[Column], Column]

# Struct column of a parsed feed that holds, per typed column, the text that failed to parse.
UNPARSED = "unread"

# One bus driver has an invalid birthdate (1970 was not a leap year); replace it with the next day.
IMPOSSIBLE_BIRTHDATE = "29-02-1970"
REPAIRED_BIRTHDATE = "01-03-1970"

_parse_dashed_date = partial(date, separator="-")
_parse_dotted_date = partial(date, separator=".")
_parse_slashed_date = partial(date, separator="/")
_parse_slashed_timestamp = partial(timestamp, separator="/")


def _parse_loan_date(value: Column) -> Column:
    return _parse_slashed_date(substring(trim(value), 1, 10))


def _parse_loan_minute(value: Column) -> Column:
    return minute_of_day(value, hour_at=13, minute_at=16)


def _clean_loan_timestamp(value: Column) -> Column:
    return when(
        _parse_loan_date(value).isNotNull() & _parse_loan_minute(value).isNotNull(),
        text(value),
    )


def _parse_birthdate(value: Column) -> Column:
    needs_repair = trim(value) == IMPOSSIBLE_BIRTHDATE
    return _parse_dashed_date(when(needs_repair, REPAIRED_BIRTHDATE).otherwise(value))


@dataclass(frozen=True)
class Feed:
    """A raw feed definition. ``derived`` maps extra columns to their source column and parser."""

    name: str
    readers: Mapping[str, ColumnParser]
    derived: Mapping[str, tuple[str, ColumnParser]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.readers])

    @property
    def typed_columns(self) -> list[str]:
        return [name for name, parser in self.readers.items() if parser is not text]

    def value(self, name: str) -> Column:
        column, parser = self.derived.get(name) or (name, self.readers[name])
        return parser(col(column))

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse all columns and add :data:`UNPARSED`. The result can replace the raw feed."""
        if UNPARSED in df.columns:
            return df
        parsed = [
            self.value(name).alias(name) for name in (*self.readers, *self.derived)
        ]
        unparsed = [
            when(isnull(name), text(col(UNPARSED)[name])).alias(name)
            for name in self.typed_columns
        ]
        raw_values = struct(*self.typed_columns).alias(UNPARSED)
        return df.select(*parsed, raw_values).withColumn(UNPARSED, struct(*unparsed))

    def clean(self, df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
        """Select cleaned columns, by name or aliased as ``new_name="feed_name"``."""
        sources = {**{name: name for name in columns}, **aliases}
        if UNPARSED in df.columns:
            return df.selectExpr(
                *[f"{source} AS {name}" for name, source in sources.items()]
            )
        parsed = {source: self.value(source) for source in sources.values()}
        # ``stopdate`` is the only parsed value that jobs use as a join key.
        if "stopdate" in parsed:
            parsed["stopdate"] = evaluate_once(parsed["stopdate"])
        return df.select(
            *[parsed[source].alias(name) for name, source in sources.items()]
        )


CATALOG_FEED = Feed(
    "raw_catalog",
    readers={
        "title": text,
        "main_author": text,
        "pub_country": text,
        "original_language": text,
        "pub_date": number,
        "alt_title": text,
        "topic": text,
        "content_notes": text,
        "awards": text,
        "other_authors": text,
        "mention_authors": text,
        "isbn": text,
        "main_language": text,
        "other_languages": text,
        "edition": text,
        "publisher": text,
        "extent": text,
        "series": text,
        "copyright": text,
        "pub_place": text,
        "dimensions": text,
        "physical_features": text,
        "attached_materials": text,
        "notes": text,
        "national_lib_id": text,
        "url": text,
        "signature": text,
    },
)

STOP_FEED = Feed(
    "raw_busstops",
    readers={
        "town": text,
        "province": text,
        "population": number,
        "address": text,
        "has_library": text,
        "route_id": text,
        "stopdate": _parse_dashed_date,
        "stoptime": partial(minute_of_day, hour_at=1, minute_at=4),
        "plate": text,
        "last_itv": partial(timestamp, separator=".", gap=" // "),
        "next_itv": _parse_dotted_date,
        "lib_passport": text,
        "lib_email": text,
        "lib_fullname": text,
        "lib_birthdate": _parse_dashed_date,
        "lib_phone": number,
        "lib_address": text,
        "cont_start": _parse_dotted_date,
        "cont_end": _parse_dotted_date,
    },
    derived={
        "written_birthdate": ("lib_birthdate", text),
        "repaired_birthdate": ("lib_birthdate", _parse_birthdate),
    },
)

LOAN_FEED = Feed(
    "raw_loans",
    readers={
        "user_id": text,
        "passport": text,
        "first_name": text,
        "surname1": text,
        "surname2": text,
        "birthdate": _parse_slashed_date,
        "town": text,
        "address": text,
        "email": text,
        "phone": number,
        "signature": text,
        "date_time": _clean_loan_timestamp,
        "returned_at": _parse_slashed_timestamp,
        "post": text,
        "post_date": _parse_slashed_timestamp,
        "likes": number,
        "dislikes": number,
    },
    derived={
        "stopdate": ("date_time", _parse_loan_date),
        "loan_minute": ("date_time", _parse_loan_minute),
    },
)

FEEDS = (CATALOG_FEED, STOP_FEED, LOAN_FEED)
