"""Desk requests. Each has the requesting user's ID and its own timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfroute.functions.dates import to_day
from shelfroute.functions.lending import is_banned
from shelfroute.operators.joins import lookup

CHECKOUT = "checkout"
RESERVE = "reserve"
RETURN = "return"
REQUEST_KINDS = (CHECKOUT, RESERVE, RETURN)

# Argument columns per request kind. A return closes a copy's open row regardless of who returns it.
ARGUMENTS_BY_KIND = {
    CHECKOUT: ("user_id", "signature"),
    RESERVE: ("user_id", "isbn", "pickup_date"),
    RETURN: ("signature",),
}


def get_requests_by_kind(request_log: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated requests of one kind, with their argument columns and ``day``."""
    return (
        request_log.filter(col("kind") == kind)
        .select("request_id", "requested_at", *ARGUMENTS_BY_KIND[kind])
        .distinct()
        .withColumns({"kind": lit(kind), "day": to_day("requested_at")})
    )


def with_user(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's ``town`` and ``province``, and the ``user_known`` and ``banned`` flags."""
    return (
        lookup(
            requests, users.select("user_id", "town", "province", "ban_up2"), "user_id"
        )
        .withColumns(
            {"user_known": col("town").isNotNull(), "banned": is_banned(col("day"))}
        )
        .drop("ban_up2")
    )
