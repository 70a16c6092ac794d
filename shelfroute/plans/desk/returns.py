"""Return-only processing. No replay is needed: only the first valid return of a copy succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfroute.functions.choices import first_matching_label
from shelfroute.functions.dates import day_start
from shelfroute.functions.lending import is_open
from shelfroute.operators.joins import flag_matches, lookup

RETURN_REPORT_COLUMNS = ("request_id", "outcome", "holder_id", "stopdate")


def resolve_returns(
    requests: DataFrame, loans: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve return requests as if they were processed sequentially by ``request_id``.

    A return closes the copy's only open row, whether it is a loan or a reservation.
    """
    open_rows = (
        loans.filter(is_open())
        .groupBy("signature")
        .agg(
            count("*").alias("n_open"),
            F.min("user_id").alias("holder_id"),
            F.min("stopdate").alias("stopdate"),
        )
        .transform(
            flag_matches,
            users.select(col("user_id").alias("holder_id")),
            "holder_known",
        )
    )
    enriched_requests = lookup(requests, open_rows, "signature")
    is_after_stopdate = col("requested_at") > day_start("stopdate")
    first_valid_returns = (
        enriched_requests.filter(
            (col("n_open") == 1) & col("holder_known") & is_after_stopdate
        )
        .groupBy("signature")
        .agg(F.min("request_id").alias("winner"))
    )
    outcome = first_matching_label(
        {
            "nothing_open": col("n_open").isNull()
            | (col("request_id") > col("winner")),
            "ambiguous": col("n_open") > 1,
            "unknown_user": ~col("holder_known"),
            "before_stopdate": ~is_after_stopdate,
        },
        otherwise="returned",
    )
    has_match = ~col("outcome").isin("nothing_open", "ambiguous")
    return (
        lookup(enriched_requests, first_valid_returns, "signature")
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(has_match, col(name)) for name in ("holder_id", "stopdate")}
        )
        .select(*RETURN_REPORT_COLUMNS, "signature", "requested_at")
    )
