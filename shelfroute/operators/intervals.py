"""Interval overlap counts, computed with a sweep line over the endpoints instead of a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, explode, lit, when

from shelfroute.operators.joins import JoinKey
from shelfroute.operators.running import with_running_aggregates


def with_overlapping_intervals(intervals: DataFrame, key: JoinKey) -> DataFrame:
    """For each interval, summarize the others with the same key that are active at its start.

    ``intervals`` has ``start`` and ``end`` columns; ``end`` is null for open-ended intervals. An
    interval is active if it starts strictly before that time and ends strictly after it. Adds the
    number of active intervals, ``n_ongoing``, and their earliest start, ``ongoing_since``.

    The sweep runs backwards in time, so each interval is first seen at its end. The running minimum
    start is then that of the oldest active interval, and one window computes both columns.
    """
    has_duration = col("end").isNull() | (col("end") > col("start"))
    is_start = col("_at_start")
    start_flags = when(has_duration, lit([True, False])).otherwise(lit([True]))
    endpoints = intervals.withColumn("_at_start", explode(start_flags)).withColumn(
        "_time", when(is_start, col("start")).otherwise(col("end"))
    )
    aggregated = with_running_aggregates(
        endpoints,
        key,
        [desc_nulls_first("_time"), desc("_at_start"), "start"],
        {
            "n_ongoing": (
                F.sum,
                when(~is_start, 1).when(has_duration, -1).otherwise(0),
            ),
            "ongoing_since": (F.min, when(~is_start, col("start"))),
        },
        inclusive=True,
    )
    return (
        aggregated.filter(is_start)
        .withColumn("ongoing_since", when(col("n_ongoing") > 0, col("ongoing_since")))
        .drop("_at_start", "_time")
    )
