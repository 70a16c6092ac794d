"""Top-N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from shelfroute.operators.joins import JoinKey, key_columns


def top_n_per_key(
    df: DataFrame, key: JoinKey, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    each task before the shuffle, so a very large group never lands whole in one partition.
    """
    window = Window.partitionBy(*key_columns(key)).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, key: JoinKey, order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, key, order_by, 1).drop("place")
