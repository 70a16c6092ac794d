"""Many-to-one joins that handle skewed join keys.

Only :func:`broadcast_if_small` and :func:`split_by_bloom_filter` use broadcast hints, both on data
of bounded size. Elsewhere Spark broadcasts a side that it has measured to be small, and otherwise
shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shelfroute.sources.scratch import estimated_bytes

JoinKey = str | Sequence[str]

# About 64 MB as a hash table.
MAX_BROADCAST_VALUES = 2_000_000
# Bloom filter size in 64-bit words. The false positive rate is about 1 in 15 at ten million keys.
SIEVE_WORDS = 1 << 20

_MATCH_COL = "_match"


def key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup(
    rows: DataFrame, table: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a table with few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no later step relies on their partitioning. Aggregating by the join key just before or after
    the join silently prevents this. Joining on an extra column derived from the key forces
    dedicated shuffles, so the join can always be split. That column is nearly constant, so it adds
    almost nothing to the shuffle size.
    """
    key_cols = key_columns(key)
    derived_key = F.hash(*key_cols) == 0
    left = rows.withColumn(_MATCH_COL, derived_key)
    right = table.withColumn(_MATCH_COL, derived_key)
    return left.join(right, [*key_cols, _MATCH_COL], how).drop(_MATCH_COL)


def flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a non-null boolean ``flag`` marking the rows that match ``keys``, which must be distinct."""
    joined = lookup(rows, keys.withColumn(flag, lit(True)), keys.columns)
    return joined.withColumn(flag, col(flag).isNotNull())


def filter_by_keys(table: DataFrame, rows: DataFrame, key: JoinKey) -> DataFrame:
    """Filter a large table to the keys present in ``rows``.

    If ``rows`` is small, its keys are broadcast and the table is scanned without a shuffle. An
    outer join from ``rows`` to the table could not avoid that shuffle.
    """
    return lookup(
        table, rows.select(*key_columns(key)).distinct(), key, "left_semi"
    ).select(*table.columns)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(rows) <= max(threshold, 0)


def split_by_bloom_filter(
    table: DataFrame, rows: DataFrame, key: JoinKey
) -> tuple[DataFrame, DataFrame]:
    """Split a large table, without shuffling it, into possible matches for ``rows`` and non-matches.

    The Bloom filter has a bounded size, so false positives increase with the number of keys. The
    first result holds every match plus those false positives, so an exact join must follow.
    ``rows`` is evaluated one extra time, so it must be deterministic and should be cheap to
    compute. A small table is not split.
    """
    key_cols = key_columns(key)
    keys = rows.select(*key_cols)
    # Equal values of different types have different hashes.
    if is_broadcastable(table) or keys.dtypes != table.select(*key_cols).dtypes:
        return table, table.limit(0)
    key_hash = xxhash64(*key_cols)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    one = lit(1).cast("long")
    bits = lit(0).cast("long")
    for shift in (46, 52, 58):
        bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bits).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (
        bits.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return table.join(bloom_filter, may_match, "left_semi"), table.join(
        bloom_filter, may_match, "left_anti"
    )


def bloom_prefilter(table: DataFrame, rows: DataFrame, key: JoinKey) -> DataFrame:
    """Filter a table to possible join matches for ``rows``; see :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(table, rows, key)[0]


def anti_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of ``keys``. Rows the Bloom filter rules out skip the shuffle."""

    def anti_join(rows: DataFrame) -> DataFrame:
        return lookup(rows, keys, keys.columns, "left_anti").select(*table.columns)

    if is_broadcastable(keys):
        return anti_join(table)
    candidates, unmatched = split_by_bloom_filter(table, keys, keys.columns)
    return anti_join(candidates).union(unmatched)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a single integer column if ``max_rows``, an upper bound on its length, is small.

    Spark learns the size of a filtered table too late to avoid shuffling the other side.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_VALUES else df


def upsert(
    existing: DataFrame,
    rows: DataFrame,
    key: JoinKey,
    deleted_keys: DataFrame | None = None,
) -> DataFrame:
    """Return ``existing`` with ``deleted_keys`` removed and ``rows`` inserted or replaced by key."""
    key_cols = key_columns(key)
    keys_to_drop = rows.select(*key_cols)
    if deleted_keys is not None:
        keys_to_drop = keys_to_drop.unionByName(deleted_keys.select(*key_cols))
    return (
        anti_join_keys(existing, keys_to_drop)
        .unionByName(rows)
        .select(*existing.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
