"""Exact top-N item co-occurrence: for each item, the items that share the most baskets with it.

Baskets are never exploded into one row per pair. Instead, each item receives the contents of its
baskets as arrays, and a task counts them and returns the item's top neighbors. An item with too
many entries for one task is split across shards, and Spark sums the partial counts.

A basket of k items is still read k times, so a few very large baskets would dominate the cost.
These large baskets (``giant`` in column names) are therefore encoded as a bitmask per item instead
of as arrays. Their contribution to a pair's count is the number of bits set in both masks.

Pairs that co-occur only in large baskets need a separate pass. Items with the same mask have the
same counts there, so only the first few per mask, in tie-break order, are candidates. Masks are
compared block by block within tasks, and only for items whose top N could still change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfroute.operators.joins import lookup, union_all
from shelfroute.operators.ranking import top_n_per_key
from shelfroute.operators.running import with_row_numbers
from shelfroute.sources.scratch import materialize

# Larger baskets are split into blocks of about this many items to spread them across tasks.
BLOCK_ITEMS = 256
# Approximate number of array entries that a task counts at a time.
MAX_SHARD_ENTRIES = 2_000_000
# Number of masks from each side that one task compares.
BLOCK_MASKS = 8192

_WORD_BITS = 64
_MASK_BATCH_SIZE = 64


def find_top_cooccurrences(
    memberships: DataFrame,
    *,
    n: int,
    min_shared: int,
    block_items: int = BLOCK_ITEMS,
    tally_entries: int = MAX_SHARD_ENTRIES,
    block_masks: int = BLOCK_MASKS,
) -> DataFrame:
    """Return each item's top ``n`` neighbors among those sharing at least ``min_shared`` baskets.

    ``memberships`` has two columns: a basket and an item ID (long). The result has the item's
    ``id``, the rank ``place``, the neighbor ``other`` and ``n_shared``. The lowest ID wins ties.
    """
    basket_items = memberships.toDF("basket", "id").dropna().distinct()
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    basket_items = materialize(lookup(basket_items, basket_sizes, "basket", "inner"))
    large_baskets = materialize(_index_large_baskets(basket_items, block_items))
    n_large_baskets = large_baskets.count()
    basket_items = lookup(basket_items, large_baskets, "basket")

    item_stats = materialize(
        _compute_item_stats(basket_items, n_large_baskets, min_shared)
    )
    regular_basket_items = lookup(
        basket_items.where(col("giant").isNull()), item_stats, "id", "inner"
    )
    n_shards = greatest(
        ceil(item_stats.agg(F.sum("load")).scalar() / tally_entries),
        lit(memberships.sparkSession.sparkContext.defaultParallelism),
    )
    pair_counts = (
        _shard_baskets(regular_basket_items, block_items, tally_entries)
        .withColumn("shard", pmod("shard", n_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _count_cooccurrences(shard, n, min_shared),
            "id long, other long, in_ordinary long, in_giants long",
        )
    )
    top_pairs = _select_top_pairs(pair_counts, n, min_shared)
    if n_large_baskets >= min_shared:
        top_pairs = materialize(top_pairs)
        large_basket_pairs = _find_top_pairs_in_large_baskets(
            item_stats, top_pairs, n, min_shared, block_masks
        )
        top_pairs = _select_top_pairs(
            union_all([top_pairs, large_basket_pairs]), n, min_shared
        )
    return top_pairs.select("id", "place", "other", "n_shared")


def _select_top_pairs(pair_counts: DataFrame, n: int, min_shared: int) -> DataFrame:
    pair_totals = (
        pair_counts.groupBy("id", "other")
        .agg(
            F.sum("in_ordinary").alias("in_ordinary"),
            F.max("in_giants").alias("in_giants"),
        )
        .withColumn("n_shared", col("in_ordinary") + col("in_giants"))
        .where(col("n_shared") >= min_shared)
    )
    return top_n_per_key(pair_totals, "id", [desc("n_shared"), "other"], n)


def _index_large_baskets(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Assign a zero-based bit index, ``giant``, to baskets that cost less as a bit than as an array.

    This covers every basket that contains at least 1/64 of all items. It also covers the largest
    baskets, as long as the number of masks their bits can form does not exceed the basket size.
    """
    candidates = (
        basket_items.where(col("size") > block_items)
        .select("basket", "size")
        .distinct()
    )
    ranked = with_row_numbers(
        candidates.withColumn("all", lit(True)), "all", [desc("size"), "basket"]
    )
    is_dense = (
        col("size") * _WORD_BITS >= basket_items.agg(count_distinct("id")).scalar()
    )
    large_baskets = ranked.where(is_dense | (col("place") <= log2("size")))
    return large_baskets.select("basket", (col("place") - 1).cast("int").alias("giant"))


def _compute_item_stats(
    basket_items: DataFrame, n_large_baskets: int, min_shared: int
) -> DataFrame:
    """Compute statistics for the items that appear in at least ``min_shared`` baskets.

    ``mask`` is a bitmask of the item's large baskets, stored as an array of longs. ``load`` is the
    total size of its other baskets.
    """
    bit = expr("1L << giant")
    word_index = floor(col("giant") / _WORD_BITS)
    word_indices = range(max(n_large_baskets - 1, 0) // _WORD_BITS + 1)
    return (
        basket_items.groupBy("id")
        .agg(
            count("*").alias("n_baskets"),
            count("giant").alias("n_giants"),
            array(
                *(bit_or(when(word_index == i, bit).otherwise(0)) for i in word_indices)
            ).alias("mask"),
            F.sum(when(word_index.isNull(), col("size"))).alias("load"),
        )
        .where(col("n_baskets") >= min_shared)
        .drop("n_baskets")
    )


def _shard_baskets(
    basket_items: DataFrame, block_items: int, max_shard_entries: int
) -> DataFrame:
    """Return one row per item and block of its baskets. Rows of one item split share a ``shard``."""
    n_blocks = ceil(col("size") / block_items)
    block = pmod(xxhash64("id"), n_blocks)
    other_block = col("any_block")
    # An item is in every block pair with its block as source or target. Most baskets have one pair.
    block_pairs = array_distinct(
        array(block * n_blocks + other_block, other_block * n_blocks + block)
    )
    is_source = floor(col("parcel") / n_blocks) == block
    is_target = col("parcel") % n_blocks == block
    n_splits = ceil(col("load") / max_shard_entries)
    shard = xxhash64("id", pmod(xxhash64("basket", "parcel"), n_splits))
    target = struct(
        shard.alias("shard"), "id", "mask", (n_splits > 1).alias("is_split")
    )
    return (
        basket_items.withColumn("any_block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("parcel", explode(block_pairs))
        .withColumns(
            {
                "sent": when(is_source, struct("id", "mask")),
                "address": when(is_target, target),
            }
        )
        # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
        .repartition("basket", "parcel")
        .groupBy("basket", "parcel")
        .agg(
            collect_list("sent").alias("sent"),
            collect_list("address").alias("addresses"),
        )
        .withColumns({"others": col("sent.id"), "other_masks": col("sent.mask")})
        .select(inline("addresses"), "others", "other_masks")
    )


def _count_cooccurrences(shard: pa.Table, n: int, min_shared: int) -> pa.Table:
    """Return the top ``n`` pairs of each unsplit item and all partial counts of split items."""
    ids, first_rows, id_codes = np.unique(
        shard["id"], return_index=True, return_inverse=True
    )
    masks = _masks_to_matrix(shard["mask"])[first_rows]
    is_split = shard["is_split"].to_numpy()[first_rows]
    others = shard["others"].combine_chunks()
    other_codes, other_ids = pd.factorize(others.flatten().to_numpy())
    other_masks = np.empty((len(other_ids), masks.shape[1]), np.uint64)
    other_masks[other_codes] = _masks_to_matrix(pc.list_flatten(shard["other_masks"]))

    pair_codes = id_codes.repeat(others.value_lengths()) * len(other_ids) + other_codes
    pair_codes, counts = np.unique(pair_codes, return_counts=True)
    # Prune early: most pairs occur once and qualify only if large baskets or other splits add more.
    min_counts = np.where(is_split, 1, min_shared - _count_bits(masks))
    is_candidate = counts >= min_counts[pair_codes // len(other_ids)]
    item_idx, other_idx = np.divmod(pair_codes[is_candidate], len(other_ids))
    pairs = pd.DataFrame(
        {
            "id": ids[item_idx],
            "other": other_ids[other_idx],
            "in_ordinary": counts[is_candidate],
            "in_giants": _count_bits(masks[item_idx] & other_masks[other_idx]),
        }
    )
    total = pairs["in_ordinary"] + pairs["in_giants"]
    is_neighbor = pairs["id"] != pairs["other"]
    qualified = pairs.assign(total=total)[
        is_neighbor & ~is_split[item_idx] & (total >= min_shared)
    ]
    top_pairs = (
        qualified.sort_values(["total", "other"], ascending=[False, True])
        .groupby("id")
        .head(n)
    )
    result = pd.concat(
        [top_pairs[pairs.columns], pairs[is_neighbor & is_split[item_idx]]]
    )
    return pa.Table.from_pandas(result, preserve_index=False)


def _masks_to_matrix(masks: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(masks).to_numpy().view(np.uint64).reshape(len(masks), -1)


def _count_bits(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(masks).sum(axis=-1, dtype=np.int64)


def _find_top_pairs_in_large_baskets(
    item_stats: DataFrame,
    top_pairs: DataFrame,
    n: int,
    min_shared: int,
    block_masks: int,
) -> DataFrame:
    """Return the top pairs when only co-occurrences in large baskets are counted."""
    eligible = item_stats.where(col("n_giants") >= min_shared)
    cutoffs = top_pairs.where(col("place") == n).select("id", "n_shared")
    query_items = eligible.join(cutoffs, "id", "left").where(
        "(n_shared > n_giants) IS NOT TRUE"
    )
    masks = materialize(query_items.select("mask").distinct())
    # Keep n + 1 throughout, because self-pairs are filtered out at the end.
    candidates = materialize(
        top_n_per_key(eligible, "mask", ["id"], n + 1).select("id", "mask")
    )
    n_row_blocks, n_column_blocks = (
        df.count() // block_masks + 1 for df in (masks, candidates)
    )

    def hash_to_block(key: str, n_blocks: int) -> Column:
        return pmod(F.hash(key), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    by_row = masks.withColumn("row", hash_to_block("mask", n_row_blocks))
    by_column = candidates.withColumn("column", hash_to_block("id", n_column_blocks))
    block_matches = (
        by_row.withColumn("column", explode_blocks(n_column_blocks))
        .groupBy("row", "column")
        .cogroup(
            by_column.withColumn("row", explode_blocks(n_row_blocks)).groupBy(
                "row", "column"
            )
        )
        .applyInArrow(
            lambda left, right: _compare_masks(left, right, n + 1),
            "mask array<long>, other long, in_giants long",
        )
    )
    neighbors = top_n_per_key(
        block_matches, "mask", [desc("in_giants"), "other"], n + 1
    )
    return (
        lookup(query_items, neighbors, "mask", "inner")
        .where(col("id") != col("other"))
        .select("id", "other", lit(0).alias("in_ordinary"), "in_giants")
    )


def _compare_masks(masks: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """For each mask in a block, return the ``n`` candidates that share the most set bits with it."""
    candidates, n = candidates.sort_by("id"), min(n, len(candidates))
    # Each sort key encodes a candidate's shared bit count and its position; lower is better.
    sort_keys = np.zeros((len(masks), n), np.int64)
    if sort_keys.size:
        left = _masks_to_matrix(masks["mask"])
        right = _masks_to_matrix(candidates["mask"]).T.copy()
        for start in range(0, len(left), _MASK_BATCH_SIZE):
            batch = slice(start, start + _MASK_BATCH_SIZE)
            shared_counts = np.bitwise_count(left[batch, :, None] & right).sum(
                axis=1, dtype=np.int64
            )
            batch_sort_keys = np.arange(len(candidates)) - shared_counts * len(
                candidates
            )
            sort_keys[batch] = np.partition(batch_sort_keys, n - 1)[:, :n]
    negated_counts, positions = np.divmod(sort_keys.ravel(), max(len(candidates), 1))
    return pa.table(
        {
            "mask": masks["mask"].take(np.arange(len(masks)).repeat(n)),
            "other": candidates["id"].take(positions),
            "in_giants": -negated_counts,
        }
    )
