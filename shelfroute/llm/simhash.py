"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance *k* are split into *k* // 2 + 1 segments, at least one
segment differs in at most one bit. They therefore share a variant of that segment in which one bit
is a wildcard. Joining on the 64 variants of each fingerprint and verifying the distance finds every
near-duplicate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    xxhash64,
)

from shelfroute.llm.arrays import bounded_slices, concat_ranges
from shelfroute.llm.buckets import (
    TileBatch,
    assign_block,
    label_components,
    read_tiles,
    partition_into_tiles,
)
from shelfroute.llm.texts import map_texts, row_struct
from shelfroute.operators.components import connected_components
from shelfroute.operators.joins import lookup, union_all
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 1024

_SHINGLES_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and
    a text with no words returns 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_links(tiles, max_distance) for tiles in read_tiles(batches)
        )

    # Each bucket covers two segment values, so segment counts are enough to detect hot buckets.
    segments = _split_into_segments(fingerprints, max_distance)
    segment_counts = segments.groupBy(segments.drop("id").columns).count()
    hot_buckets = (
        _expand_wildcard_variants(segment_counts.filter(2 * col("count") > block_rows))
        .groupBy("bucket")
        .agg(ceil(F.sum("count") / block_rows).alias("n_blocks"))
    )
    entries = lookup(
        _expand_wildcard_variants(segments), materialize(hot_buckets), "bucket"
    ).fillna(1, "n_blocks")
    tiles = partition_into_tiles(entries, assign_block("n_blocks"), col("n_blocks"))
    return tiles.mapInArrow(verify_candidates, "a long, b long")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the lowest id in its cluster.

    Texts with no words have fingerprint 0 and are clustered normally. Clustering depends only on
    text: duplicate rows share a cluster, while different texts with the same id need not. Null ids
    are ignored in the minimum, so ``component_id`` is null only if all ids in a cluster are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = _with_component_roots(fingerprints, max_distance)
    min_ids = clustered.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    components = lookup(clustered, min_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, components, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster: the one with the lowest id.

    Null ids sort last and the text hash breaks ties. Any remaining tie is resolved arbitrarily.
    """
    clustered = _with_component_roots(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = clustered.groupBy("root").agg(F.min("first").alias("identity"))
    # Join and deduplicate in a single aggregation so that the texts are shuffled only once.
    return (
        union_all([docs.select(_document_key(), row_struct()), canonical_keys])
        .groupBy("identity")
        .agg(
            any_value("row", ignoreNulls=True).alias("row"),
            count("root").alias("n_roots"),
        )
        .filter(col("n_roots") > 0)
        .select("row.*")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the hexadecimal fingerprint and near-duplicate cluster of every document."""
    clusters = cluster_by_simhash(Database(spark, data_dir).read("documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), BITS // 4, "0"))
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents sharing an id and sorts by retention priority."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = map_texts(lambda text: fingerprint(text, shingle_words), "text", "long")
    return materialize(docs.select(_document_key(), simhash.alias("fingerprint")))


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document key and component ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance))
    return lookup(
        distinct, roots.toDF("fingerprint", "root"), "fingerprint"
    ).withColumn("root", coalesce("root", "fingerprint"))


def _split_into_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint (``id``) into segments with ``start``, ``width`` and ``value``."""
    n_segments = max(2, max_distance // 2 + 1)
    bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    layout = [
        struct(lit(start).alias("start"), lit(stop - start).alias("width"))
        for start, stop in pairwise(bounds)
    ]
    segments = fingerprints.select(
        col("fingerprint").alias("id"), inline(array(*layout))
    )
    return segments.withColumn("value", expr("(id >>> start) & ~(-1L << width)"))


def _expand_wildcard_variants(segments: DataFrame) -> DataFrame:
    """Emit one row per segment bit; ``bucket`` encodes the wildcard position and the other bits."""
    variants = segments.withColumn("bit", explode(sequence(lit(0), col("width") - 1)))
    return variants.withColumn(
        "bucket", expr(f"(value & ~(1L << bit)) * {BITS} + start + bit")
    )


def _find_spanning_links(tiles: TileBatch, max_distance: int) -> pa.RecordBatch:
    hashes = tiles.members["id"].to_numpy()
    distinct, nodes = np.unique(hashes, return_inverse=True)
    n_left = tiles.left_stops - tiles.starts
    left_indices = concat_ranges(tiles.starts, n_left)
    candidate_starts = np.maximum(
        np.repeat(tiles.right_starts, n_left), left_indices + 1
    )
    n_candidates = np.repeat(tiles.stops, n_left) - candidate_starts

    roots = np.arange(len(distinct))
    for chunk in bounded_slices(n_candidates, _PAIRS_AT_ONCE):
        left = np.repeat(left_indices[chunk], n_candidates[chunk])
        right = concat_ranges(candidate_starts[chunk], n_candidates[chunk])
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        left = roots[nodes[left[is_match]]]
        right = roots[nodes[right[is_match]]]
        roots = label_components(len(distinct), left, right)[roots]
    is_non_root = distinct[roots] != distinct
    return pa.record_batch(
        {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
    )
