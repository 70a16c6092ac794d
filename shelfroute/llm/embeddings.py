"""Near-duplicate embedding detection using E8 lattice LSH and cosine similarity verification.

Only ids and short bit sketches are shuffled at first. A full vector is sent to a cell only if that
cell holds another sketch within the Hamming distance threshold, so a random collision costs a few
bit operations and no vector shuffle.

Similar vectors share many cells, and a pair is counted only in the largest of them. Pairs already
compared in a larger cell are not regrouped, so most cells need no comparisons at all. The core of a
hot cell is verified against its centroid, so near duplicates cost no more than exact duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from shelfroute.llm.arrays import sizes_to_offsets
from shelfroute.llm.buckets import (
    TileBatch,
    assign_block,
    label_components,
    read_tiles,
    partition_into_tiles,
)
from shelfroute.llm.lattice import LatticeHash, max_hamming_distance
from shelfroute.operators.components import connected_components
from shelfroute.operators.joins import lookup
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize, materialize_with_metrics

MIN_COSINE = 0.95
BLOCK_ROWS = 512
SAMPLE_VECTORS = 2000

_VECTORS_AT_ONCE = 512
_ROUNDING = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: LatticeHash | None = None,
    block_rows: int = BLOCK_ROWS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they share a cell (their own or a probed one) and their double-precision
    cosine similarity is at least ``min_cosine``. The default hashing has about 99% recall at 0.95
    and near-perfect recall above that. It uses finer cells for larger inputs, estimating cell
    occupancy from a sample of about ``sample_vectors``; all vectors are still hashed. ``n_links``
    is the number of directly linked rows, ``component_id`` is the minimum id in the connected
    component, and ``kept`` is true for rows that have that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked. Duplicate rows link to each other and get the
    same result. ``component_id`` is null only if the component has no non-null id.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), "embedding", _embedding_digest()
    )
    points, metrics = materialize_with_metrics(
        vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            any_value("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("id", monotonically_increasing_id()),
        n=count("*"),
    )
    hashing = hashing or _fit_lattice_hash(
        points, metrics.n, sample_vectors, min_cosine
    )
    candidates = materialize(
        points.join(_find_candidate_cells(points, hashing, min_cosine), "id")
    )
    cliques = materialize(
        _find_cliques(candidates.filter(col("crowd") > block_rows), min_cosine)
    )
    tile_links = _build_tiles(candidates, cliques, block_rows).mapInArrow(
        lambda batches: (
            _verify_candidate_pairs(tiles, min_cosine) for tiles in read_tiles(batches)
        ),
        "id long, linked long, n_links long",
    )
    links = materialize(tile_links.unionByName(_build_clique_links(cliques)))
    roots = connected_components(links.select("id", "linked")).toDF("id", "root")
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    clustered = (
        points.join(roots, "id", "left")
        .join(link_counts, "id", "left")
        .select(
            "digest",
            "first_id",
            coalesce("root", "id").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    min_ids = clustered.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_id = coalesce("component_id", "vec_id")
    return lookup(
        vectors.drop("embedding"), lookup(clustered, min_ids, "root"), "digest"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster all embeddings, regardless of label, into connected components at cosine >= 0.95."""
    return cluster_embeddings(Database(spark, data_dir).read("embeddings"))


def _embedding_digest() -> Column:
    """Return a 128-bit hash for exact deduplication, or null if the vector can't be normalized."""
    values = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max(values), -array_min(values))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists(values, isnull)
    hashes = [lpad(F.hex(xxhash64(lit(salt), values)), 16, "0") for salt in range(2)]
    return when(is_valid, unhex(concat(*hashes))).alias("digest")


def _fit_lattice_hash(
    points: DataFrame, n_points: int, sample_size: int, min_cosine: float
) -> LatticeHash:
    """Sample about ``sample_size`` vectors and fit a hash to those of the most common dimension."""
    sampled = points.filter(
        pmod(xxhash64("digest"), lit(max(n_points, 1))) < sample_size
    )
    if not len(
        sample := sampled.select("embedding").toArrow()["embedding"].combine_chunks()
    ):
        return LatticeHash()
    dimensions = sample.value_lengths().to_numpy()
    same_dimension = sample.filter(dimensions == np.bincount(dimensions).argmax())
    return LatticeHash().fitted(_to_unit_vectors(same_dimension), n_points, min_cosine)


def _find_candidate_cells(
    points: DataFrame, hashing: LatticeHash, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return each vector's candidate ``cells``, largest first, and max cell size (``crowd``)."""
    cells = points.select("id", "embedding").mapInArrow(
        partial(_hash_embeddings, hashing=hashing),
        "id long, low long, high long, cells array<long>",
    )
    entries = materialize(cells).withColumn("bucket", explode("cells")).drop("cells")
    # Range partitioning by cell and id spreads a hot cell across many tasks. Most entries are
    # filtered out at this stage.
    sorted_entries = entries.repartitionByRange("bucket", "id").sortWithinPartitions(
        "bucket"
    )
    drop_isolated = partial(
        _drop_isolated_entries, most_bits=max_hamming_distance(min_cosine)
    )
    entries = materialize(
        sorted_entries.mapInArrow(drop_isolated, "id long, bucket long")
    )
    cell_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    largest_first = sort_array(collect_set(struct("count", "bucket")), asc=False)
    return (
        lookup(entries, cell_sizes, "bucket", "inner")
        .groupBy("id")
        .agg(largest_first["bucket"].alias("cells"), F.max("count").alias("crowd"))
    )


def _find_cliques(hot_points: DataFrame, min_cosine: float) -> DataFrame:
    """Find vectors within half the threshold angle of their cluster centroid, which form a clique.

    A dense cluster spans several cells, so each cell is mapped to the most common first cell among
    its members.
    """
    hot_points = hot_points.withColumn("first", col("cells")[0])
    cell_to_clique = (
        hot_points.select(explode("cells").alias("bucket"), "first")
        .groupBy("bucket", "first")
        .count()
        .groupBy("bucket")
        .agg(bitwise_not(max_by("first", struct("count", "first"))))
        .toDF("first", "clique")
    )
    normalized = lookup(hot_points, cell_to_clique, "first").select(
        "id", "copies", "clique", _l2_normalize(col("embedding")).alias("unit")
    )
    sums = sort_array(collect_list(struct("pos", "sum")))["sum"]
    centroids = (
        normalized.select("clique", posexplode("unit"))
        .groupBy("clique", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("clique")
        .agg(_l2_normalize(sums).alias("centre"))
    )
    cosine = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    is_in_core = cosine > math.sqrt((1 + min_cosine) / 2) + _ROUNDING
    # Floating-point sums are order-dependent, so materialize to give task retries the same centroid.
    return (
        lookup(normalized, materialize(centroids), "clique")
        .filter(is_in_core)
        .drop("unit", "centre")
    )


def _l2_normalize(vector: Column) -> Column:
    def divide_by(norm: Column) -> Column:
        return transform(vector, lambda x: try_divide(x, norm))

    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x), divide_by)


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("id").alias("linked"), F.sum("copies").alias("n")
    )
    return lookup(cliques, totals, "clique").selectExpr(
        "id", "linked", "n - copies AS n_links"
    )


def _build_tiles(
    candidates: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Shuffle vectors, with their ``earlier`` cells, into tiles for cells that may yield new pairs.

    A clique is treated as the first cell of its members. Within each cell, the largest group
    (``party``) sharing an earlier first cell is compared only with the other vectors, not itself.
    """
    members = candidates.join(cliques.drop("copies"), "id", "left").withColumn(
        "cells", array_compact(array_prepend("cells", col("clique")))
    )
    assignments = (
        members.select("*", posexplode("cells").alias("place", "bucket"))
        .filter("bucket IS DISTINCT FROM clique")
        .selectExpr("id", "place", "bucket", "if(place > 0, cells[0], NULL) AS party")
    )
    largest_group = F.max(when(isnotnull("party"), struct("count", "party")))
    group_size = coalesce(largest_group["count"], lit(0))
    block_counts = (
        assignments.groupBy("bucket", "party")
        .count()
        .groupBy("bucket")
        .agg(
            largest_group["party"].alias("largest_party"),
            ceil(group_size / block_rows).alias("party_blocks"),
            ceil((F.sum("count") - group_size) / block_rows).alias("other_blocks"),
        )
        .filter(col("other_blocks") > 0)
    )
    entries = lookup(assignments, block_counts, "bucket", "inner").join(members, "id")
    entries = entries.withColumn("earlier", F.slice("cells", 1, col("place")))
    in_group = col("party") == col("largest_party")
    other_blocks = col("other_blocks")
    group_block = other_blocks + assign_block("party_blocks")
    block = when(in_group, group_block).otherwise(assign_block("other_blocks"))
    n_partner_blocks = other_blocks + when(in_group, 0).otherwise(col("party_blocks"))
    return partition_into_tiles(
        entries, block, n_partner_blocks, "embedding", "copies", "earlier"
    )


def _hash_embeddings(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    projection = cache(hashing.projection)
    planes = cache(hashing.planes)
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            same_dimension = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dimension), _VECTORS_AT_ONCE):
                chunk = same_dimension.slice(start, _VECTORS_AT_ONCE)
                unit_vectors = _to_unit_vectors(chunk["embedding"])
                keys = hashing.cells(unit_vectors, projection(dimension))
                cells = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])
                low, high = hashing.sketches(unit_vectors, planes(dimension)).T
                columns = [chunk["id"], low, high, cells.cast(pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["id", "low", "high", "cells"])


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = _rescale_vectors(
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _drop_isolated_entries(
    batches: Iterator[pa.RecordBatch], most_bits: int
) -> Iterator[pa.RecordBatch]:
    """Drop entries with no other sketch in their cell within Hamming distance ``most_bits``.

    Entries must be sorted by cell. The first and last cells of a batch are always kept, because
    they may continue in another batch. Each entry scans its cell and stops at the first match.
    """
    for batch in filter(len, batches):
        buckets, low, high = (
            batch[name].to_numpy() for name in ("bucket", "low", "high")
        )
        starts = buckets.searchsorted(buckets)
        sizes = buckets.searchsorted(buckets, "right") - starts
        keep_mask = (buckets == buckets[0]) | (buckets == buckets[-1])
        pending, step = np.flatnonzero(~keep_mask & (sizes > 1)), 1
        while len(pending):
            other = (
                starts[pending] + (pending - starts[pending] + step) % sizes[pending]
            )
            diff_bits = (
                (half[pending] ^ half[other]).view(np.uint64) for half in (low, high)
            )
            keep_mask[pending] = sum(map(np.bitwise_count, diff_bits)) <= most_bits
            step += 1
            pending = pending[~keep_mask[pending] & (sizes[pending] > step)]
        yield batch.select(["id", "bucket"]).filter(keep_mask)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale to near unit length by powers of two, which preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _verify_candidate_pairs(tiles: TileBatch, min_cosine: float) -> pa.RecordBatch:
    """Count each member's links and map it to a representative of its component within the tile.

    A pair may share many cells, and is counted only in the first of them.
    """
    members, *bounds = tiles
    copies = members["copies"].to_numpy()
    values, value_offsets = _flatten_with_offsets(members["embedding"])
    earlier_cells, earlier_offsets = _flatten_with_offsets(members["earlier"])
    n_links = np.zeros(len(members), np.int64)
    representatives = np.arange(len(members))

    for start, left_stop, right_start, stop in zip(
        *(bound.tolist() for bound in bounds)
    ):
        size = stop - start
        left = slice(left_stop - start)
        right = slice(right_start - start, None)
        vectors = _rescale_vectors(
            values[value_offsets[start] : value_offsets[stop]].reshape(size, -1)
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        adjacency = np.zeros((size, size), bool)
        adjacency[left, right] = cosines >= min_cosine
        np.fill_diagonal(adjacency, False)
        if adjacency.any():
            adjacency = (adjacency | adjacency.T) & ~_cell_overlap_matrix(
                earlier_cells, earlier_offsets[start : stop + 1]
            )
            n_links[start:stop] = adjacency @ copies[start:stop]
            representatives[start:stop] = start + label_components(
                size, *adjacency.nonzero()
            )

    ids = members["id"]
    links = pa.record_batch(
        {"id": ids, "linked": ids.take(representatives), "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _cell_overlap_matrix(cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix of which cell lists at ``offsets`` intersect, using one bitset per cell."""
    size = len(offsets) - 1
    row_indices = np.repeat(np.arange(size), np.diff(offsets))
    unique_cells, cell_indices = np.unique(
        cells[offsets[0] : offsets[-1]], return_inverse=True
    )
    cell_bitsets = np.zeros((len(unique_cells), size // 64 + 1), "<i8")
    np.bitwise_or.at(
        cell_bitsets, (cell_indices, row_indices // 64), 1 << row_indices % 64
    )
    overlaps = np.zeros((size, cell_bitsets.shape[1]), "<i8")
    np.bitwise_or.at(overlaps, row_indices, cell_bitsets[cell_indices])
    return np.unpackbits(
        overlaps.view(np.uint8), axis=1, count=size, bitorder="little"
    ).view(bool)
