"""Skew-resistant self-join on hash buckets that avoids materialising a row per pair.

Entries are equi-joined with themselves on their bucket. A hot bucket is split into blocks so that
it is not handled by a single task, and each pair of its blocks forms one *tile*. Callers compare
the members of a tile and emit only enough edges to connect the matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sign,
    xxhash64,
)


def assign_block(n_blocks_col: str) -> Column:
    """Hash each entry's ``id`` to a zero-based block number within its bucket."""
    return pmod(xxhash64("id"), n_blocks_col)


def partition_into_tiles(
    entries_df: DataFrame, block: Column, n_partners: Column, *payload_cols: str
) -> DataFrame:
    """Replicate each entry to the tiles that pair its block with the first ``n_partners`` blocks.

    Rows carry ``id`` and ``payload_cols``, and are partitioned and sorted by bucket and tile.
    """
    partner = col("partner")
    tile = shiftleft(least(block, partner), 32) + greatest(block, partner)
    side = sign(block - partner).cast("byte")
    return (
        entries_df.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select("bucket", tile.alias("tile"), side.alias("side"), "id", *payload_cols)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


class TileBatch(NamedTuple):
    """A batch of complete tiles.

    Each tile compares ``members[start:left_stop]`` with ``members[right_start:stop]``. A block
    paired with itself appears on both sides, so count a pair only if its right index is greater
    than its left index.
    """

    members: pa.RecordBatch
    starts: np.ndarray
    left_stops: np.ndarray
    right_starts: np.ndarray
    stops: np.ndarray


def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Yield the complete tiles of a partition.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for batch in filter(len, batches):
        members = pa.concat_batches([*pending, batch])
        key_changes = np.diff(members["bucket"].to_numpy()) | np.diff(
            members["tile"].to_numpy()
        )
        starts = np.append(0, np.flatnonzero(key_changes) + 1)
        if len(starts) > 1:
            yield _build_tile_batch(members[: starts[-1]], starts)
        pending = [members[starts[-1] :]]
    yield from (
        _build_tile_batch(members, np.array([0, len(members)])) for members in pending
    )


def _build_tile_batch(members: pa.RecordBatch, offsets: np.ndarray) -> TileBatch:
    sides = members["side"].to_numpy()

    def count_per_tile(side: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(sides == side), offsets))

    starts, stops = offsets[:-1], offsets[1:]
    return TileBatch(
        members, starts, stops - count_per_tile(1), starts + count_per_tile(-1), stops
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node id in its connected component.

    Nodes are numbered from 0, and ``left`` and ``right`` hold the endpoints of the undirected edges.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
