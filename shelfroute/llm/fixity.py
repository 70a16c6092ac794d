"""Fixity audits of WARC replicas with Merkle trees.

Each archive is hashed into a tree with records as leaves, then offset ranges of 64 KiB, 4 MiB and
256 MiB, then the root. Trees are small and can be built where each replica is stored. An audit
compares the roots and descends only into the branches that differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftright,
    struct,
    unhex,
    when,
)

from shelfroute.llm.warc import ordered_sha256, combine_stored_digests, read_records
from shelfroute.operators.joins import lookup, union_all
from shelfroute.operators.running import with_running_aggregates, with_row_numbers
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.parallel import run_in_parallel
from shelfroute.sources.publishing import get_latest_version, publishing
from shelfroute.sources.scratch import materialize

# One entry per level above the leaves, ending with the root. A node covers 2 ** bits bytes.
RANGE_BITS = (16, 22, 28, 63)

# One DataFrame per level, leaves first. Each has ``archive``, ``offset``, ``length``, ``digest``,
# ``stored`` (digest of the compressed bytes) and ``unreadable`` (true if any record below is).
MerkleTree = Sequence[DataFrame]

_BRANCH = ["archive", "parent"]


def build_tree(
    spark: SparkSession, replica_dir: str, output_dir: str | None = None
) -> MerkleTree:
    """Hash the archives under ``replica_dir`` and publish their Merkle trees to ``output_dir``.

    A record belongs to the range in which it starts. A node hashes the offsets, lengths and
    digests of its children in order, so reordering records also changes its digest.
    """
    with publishing(spark, output_dir) as version:
        tree = [version.write("level_0", read_records(spark, replica_dir))]
        location_bytes = [
            unhex(lpad(F.hex(name), 16, "0")) for name in ("offset", "length")
        ]
        digest = ordered_sha256("offset", concat(*location_bytes, "digest"))
        for level, bits in enumerate(RANGE_BITS, start=1):
            nodes = (
                tree[-1]
                .groupBy("archive", _range_start(bits))
                .agg(
                    F.sum("length"),
                    digest,
                    F.max("unreadable"),
                    combine_stored_digests("offset"),
                )
                .toDF("archive", "offset", "length", "digest", "unreadable", "stored")
            )
            tree.append(version.write(f"level_{level}", nodes))
    return tree


def load_tree(spark: SparkSession, output_dir: str) -> MerkleTree:
    """Load the latest trees that :func:`build_tree` published to ``output_dir``."""
    version = get_latest_version(spark, output_dir)
    return [version.read(f"level_{level}") for level in range(len(RANGE_BITS) + 1)]


def find_suspect_records(
    trusted: MerkleTree, replica: MerkleTree
) -> tuple[DataFrame, DataFrame]:
    """Traverse both trees top-down and return their records in the smallest mismatched ranges."""
    nodes = trusted[-1], replica[-1]
    for level, bits in reversed(list(enumerate(RANGE_BITS))):
        branches = materialize(
            _find_mismatches(*nodes).selectExpr("archive", "offset AS parent")
        )
        nodes = tuple(
            lookup(
                tree[level].withColumn("parent", _range_start(bits)),
                branches,
                _BRANCH,
                "semi",
            )
            for tree in (trusted, replica)
        )
    return nodes


def audit_trees(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Compare two trees and return one row per archive whose roots match and one per finding.

    An archive's ``status`` is ``intact`` if and only if its stored bytes are identical and
    readable, and ``repacked`` if only its compressed bytes differ. A finding is a record that is
    ``corrupt`` (its bytes changed), ``missing`` or ``unexpected``, or a range of ``n_records``
    undamaged records that have ``moved`` together, for example because earlier data was lost. A
    range reports the identifiers and digest of its first record. ``offset``, ``length`` and
    ``digest`` come from the trusted tree, and the ``found_...`` columns from the replica.

    A record that either side could not decompress is ``unreadable``, even if both have the same
    damage, and its archive is never intact.

    If an archive exists on only one side, all its records are missing or unexpected. A record with
    a corrupted id is reported as both. Duplicate records are paired in offset order. Two empty
    replicas produce no rows.
    """
    mismatches = materialize(_find_mismatches(*find_suspect_records(trusted, replica)))
    paired_by_digest = _pair_by_occurrence(mismatches, col("record.digest"))
    expected = col("expected")
    found = col("found")
    is_matched = expected.isNotNull() & found.isNotNull()
    record_key = coalesce("record.record_id", col("record.offset").cast("string"))
    paired_by_id = _pair_by_occurrence(paired_by_digest.filter(~is_matched), record_key)

    record_status = (
        when(is_matched, "corrupt")
        .when(found.isNull(), "missing")
        .otherwise("unexpected")
    )
    archive_status = expr("if(expected.stored <=> found.stored, 'intact', 'repacked')")
    findings = union_all(
        [
            _merge_moved_ranges(paired_by_digest.filter(is_matched)).withColumn(
                "status", lit("moved")
            ),
            paired_by_id.withColumns({"status": record_status, "n_records": lit(1)}),
            _join_expected_and_found(trusted[-1], replica[-1])
            .filter((expected["digest"] == found["digest"]) & ~_is_unreadable())
            .withColumn("status", archive_status),
        ]
    )
    return findings.select(
        "archive",
        when(_is_unreadable(), "unreadable").otherwise(col("status")).alias("status"),
        *(
            coalesce(expected, found)[name].alias(name)
            for name in ("record_id", "target_uri")
        ),
        *_location_columns(expected, ""),
        *_location_columns(found, "found_"),
        "n_records",
    )


def audit_replica(spark: SparkSession, trusted_dir: str, replica_dir: str) -> DataFrame:
    """Hash two directories of WARC archives and report where the second differs from the first."""
    directories = {"trusted": trusted_dir, "replica": replica_dir}
    return audit_trees(
        *run_in_parallel(
            spark, directories, lambda side: build_tree(spark, directories[side])
        ).values()
    )


def fixity_audit(spark: SparkSession, data_dir: DataDir, *, replica: str) -> DataFrame:
    """Report where a replica differs from the trusted WARC archives in ``data_dir``."""
    (trusted_dir,) = Database(spark, data_dir).data_dirs
    return audit_replica(spark, trusted_dir, replica)


def _merge_moved_ranges(moved: DataFrame) -> DataFrame:
    """Merge contiguous readable records with the same offset shift (gaps and islands)."""
    unreadable_key = when(_is_unreadable(), col("expected.offset")).alias("apart")
    moved = moved.withColumn(
        "way", struct(expr("found.offset - expected.offset AS by"), unreadable_key)
    )
    running_aggregates = {"before": (F.sum, col("expected.length"))}
    total_length = F.sum("expected.length")
    return (
        with_running_aggregates(
            moved, ["archive", "way"], ["expected.offset"], running_aggregates
        )
        .groupBy("archive", "way", expr("expected.offset - zeroifnull(before) AS gaps"))
        .agg(
            *[
                F.min(side).withField("length", total_length).alias(side)
                for side in ("expected", "found")
            ],
            count("*").alias("n_records"),
        )
        .drop("way", "gaps")
    )


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits)


def _join_expected_and_found(expected: DataFrame, found: DataFrame) -> DataFrame:
    def to_struct(nodes: DataFrame, side: str) -> DataFrame:
        return nodes.select(
            "archive", "offset", struct(*nodes.drop("archive")).alias(side)
        )

    return to_struct(expected, "expected").join(
        to_struct(found, "found"), ["archive", "offset"], "full"
    )


def _find_mismatches(expected: DataFrame, found: DataFrame) -> DataFrame:
    digest_differs = expr("expected.digest IS DISTINCT FROM found.digest")
    return _join_expected_and_found(expected, found).filter(
        digest_differs | _is_unreadable()
    )


def _is_unreadable() -> Column:
    return expr("expected.unreadable IS TRUE OR found.unreadable IS TRUE")


def _pair_by_occurrence(df: DataFrame, key: Column) -> DataFrame:
    """Pair the n-th ``expected`` record of each key with the n-th ``found`` record."""
    records = df.unpivot("archive", ["expected", "found"], "side", "record").dropna()
    records = records.withColumn("key", key)
    numbered = with_row_numbers(records, ["archive", "key", "side"], ["record.offset"])
    side_columns = [
        F.max(when(col("side") == side, col("record"))).alias(side)
        for side in ("expected", "found")
    ]
    return materialize(
        numbered.groupBy("archive", "key", "place")
        .agg(*side_columns)
        .drop("key", "place")
    )


def _location_columns(record: Column, prefix: str) -> list[Column]:
    return [
        record["offset"].alias(f"{prefix}offset"),
        record["length"].alias(f"{prefix}length"),
        lower(F.hex(record["digest"])).alias(f"{prefix}digest"),
    ]
