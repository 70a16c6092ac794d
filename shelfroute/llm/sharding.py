"""Uniform random shuffle into exact-size shards, with a single exchange of the rows.

Based on Gustedt, "Efficient Sampling of Random Permutations" (2008). Under a uniform permutation,
the row counts sent from each partition to each shard follow a multivariate hypergeometric
distribution. This *communication matrix* is sampled first. Each partition then permutes its rows
and assigns them to shards according to its row of the matrix, and each shard permutes the rows it
receives. Everything runs as Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    to_json,
    try_element_at,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfroute.llm.hypergeometric import sample_multivariate_hypergeometric
from shelfroute.llm.texts import row_struct
from shelfroute.operators.running import get_max_chunk_rows
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.files import glob
from shelfroute.sources.scratch import empty_table, materialize

N_SHARDS = 24
# Per-record overhead in bytes, such as an id or a length prefix.
RECORD_OVERHEAD = 8
# Shards are split into pieces of about this many stored bytes, so no task holds a whole shard.
PIECE_BYTES = 16 << 20
# Broadcast matrices of up to 256 MiB. Joining a larger one costs an extra shuffle of the rows.
BROADCAST_CELLS = 1 << 25

# ``monotonically_increasing_id`` stores the row index within a partition in its low bits.
_PLACE_BITS = 33
# JSON serialization would otherwise truncate timestamps to milliseconds.
_WHOLE_TIMES = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HHmmss.SSSSSS"
)


def shuffle_into_shards(
    df: DataFrame, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it, uniformly at random.

    Shards have equal row counts, with any remainder spread over the first shards, and slots are
    contiguous. Assignment ignores column values, so nulls, long texts and duplicate rows need no
    special handling and there is no key skew. Existing ``shard`` or ``slot`` columns are replaced.
    With fewer rows than shards, the last shards are empty. The result is deterministic for the same
    rows, partitioning, order and ``seed``. The matrix has one cell per partition and shard, so use
    at most about a thousand shards; :func:`write_shards` writes as many files per shard as needed.
    """
    if n_shards < 1:
        raise ValueError("there must be a shard at least")
    # Materialize so that the counts remain valid if a lost task is retried.
    permuted = materialize(
        df.select(
            row_struct(), _seeded_hash(seed, "send", monotonically_increasing_id())
        )
        .sortWithinPartitions("send")
        .select("row", monotonically_increasing_id().alias("origin"))
    ).withColumn("partition", shiftright("origin", _PLACE_BITS))
    file_stats = permuted.groupBy(
        "partition", "_metadata.file_path", "_metadata.file_size"
    )
    file_stats = materialize(file_stats.agg(F.count("*").alias("n_rows")))
    n_rows, n_bytes, n_partitions = file_stats.agg(
        *map(zeroifnull, [F.sum("n_rows"), F.sum("file_size"), F.max("partition") + 1])
    ).first()

    shard_sizes = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    matrix = sample_communication_matrix(file_stats, n_partitions, shard_sizes, seed)
    end_offsets = materialize(
        matrix.select("partition", _cumulative_sums("counts").alias("ends"))
    )
    if n_partitions * n_shards <= BROADCAST_CELLS:
        end_offsets = broadcast(end_offsets)
    sharded = _with_shard(permuted.join(end_offsets, "partition"), n_shards)

    n_pieces = math.ceil(
        max(n_bytes / PIECE_BYTES, n_rows / get_max_chunk_rows(df.sparkSession), 1)
    )
    shuffled = _with_slot(sharded, math.ceil(n_pieces / n_shards), seed)
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return shuffled.select(
        *[col("row")[name].alias(name) for name in data_cols], "shard", "slot"
    )


def sample_communication_matrix(
    partitions: DataFrame, n_partitions: int, shard_sizes: list[int], seed: int
) -> DataFrame:
    """Sample the per-shard row ``counts`` for each ``partition``, given its ``n_rows``.

    Recursively bisects the partition range and splits the shard sizes between the two halves.
    Samples at the same level are independent and are drawn in parallel.
    """
    total_counts = from_json(lit(str(shard_sizes)), "array<long>").alias("counts")
    spans = partitions.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("span"), total_counts
    )
    for bit in reversed(range(max(n_partitions - 1, 0).bit_length())):
        left_sizes = partitions.groupBy(
            shiftright("partition", bit + 1).alias("span")
        ).agg(expr(f"sum(if(bit_get(partition, {bit}) = 0, n_rows, 0)) AS n_first"))
        span_seed = _seeded_hash(seed, f"split {bit}", col("span"))
        left_counts = sample_multivariate_hypergeometric(
            col("counts"), col("n_first"), span_seed
        )
        right_counts = zip_with("counts", "first", lambda total, left: total - left)
        spans = (
            spans.join(left_sizes.hint("shuffle_hash"), "span")
            .withColumn("first", left_counts)
            .select(
                "span", posexplode(array("first", right_counts)).alias("half", "counts")
            )
            .selectExpr("2 * span + half AS span", "counts")
        )
    return spans.withColumnRenamed("span", "partition")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`shuffle_into_shards` output to new shard directories, files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def build_shard_index(
    spark: SparkSession, path: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Index the expected shards by reading the :func:`write_shards` output at ``path``.

    Each shard reports ``n_rows`` and is ``gapless`` if every slot up to its maximum occurs exactly
    once. The ``checksum`` covers every value and its slot, and is independent of file layout. Store
    the index with the shards: a truncated or missing shard in a copy is detected by comparing
    indexes. A shard with no files has zero rows and checksum 0.
    """
    if not glob(spark, f"{path}/shard=*"):
        sharded = empty_table(spark, "shard int, slot long")
    else:
        sharded = spark.read.parquet(path)
    row_json = to_json(struct("*"), {"timeZone": "UTC", **_WHOLE_TIMES})
    slot_stats = sharded.groupBy("shard", "slot").agg(
        F.count("*").alias("n_rows"), bit_xor(xxhash64(row_json)).alias("checksum")
    )
    shard_stats = slot_stats.groupBy("shard").agg(
        F.sum("n_rows").alias("n_rows"),
        expr(
            "max(n_rows) = 1 AND min(slot) = 0 AND max(slot) = count(*) - 1 AS gapless"
        ),
        bit_xor("checksum").alias("checksum"),
    )
    expected = spark.range(n_shards).selectExpr("int(id) AS shard")
    return (
        expected.join(shard_stats, "shard", "full")
        .fillna(0, ["n_rows", "checksum"])
        .fillna(True)
    )


def uniform_shards(
    spark: SparkSession, data_dir: DataDir, *, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts and return their assignments.

    A null text has zero bytes and checksum 0. ``law`` is always ``rows``, as shards are balanced by
    row count. ``grown_shard`` is null because changing the shard count requires a new sample.
    """
    docs = Database(spark, data_dir).read("documents").select("doc_id", "text")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return shuffle_into_shards(docs, n_shards, seed).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _seeded_hash(seed: int, salt: str, column: Column) -> Column:
    return xxhash64(lit(seed).cast("long"), lit(salt), column).alias(salt)


def _cumulative_sums(counts_col: str) -> Column:
    def append_total(acc: Column, count: Column) -> Column:
        return array_append(acc, zeroifnull(try_element_at(acc, lit(-1))) + count)

    return aggregate(counts_col, array().cast("array<long>"), append_total)


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` by binary search for the first offset in ``ends`` above the row's index."""
    row_index = f"origin % {1 << _PLACE_BITS}"
    df = df.withColumn("shard", lit(0))
    for step in reversed([1 << bit for bit in range((n_shards - 1).bit_length())]):
        shard_expr = (
            f"if(get(ends, shard + {step - 1}) <= {row_index}, shard + {step}, shard)"
        )
        df = df.withColumn("shard", expr(shard_expr))
    return df.drop("ends")


def _with_slot(sharded: DataFrame, n_pieces: int, seed: int) -> DataFrame:
    """Add ``slot``, permuting each shard uniformly by a random piece and a random sort key."""
    origin = col("origin")
    sharded = sharded.withColumn(
        "piece", pmod(_seeded_hash(seed, "piece", origin), lit(n_pieces))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    piece_offsets = (
        sharded.groupBy("shard", "piece").count().withColumn("end", running_count)
    )
    piece_window = Window.partitionBy("shard", "piece").orderBy(
        _seeded_hash(seed, "slot", origin), origin
    )
    return (
        sharded.withColumn("place", row_number().over(piece_window))
        .join(piece_offsets, ["shard", "piece"])
        .withColumn("slot", col("end") - col("count") + col("place") - 1)
    )
