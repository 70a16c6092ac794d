"""Write WARC archives and index their records with offsets and digests.

Reads and writes stream through Spark's text source, so large archives are never held in memory.
Uncompressed archives are split across tasks. The text source skips some files and drops some bytes,
so its output is reconciled against a directory listing and the missing data is recovered.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    substring_index,
    unhex,
    url_decode,
    when,
)

from shelfroute.llm.stored_bytes import (
    PartDelimiters,
    read_gzip_parts,
    read_parts_with_pyarrow,
)
from shelfroute.operators.joins import lookup, union_all
from shelfroute.operators.running import with_running_aggregates
from shelfroute.sources import files
from shelfroute.sources.scratch import materialize

_RECORD_MARKER = "WARC/1."
_HEADER_TERMINATOR = "\r\n\r\n"
_RECORD_DELIMITERS = PartDelimiters(
    _RECORD_MARKER.encode(), _HEADER_TERMINATOR.encode()
)
# File extensions that the text source decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def build_resource_record(
    key: Column, uri: Column, payload: Column, captured_at: datetime
) -> Column:
    """Build a WARC resource record for an HTML payload, without the trailing blank line.

    The record ID is derived from ``key`` and ``uri``. ``captured_at`` is in UTC, and nulls are
    written as empty strings.
    """
    uri = regexp_replace(coalesce(uri, lit("")), r"[\r\n]", "")
    payload = coalesce(payload, lit(""))
    id_hash = md5(concat_ws(" ", key, uri))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header = (
        f"{_RECORD_MARKER}1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: %s\r\n"
        f"Content-Type: text/html\r\nContent-Length: %s{_HEADER_TERMINATOR}"
    )
    return concat(format_string(header, uuid, uri, octet_length(payload)), payload)


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write each ``record`` to its ``archive``, sorted by ``position`` within each partition.

    An archive is an ``archive=<name>`` directory with one WARC file per partition that contains its
    records. Repartition by ``archive`` first to get one file per archive. ``output_dir`` must not
    already exist.
    """
    sorted_records = records.sortWithinPartitions("archive", "position").select(
        "archive", "record"
    )
    sorted_records.write.partitionBy("archive").text(
        output_dir, compression, lineSep=_HEADER_TERMINATOR
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index the WARC records under ``input_dir``.

    Each row has ``archive``, ``offset``, ``length``, ``digest``, ``record_id`` and ``target_uri``.
    Every non-empty file is treated as an archive regardless of its name, and is identified by its
    path relative to ``input_dir``. Spark part files in one directory form one concatenated archive.

    For ``.gz`` files, offsets refer to the uncompressed bytes and ``stored`` covers the compressed
    bytes. A corrupt gzip member ends in a record that is flagged ``unreadable`` and hashes the
    compressed bytes, and reading resumes at the next member. Files with other codecs are not
    decompressed and yield a single record with no ID. Any read error is raised.

    Declared lengths are ignored because they may be corrupt. A record spans from one version line
    with a ``WARC-Record-ID`` to the next, so every byte belongs to exactly one record. Any leading
    bytes form a record with no ID. The digest is the record's SHA-256, or a hash of hashes if the
    record has no version line or contains an embedded record marker. Records in gzip files can be
    any size, while a record in an uncompressed file must fit in a task's memory.
    """
    gzip_parts = materialize(
        read_gzip_parts(spark, input_dir, _RECORD_DELIMITERS).transform(
            _with_record_identifiers
        )
    )
    parts = union_all([_read_uncompressed_parts(spark, input_dir), gzip_parts])
    listed_files = [
        uri for uri, size in files.list_file_sizes(spark, input_dir).items() if size
    ]
    listed_files = spark.createDataFrame(
        pa.table({"file": pa.array(listed_files, pa.string())})
    )
    # Collects at most one row per file.
    if skipped_files := listed_files.join(
        parts.select("file").distinct(), "file", "anti"
    ).collect():
        recovered_parts = read_parts_with_pyarrow(
            spark, [file for (file,) in skipped_files], _RECORD_DELIMITERS
        )
        parts = parts.unionByName(
            materialize(_with_record_identifiers(recovered_parts))
        )
    parts = parts.withColumn("archive", _archive_name(spark, input_dir))
    starts_record = col("record_id").isNotNull() | col("unreadable")
    numbered_parts = with_running_aggregates(
        parts.filter(col("length") > 0),
        "archive",
        ["file", "split", "position"],
        {
            "end": (F.sum, col("length")),
            "number": (F.sum, starts_record.cast("long")),
        },
        inclusive=True,
    )
    digest = when(count("*") == 1, F.max("digest")).otherwise(
        ordered_sha256("end", "digest")
    )
    return (
        numbered_parts.groupBy("archive", "number")
        .agg(
            F.min(col("end") - col("length")).alias("offset"),
            F.sum("length").alias("length"),
            digest.alias("digest"),
            F.max("record_id").alias("record_id"),
            F.max("target_uri").alias("target_uri"),
            F.max("unreadable").alias("unreadable"),
            combine_stored_digests("end"),
        )
        .drop("number")
    )


def ordered_sha256(order_by: str, value: Column | str) -> Column:
    """Aggregate a group's binary values into the SHA-256 of their ordered concatenation."""
    values = sort_array(collect_list(struct(order_by, F.hex(value).alias("value"))))[
        "value"
    ]
    return _sha256(unhex(array_join(values, "")))


def combine_stored_digests(order_by: str) -> Column:
    """Aggregate a group's ``stored`` digests into a single digest, or null if there are none."""
    return when(count("stored") > 0, ordered_sha256(order_by, "stored")).alias("stored")


def _read_uncompressed_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split uncompressed files on the record marker, omitting any whose size does not reconcile."""
    lines = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=False).text(
        input_dir, lineSep=_RECORD_MARKER
    )
    value = col("value")
    parts = materialize(
        lines.filter(
            ~col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
        ).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            (octet_length(value).cast("long") + len(_RECORD_MARKER)).alias("length"),
            _sha256(concat(lit(_RECORD_MARKER), value)).alias("digest"),
            *_extract_record_identifiers(value),
            lit(False).alias("unreadable"),
        )
    )

    # A file's first part has no preceding marker. The text source drops a leading BOM and a
    # trailing marker, so use the file size to infer which of them were present.
    n_dropped = F.max("size") - F.sum("length") + len(_RECORD_MARKER)
    sort_key = struct("split", "position")
    bom_and_marker_len = len(BOM_UTF8) + len(_RECORD_MARKER)
    file_bounds = materialize(
        parts.groupBy("file")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("size").alias("end"),
            n_dropped.alias("n_dropped"),
        )
        .filter(
            col("n_dropped").isin(
                0, len(BOM_UTF8), len(_RECORD_MARKER), bom_and_marker_len
            )
        )
    )
    bom = when(
        col("n_dropped").isin(len(BOM_UTF8), bom_and_marker_len), BOM_UTF8
    ).otherwise(b"")
    first_part_exprs = {
        "length": col("length") - len(_RECORD_MARKER) + octet_length(bom),
        "digest": _sha256(concat(lit(b"\0"), bom, "digest")),
    }
    parts = lookup(parts, file_bounds, "file", "inner").withColumns(
        {
            c: when(sort_key == col("first"), expr).otherwise(col(c))
            for c, expr in first_part_exprs.items()
        }
    )
    trailing_markers = file_bounds.filter(
        col("n_dropped") >= len(_RECORD_MARKER)
    ).select(
        "file",
        col("end").alias("split"),
        lit(len(_RECORD_MARKER)).alias("length"),
        _sha256(lit(_RECORD_MARKER)).alias("digest"),
        lit(False).alias("unreadable"),
    )
    return union_all(
        [parts.drop("size", "first", "end", "n_dropped"), trailing_markers]
    )


def _sha256(value: Column) -> Column:
    return unhex(sha2(value, 256))


def _with_record_identifiers(parts: DataFrame) -> DataFrame:
    identifier_cols = _extract_record_identifiers(col("head").cast("string"))
    return parts.select("*", lit(0).alias("split"), *identifier_cols).drop("head")


def _extract_record_identifiers(after_marker: Column) -> list[Column]:
    starts_header = substring(after_marker, 1, 3).isin("0\r\n", "1\r\n")
    header = when(starts_header, substring_index(after_marker, _HEADER_TERMINATOR, 1))
    return [
        _extract_header_field(header, "WARC-Record-ID").alias("record_id"),
        _extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
    ]


def _extract_header_field(header: Column, name: str) -> Column:
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def _archive_name(spark: SparkSession, input_dir: str) -> Column:
    depth = len(re.split("/+", files.glob(spark, input_dir)[0]))
    strip_pattern = rf"^(?:[^/]+/+){{{depth}}}(?:archive=)?|/part-[0-9]+-[^/]*$"
    name = regexp_replace("file", strip_pattern, "")
    return url_decode(replace(name, lit("+"), lit("%2B")))
