"""All archives and corruptions in these tests are synthetic."""

import gzip
import hashlib
import random
import re
from datetime import datetime
from itertools import accumulate, product
from unittest import mock

from pyspark.sql.functions import col, lit

from shelfroute.llm import stored_bytes
from shelfroute.llm.fixity import (
    audit_trees,
    audit_replica,
    build_tree,
    fixity_audit,
    load_tree,
    find_suspect_records,
)
from shelfroute.llm.warc import read_records, build_resource_record, write_archives
from tests.llm.corpus import with_clashing_columns
from tests.support import rows, settings


def make_record(record_id, payload=None):
    payload = random.Random(record_id).randbytes(3000) if payload is None else payload
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def make_numbered_records(prefix, n):
    return [make_record(f"{prefix}{i:04d}") for i in range(n)]


def write_replica(replica_dir, archives):
    for name, parts in archives.items():
        (replica_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (replica_dir / name).write_bytes(b"".join(parts))
    return str(replica_dir)


def test_record_offsets_and_digests_are_correct_across_splits(
    spark, tmp_path, small_pieces
):
    records = [
        *make_numbered_records("r", 100),
        make_record("empty", b""),
        make_record("long", bytes(500_000)),
    ]
    record_with_markers = make_record("quoting", b"see WARC/1.1\r\nand WARC/1.0")
    archives = {
        "a b/plain.warc": records,
        "packed.warc.gz": map(gzip.compress, records),
    }
    replica_dir = write_replica(
        tmp_path,
        archives | {"odd.warc": [b"junk", record_with_markers], "none.warc": []},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        records_df = read_records(spark, replica_dir)
    offsets = list(accumulate(map(len, records), initial=0))
    assert rows(
        records_df.filter("archive != 'odd.warc'"),
        "archive",
        "offset",
        "length",
        "digest",
    ) == [
        (name, offset, len(record), hashlib.sha256(record).digest())
        for name in archives
        for offset, record in zip(offsets, records)
    ]
    assert rows(
        records_df.filter("archive = 'odd.warc'"), "offset", "length", "record_id"
    ) == [
        (0, 4, None),
        (4, len(record_with_markers), "quoting"),
    ]


def test_written_archives_can_be_parsed_by_content_length(spark, tmp_path):
    pages = [
        (1, "http://a.test/\r\n", "<p>été\r\n\r\n"),
        *[(2, None, None)] * 2,
        (None, "", "x"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(pages, "n long, url string, html string")
    )
    record_col = build_resource_record(
        col("n"), col("url"), col("html"), datetime(2030, 1, 2)
    )
    records_df = pages.withColumns(
        {"archive": lit("one"), "position": col("n"), "record": record_col}
    )
    write_archives(records_df.repartition("archive"), str(tmp_path / "out"))

    (path,) = tmp_path.glob("out/archive=one/part-*")
    remaining = gzip.decompress(path.read_bytes())
    payloads = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(
            re.fullmatch(rb"(?s)WARC/1.1\r\n.*Content-Length: (\d+)", header)[1]
        )
        assert remaining[length : length + 4] == b"\r\n\r\n"
        payloads.append(remaining[:length].decode())
        remaining = remaining[length + 4 :]
    assert payloads == ["x", "<p>été\r\n\r\n", "", ""]
    assert rows(
        read_records(spark, str(tmp_path / "out")), "archive", "target_uri"
    ) == [
        ("one", "http://a.test/"),
        *[("one", None)] * 3,
    ]


def test_audit_scans_only_mismatched_branches_and_locates_corruption(
    spark, tmp_path, output_dir
):
    large, (a, b, c), size = (
        make_numbered_records("l", 2000),
        make_numbered_records("s", 3),
        len(make_record("s0000")),
    )
    bit_flipped = bytearray(large[1500])
    bit_flipped[2000] ^= 1
    trusted = {name: [a, b, c] for name in ("sound", "cut", "swapped")}
    trusted |= {"large": large, "lost": [a], "twins": [a, a, b]}
    corrupted = {
        "sound": [a, b, c],
        "large": [*large[:1500], bit_flipped, *large[1501:]],
        "cut": [a, b[:99]],
        "swapped": [a, c, b],
        "twins": [a, b],
        "stray": [c],
    }
    build_tree(spark, write_replica(tmp_path / "trusted", trusted), output_dir)
    trees = load_tree(spark, output_dir), build_tree(
        spark, write_replica(tmp_path / "copy", corrupted)
    )

    assert (
        find_suspect_records(*trees)[0].filter("archive = 'large'").count()
        <= 65536 // size + 1
    )
    assert rows(
        audit_trees(*trees), "archive", "record_id", "status", "offset", "found_offset"
    ) == [
        ("cut", "s0001", "corrupt", size, size),
        ("cut", "s0002", "missing", 2 * size, None),
        ("large", "l1500", "corrupt", 1500 * size, 1500 * size),
        ("lost", "s0000", "missing", 0, None),
        ("sound", None, "intact", 0, 0),
        ("stray", "s0002", "unexpected", None, 0),
        ("swapped", "s0001", "moved", size, 2 * size),
        ("swapped", "s0002", "moved", 2 * size, size),
        ("twins", "s0000", "missing", size, None),
        ("twins", "s0001", "moved", 2 * size, size),
    ]


def test_truncated_gzip_archive_is_read_up_to_truncation(spark, tmp_path):
    compressed = b"".join(map(gzip.compress, make_numbered_records("r", 100)))
    records_df = read_records(
        spark,
        write_replica(
            tmp_path, {"a.warc.gz": [compressed[: len(compressed) // 2 + 99]]}
        ),
    )
    assert 40 <= records_df.count() <= 51


def test_audit_resumes_after_corrupt_gzip_member_and_never_reports_it_intact(
    spark, tmp_path
):
    members = [
        gzip.compress(record, compresslevel=0)
        for record in make_numbered_records("r", 30)
    ]

    def corrupt_at(offset):
        member = bytearray(members[1])
        member[offset] ^= 0xFF
        return [members[0], member, *members[2:]]

    pairs = {
        "sound": (members, members),
        "payload": (members, corrupt_at(2000)),
        "header": (members[:3], corrupt_at(0)[:3]),
        "overrun": (members[:4], [members[0], members[1][:99], *members[2:4]]),
        "prefixed": (members[:1], [b"\xef\xbb\xbf", members[0]]),
        "shared": (corrupt_at(2000), corrupt_at(2000)),
        "tail": (
            corrupt_at(0),
            [*corrupt_at(0)[:-1], gzip.compress(make_record("r0029", b"other"))],
        ),
        "trusted": (corrupt_at(2000), members),
    }
    replica_dirs = [
        write_replica(
            tmp_path / str(side),
            {f"{name}.gz": pair[side] for name, pair in pairs.items()},
        )
        for side in (0, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        findings_df = audit_replica(spark, *replica_dirs)
    assert rows(findings_df, "archive", "record_id", "status") == [
        ("header.gz", "r0001", "missing"),
        ("header.gz", "r0002", "moved"),
        ("header.gz", None, "unreadable"),
        ("overrun.gz", "r0001", "unreadable"),
        ("overrun.gz", "r0002", "moved"),
        ("payload.gz", "r0001", "unreadable"),
        ("prefixed.gz", "r0000", "moved"),
        ("prefixed.gz", None, "unreadable"),
        ("shared.gz", "r0001", "unreadable"),
        ("sound.gz", None, "intact"),
        ("tail.gz", "r0029", "corrupt"),
        ("tail.gz", None, "unreadable"),
        ("trusted.gz", "r0001", "unreadable"),
    ]
    moved_df = findings_df.filter("archive = 'overrun.gz' AND status = 'moved'")
    assert rows(moved_df, "n_records") == [(2,)]


def generate_corruptions(data, rng):
    bom, marker = b"\xef\xbb\xbf", b"WARC/1."
    yield from (
        data,
        b"",
        bom,
        marker,
        data[7:],
        data + marker,
        data + b"\n",
        data + b"\0",
    )
    yield from (bom + data, bom + data + marker, bom + data + b"\n", marker + data)
    for offset in [*range(10), len(data) - 1, *rng.sample(range(len(data)), 5)]:
        yield data[:offset] + bytes([data[offset] ^ 1 << rng.randrange(8)]) + data[
            offset + 1 :
        ]
    for offset in [0, len(data) - 1, *rng.sample(range(len(data)), 3)]:
        yield data[:offset] + data[offset + 1 :]
        yield data[:offset] + rng.randbytes(1) + data[offset:]


def test_archive_is_intact_iff_byte_identical(spark, tmp_path):
    rng, pairs = random.Random(1), {}
    for n_records, suffix in product((1, 3), (".warc", ".warc.gz")):
        records = [make_record(f"r{n}", rng.randbytes(60)) for n in range(n_records)]
        data = b"".join(
            map(gzip.compress, records) if suffix.endswith("gz") else records
        )
        for n, variant in enumerate(generate_corruptions(data, rng)):
            pairs[f"{n_records}-{n}{suffix}"] = data, variant
        for prefix, variant in product(("_é ", ".", "_old/"), (data, b"lost")):
            pairs[f"{prefix}{n_records}-{len(variant)}{suffix}"] = data, variant
    pairs |= {"same.bz2": (b"opaque", b"opaque"), "other.zst": (b"opaque", b"Opaque")}
    trusted_dir, replica_dir = (
        write_replica(
            tmp_path / str(side), {name: [pair[side]] for name, pair in pairs.items()}
        )
        for side in (0, 1)
    )
    findings = rows(
        fixity_audit(spark, trusted_dir, replica=replica_dir), "archive", "status"
    )
    assert {(name, status == "intact") for name, status in findings} == {
        (name, expected == stored) for name, (expected, stored) in pairs.items()
    }
    assert ("3-4.warc", "corrupt") in findings and (
        "3-16.warc.gz",
        "repacked",
    ) in findings


def test_records_shifted_by_one_deletion_are_merged_into_one_finding(spark, tmp_path):
    records = make_numbered_records("r", 500)
    size = len(make_record("r0000"))
    trusted_dir = write_replica(tmp_path / "trusted", {"a": records})
    findings_df = audit_replica(
        spark, trusted_dir, write_replica(tmp_path / "copy", {"a": records[1:]})
    )
    assert rows(
        findings_df,
        "status",
        "record_id",
        "offset",
        "found_offset",
        "length",
        "n_records",
    ) == [
        ("missing", "r0000", 0, None, size, 1),
        ("moved", "r0001", size, 0, 499 * size, 499),
    ]


def test_gzip_member_longer_than_lookahead_is_read_in_bounded_memory():
    records = [
        make_record("long", random.Random(1).randbytes(2_000_000)),
        make_record("next"),
    ]
    compressed = b"".join(map(gzip.compress, records))
    delimiters = stored_bytes.PartDelimiters(b"WARC/1.", b"\r\n\r\n")
    buffer_sizes = []

    def scan_parts(data):
        def iter_chunks():
            for offset in range(0, len(data), 1000):
                buffer_sizes.append(offset - stream.n_taken)
                yield data[offset : offset + 1000]

        stream = stored_bytes._PeekableStream(iter_chunks())
        with mock.patch.object(stored_bytes, "LOOKAHEAD_BYTES", 100_000):
            return [
                (row[3], row[5])
                for row in stored_bytes._iter_file_parts("a.gz", stream, delimiters)
            ]

    expected = [(hashlib.sha256(record).digest(), False) for record in records]
    assert scan_parts(compressed) == expected
    (_, is_unreadable), next_part = scan_parts(
        compressed[:900_000] + b"x" + compressed[900_001:]
    )
    assert is_unreadable and next_part == expected[1] and max(buffer_sizes) < 150_000


def test_empty_replicas(spark, tmp_path):
    assert rows(audit_replica(spark, str(tmp_path), str(tmp_path))) == []
