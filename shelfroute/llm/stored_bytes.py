"""Read raw file bytes in bounded memory and split the content at a marker.

Gzip files are decompressed member by member, so a corrupt member does not affect the others.
"""

from __future__ import annotations

import hashlib
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

GZIP = ".gz"
# How far ahead a gzip member is validated before its content is used. Roughly bounds the buffer.
LOOKAHEAD_BYTES = 1 << 25

_MEMBER_START = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_HEAD_BYTES = 1 << 16
_BATCH_ROWS = 1000
# Makes the text source return the raw compressed bytes, for any file system and file size.
_AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": GZIP,
    # The same setting under the name used by Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": GZIP,
}
_PART = {
    "file": ("string", pa.string()),
    "position": ("long", pa.int64()),
    "length": ("long", pa.int64()),
    "digest": ("binary", pa.binary()),
    "head": ("binary", pa.binary()),
    "unreadable": ("boolean", pa.bool_()),
    "stored": ("binary", pa.binary()),
}


class PartDelimiters(NamedTuple):
    """Delimiters for splitting a file: ``marker`` starts a part, ``head_end`` ends its header."""

    marker: bytes
    head_end: bytes


class CorruptSpan(NamedTuple):
    """The length and SHA-256 digest of a byte range that could not be decompressed."""

    length: int
    digest: bytes


def read_gzip_parts(
    spark: SparkSession, folder: str, cuts: PartDelimiters
) -> DataFrame:
    """Read the gzip files that Spark lists under ``folder`` and split their content into parts.

    Each part has a ``file``, ``position``, ``length``, ``digest`` and ``head``. A corrupt member
    ends in an ``unreadable`` part whose digest covers the compressed bytes up to the next valid
    member. If that part has no content, its length is also that of the compressed bytes. On a
    file's last part, ``stored`` holds the digest of the whole raw file.
    """
    lines = (
        spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False, **_AS_STORED
        )
        .text(folder, lineSep="\n")
        .filter(col("_metadata.file_name").endswith(GZIP))
        .select(
            "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
        )
    )

    def extract_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        columns = (
            [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch))
        for (file, size), file_rows in groupby(rows, key=lambda row: row[:2]):
            stream = _PeekableStream(
                _rejoin_lines((line for _, _, line in file_rows), size)
            )
            yield from _iter_file_parts(file, stream, cuts)
            # The text source strips a leading BOM, which can only be detected from the file size.
            if size - stream.n_taken == len(BOM_UTF8):
                yield file, -1, len(BOM_UTF8), hashlib.sha256(
                    BOM_UTF8
                ).digest(), b"", True, None
            elif size != stream.n_taken:
                raise OSError(f"{file} was not read as its {size} stored bytes")

    return _map_to_parts(lines, extract_parts)


def read_parts_with_pyarrow(
    spark: SparkSession, uris: list[str], cuts: PartDelimiters
) -> DataFrame:
    """Like :func:`read_gzip_parts`, but tasks use PyArrow to open files Spark will not read."""

    def extract_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            file_system, path = FileSystem.from_uri(
                quote(file.replace("s3a:", "s3:", 1), "%/:@=")
            )
            with file_system.open_input_stream(path, compression=None) as stream:
                chunks = iter(lambda: stream.read(_HEAD_BYTES), b"")
                yield from _iter_file_parts(file, _PeekableStream(chunks), cuts)

    return _map_to_parts(spark.createDataFrame(pa.table({"file": uris})), extract_parts)


def _map_to_parts(df: DataFrame, extract_parts) -> DataFrame:
    def batch_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = extract_parts(batches)
        schema = pa.schema({n: dtype for n, (_, dtype) in _PART.items()})
        while rows := list(islice(parts, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(
        batch_parts, ", ".join(f"{n} {dtype}" for n, (dtype, _) in _PART.items())
    )


def _rejoin_lines(lines: Iterator[bytes], size: int) -> Iterator[bytes]:
    n_bytes = 0
    for index, line in enumerate(lines):
        yield (chunk := b"\n" + line if index else line)
        n_bytes += len(chunk)
    if size - n_bytes in (1, 1 + len(BOM_UTF8)):
        yield b"\n"


class _PeekableStream:
    """A forward-only byte stream with a lookahead buffer."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._ahead = chunks, bytearray()
        self.n_taken, self.sha = 0, hashlib.sha256()

    def peek(self, offset: int, size: int = _CHUNK_BYTES) -> bytes:
        while (
            len(self._ahead) < offset + size
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._ahead += chunk
        return bytes(self._ahead[offset : offset + size])

    def take(self, size: int = _CHUNK_BYTES) -> bytes:
        chunk = self.peek(0, min(size, _CHUNK_BYTES))
        del self._ahead[: len(chunk)]
        self.n_taken += len(chunk)
        self.sha.update(chunk)
        return chunk


class _SpanDigest:
    """A bounded-size summary of a byte range: its length, running hash and prefix."""

    def __init__(self, data: bytes = b"", before: _SpanDigest | None = None):
        self.sha = before.sha.copy() if before else hashlib.sha256()
        self.sha.update(data)
        self.length = len(data) + (before.length if before else 0)
        self.start = before.start if before else b""
        self.start += data[: _HEAD_BYTES - len(self.start)]


def _iter_file_parts(
    file: str, stored: _PeekableStream, cuts: PartDelimiters
) -> Iterator[tuple]:
    chunks = _inflate(stored) if file.endswith(GZIP) else iter(stored.take, b"")
    previous = None
    for position, (length, digest, prefix, unreadable) in enumerate(
        _split_at_markers(chunks, cuts.marker)
    ):
        if not length:
            continue
        if previous:
            yield *previous, None
        header = prefix.removeprefix(cuts.marker).partition(cuts.head_end)[0]
        previous = file, position, length, digest, header, unreadable
    if previous:
        yield *previous, stored.sha.digest() if file.endswith(GZIP) else None


def _split_at_markers(
    chunks: Iterable[bytes | CorruptSpan | None], marker: bytes
) -> Iterator[tuple[int, bytes, bytes, bool]]:
    """Split a stream at ``marker``, yielding ``(length, digest, prefix, unreadable)`` per part.

    ``pending`` buffers trailing bytes that may start a marker. ``checkpoint`` is the state of the
    current part at the end of the last valid gzip member.
    """
    part = _SpanDigest()
    checkpoint = _SpanDigest()
    pending = b""

    def to_readable_part(span: _SpanDigest) -> tuple[int, bytes, bytes, bool]:
        return span.length, span.sha.digest(), span.start, False

    for chunk in chunks:
        if chunk is None:
            checkpoint = _SpanDigest(pending, part)
        elif isinstance(chunk, CorruptSpan):
            part = _SpanDigest(pending, part)
            yield to_readable_part(checkpoint)
            prefix = b"" if checkpoint.length else part.start
            yield part.length - checkpoint.length or chunk.length, chunk.digest, prefix, True
            part = _SpanDigest()
            checkpoint = _SpanDigest()
            pending = b""
        else:
            *tails, pending = (pending + chunk).split(marker)
            for tail in tails:
                yield to_readable_part(_SpanDigest(tail, part))
                part = _SpanDigest(marker)
                checkpoint = _SpanDigest()
            part = _SpanDigest(pending[: 1 - len(marker)], part)
            pending = pending[1 - len(marker) :]
    yield to_readable_part(_SpanDigest(pending, part))


def _inflate(stored: _PeekableStream) -> Iterator[bytes | CorruptSpan | None]:
    """Yield each member's decompressed chunks, then None if valid or a :class:`CorruptSpan`."""
    while stored.peek(0, 1):
        start = stored.n_taken
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        # Validate before consuming, since decoding a corrupt member can overrun into valid ones.
        while not inflater.eof and (
            n_valid := _count_valid_bytes(stored, 0, inflater.copy())
        ):
            stop = stored.n_taken + n_valid
            while stored.n_taken < stop:
                yield inflater.decompress(stored.take(stop - stored.n_taken))
        if inflater.eof:
            yield None
            continue
        sha, is_readable = hashlib.sha256(), True
        for chunk in _skip_to_valid_member(
            stored, skipping=int(stored.n_taken == start)
        ):
            sha.update(chunk)
            is_readable = is_readable and (
                yield from _inflate_until_error(inflater, chunk)
            )
        yield CorruptSpan(stored.n_taken - start, sha.digest())


def _count_valid_bytes(stored: _PeekableStream, offset: int, inflater) -> int:
    """Return how many bytes are safe to consume, based on a trial decompression.

    This is the rest of the member, about half the lookahead if the member extends beyond it, or 0
    if the member is corrupt or truncated.
    """
    n_read = 0
    with suppress(zlib.error):
        while chunk := stored.peek(offset + n_read):
            inflater.decompress(chunk)
            n_read += len(chunk)
            if inflater.eof:
                return n_read - len(inflater.unused_data)
            if n_read >= LOOKAHEAD_BYTES:
                return n_read // 2
    return 0


def _skip_to_valid_member(stored: _PeekableStream, skipping: int) -> Iterator[bytes]:
    while window := stored.peek(0, _CHUNK_BYTES + len(_MEMBER_START) - 1):
        while (offset := window.find(_MEMBER_START, skipping)) >= 0:
            if _count_valid_bytes(stored, offset, zlib.decompressobj(_GZIP_FORMAT)):
                yield stored.take(offset)
                return
            skipping = offset + 1
        yield stored.take()
        skipping = 0


def _inflate_until_error(inflater, chunk: bytes) -> Iterator[bytes]:
    """Yield decompressed bytes up to the first error, and return True if there was no error."""
    checkpoint = inflater.copy()
    with suppress(zlib.error):
        yield inflater.decompress(chunk)
        return True
    # A failed call returns no output, so retry byte by byte to recover the data before the error.
    with suppress(zlib.error):
        for offset in range(len(chunk)):
            yield checkpoint.decompress(chunk[offset : offset + 1])
    return False
