"""File system operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's codec, defaulting to Zstandard for much smaller files than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(target).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including its scheme."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, target = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(target) or []
    )


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes by URI, including hidden files like ``_old`` that Spark skips."""
    file_system, root = _resolve_hadoop_path(spark, folder)
    sizes, pending_dirs = {}, [root]
    while pending_dirs:
        for entry in file_system.listStatus(pending_dirs.pop()):
            if entry.isDirectory():
                pending_dirs.append(entry.getPath())
            else:
                sizes[entry.getPath().toUri().toString().replace(":///", ":/")] = (
                    entry.getLen()
                )
    return sizes


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or below ``path`` is added, removed or modified.

    Only the file listing is read, not the contents.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    (checksum,) = listing.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(checksum or 0) % 2**64:016x}"


def read_text(spark: SparkSession, path: str) -> str:
    file_system, source = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(source)) as stream:
        return stream.readAllBytes().decode()


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a file, failing if it already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(target, False)) as stream:
        stream.write(text.encode())


def commit_file_if_absent(spark: SparkSession, staged_path: str, path: str) -> bool:
    """Atomically commit a staged file to ``path``, returning False if it already exists.

    Only one of several concurrent writers succeeds. A distributed file system rejects a rename onto
    an existing file. A local one would overwrite it, so a hard link is used there instead.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    _, source = _resolve_hadoop_path(spark, staged_path)
    file_system.mkdirs(target.getParent())
    if file_system.getUri().getScheme() != "file":
        if not file_system.exists(target) and file_system.rename(source, target):
            return True
        if file_system.exists(target):
            return False
        raise OSError(f"cannot create {path}")
    try:
        os.link(
            *(file_system.makeQualified(p).toUri().getPath() for p in (source, target))
        )
    except FileExistsError:
        return False
    return True


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder inside ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, target = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target)
    try:
        yield folder
    finally:
        file_system.delete(target, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
