"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, including extra ones, and all accept an empty DataFrame. Stages
that run Python code limit the Arrow batch size, unless the session already has a limit configured.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`` and set a pseudonymisation key.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfroute.llm.mixing import assign_cyclic_weights, mix_documents
from shelfroute.llm.packing import pack_documents, with_checksums
from shelfroute.llm.pii import KEY_SETTING, PUBLIC_KEY, pseudonymise_documents
from shelfroute.llm.quality import clean_documents
from shelfroute.llm.simhash import drop_near_duplicates
from shelfroute.session import build_session
from shelfroute.sources.database import Database
from shelfroute.sources.publishing import publishing

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    _limit_arrow_batch_size(spark)
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each group of exact duplicates, near duplicates or repeats."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def protect(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts stay null."""
    _limit_arrow_batch_size(spark)
    return pseudonymise_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id.

    A null source is treated as its own source, and empty texts are dropped.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequence pieces with their token ids and a checksum.

    A null or empty text yields only the end-of-text token. A document sampled twice is packed twice
    under the same id, as ``copy`` 0 and 1, so each of its tokens appears in exactly two pieces.
    """
    _limit_arrow_batch_size(spark)
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", protect),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output and reading it back for the next stage.

    The outputs are published together in ``output_dir``, one table per stage.
    """
    docs = Database(spark, sf_dir).read("documents")
    with publishing(spark, output_dir) as version:
        for name, stage in STAGES:
            docs = version.write(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline, rejecting the public default key because anyone could reverse its pseudonyms."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where to publish the result of every stage")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if spark.conf.get(KEY_SETTING, PUBLIC_KEY) == PUBLIC_KEY:
        parser.error(f"set {KEY_SETTING} to a key of your own")
    run(spark, args.data_dir, args.output_dir)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless a limit is already configured.

    Each batch is held off-heap several times, and executors retain that memory for reuse. The
    setting is left on the session because a stage's DataFrame is evaluated lazily, after it returns.
    """
    if not spark.conf.get(BATCH_BYTES_SETTING, None):
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    main()
