"""Count tokens by batch encoding in Arrow functions that return only the lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfroute.llm.arrays import bounded_slices
from shelfroute.llm.encoding import BATCH_BYTES, broadcast_encoder
from shelfroute.llm.texts import text_or_empty
from shelfroute.sources.database import Database, DataDir

TOKEN_LIMIT = 1024


def count_tokens(
    docs: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    ``tokenizer`` is a ``.json`` file for the tokenizers library or a ``.model`` file for
    SentencePiece. Counts match that library's, without added special tokens, truncation or padding.
    No shuffle is needed: each task rebatches its rows to about ``batch_bytes`` and splits longer
    texts across batches at boundaries that do not affect tokenization.

    Null and empty texts have zero counts. Null ids and duplicate rows are processed normally.
    """
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            for chunk in bounded_slices(sizes, batch_bytes):
                n_tokens = load_encoder().lengths(batch["text"][chunk], batch_bytes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_bytes": sizes[chunk],
                        "n_tokens": n_tokens,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def token_counts(
    spark: SparkSession, data_dir: DataDir, tokenizer: str | os.PathLike | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over 1,024 tokens."""
    counts = count_tokens(Database(spark, data_dir).read("documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
