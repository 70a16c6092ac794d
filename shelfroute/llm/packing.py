"""Pack documents into training sequences by lexical similarity to each sequence's seed document.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). Texts are shuffled once, by shard, and tokenized once within their shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from shelfroute.llm.arrays import bounded_slices, sizes_to_offsets
from shelfroute.llm.bm25 import (
    CorpusStatistics,
    ShardIndex,
    compute_corpus_statistics,
    compute_loads,
    assign_shards,
)
from shelfroute.llm.encoding import Encoder, broadcast_encoder
from shelfroute.llm.texts import text_or_empty
from shelfroute.sources.database import Database, DataDir

WINDOW = 1024
END_ID = 0
SHARD_BYTES = 4 << 20

_ID_BYTES = 4
_PIECE = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long, copy long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    sequence_length: int = WINDOW,
    eos_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and split them into pieces of packed sequences.

    Each sequence starts with a seed document. Unused documents from the same shard are appended in
    order of BM25 score against the seed until the sequence is full. The last document is split and
    its remainder seeds the next sequence, so only a shard's final sequence can be short. Shards that
    exceed twice ``shard_bytes`` due to duplicate rows or very large texts are indexed in chunks of
    that size.

    Each output row is one piece, with its ``start`` in the document, its ``length``, its token
    ``ids`` as little-endian uint32, the document's token count in ``doc_tokens``, a ``sequence_id``
    and its ``offset`` in that sequence. Sequence ids are not consecutive.

    Null and empty texts produce only ``eos_id``. Ties are broken by ascending id, nulls first. All
    rows are packed, including duplicates, but a duplicate text only joins the original's sequence
    when no other documents remain. Rows with the same id and text are numbered from 0 in ``copy``
    to distinguish their pieces.
    """
    spark = docs.sparkSession
    load_encoder = broadcast_encoder(spark, tokenizer, by_ranks=True)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    broadcast_stats = spark.sparkContext.broadcast(
        tuple(compute_corpus_statistics(texts))
    )

    @arrow_udf("long")
    def compute_shard_id(text: pa.Array, salt: pa.Array) -> pa.Array:
        statistics = CorpusStatistics(*broadcast_stats.value)
        return pa.array(assign_shards(text, salt.to_numpy(), statistics, shard_bytes))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        statistics = CorpusStatistics(*broadcast_stats.value)
        numbered = _with_copy_numbers(batches)
        for shard, shard_batches in groupby(
            _split_by_shard(numbered), lambda batch: batch["shard"][0].as_py()
        ):
            sequence_id = shard << 32
            # A shard only exceeds this limit if it has duplicate rows or very large texts.
            for chunk in _rebatch(shard_batches, 2 * shard_bytes):
                pieces = _pack_shard(
                    chunk,
                    load_encoder(),
                    statistics,
                    sequence_length,
                    eos_id,
                    sequence_id,
                )
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return (
        texts.withColumn("shard", compute_shard_id("text", xxhash64("doc_id", "text")))
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, _PIECE)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = WINDOW, pad_id: int = END_ID
) -> DataFrame:
    """Return each sequence's token ``ids``, padded to ``sequence_length``, and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, sequence_length * _ID_BYTES, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the unsigned CRC-32 of each piece's token ids."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def retrieval_packing(
    spark: SparkSession, data_dir: DataDir, tokenizer: str | os.PathLike | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the location of each piece."""
    pieces = pack_documents(Database(spark, data_dir).read("documents"), tokenizer)
    return with_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _with_copy_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``copy`` column that numbers duplicate rows from 0.

    Duplicates share a shard and are adjacent after sorting, but may span batches.
    """
    previous_row, copy_number = None, 0
    for batch in batches:
        copy_numbers = []
        for row in zip(batch["doc_id"].to_pylist(), batch["text"]):
            previous_row, copy_number = row, (
                copy_number + 1 if row == previous_row else 0
            )
            copy_numbers.append(copy_number)
        yield batch.append_column("copy", pa.array(copy_numbers, pa.int64()))


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into the largest batches ``max_bytes`` allows, regardless of input batching."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_spans, last_span = bounded_slices(
            compute_loads(combined["text"]), max_bytes
        )
        yield from (combined[span] for span in full_spans)
        pending = [combined[last_span]]
    yield from pending


def _order_by_retrieval(
    index: ShardIndex, lengths: list[int], text_ids: np.ndarray, sequence_length: int
) -> list[int]:
    used_mask = np.zeros(index.size)
    order, n_tokens, used_mask[0] = [0], lengths[0], -np.inf
    while len(order) < index.size:
        scores = index.search(order[-1]) + used_mask
        # If a sequence ends exactly on a document boundary, retrieve one neighbour as the next seed.
        sequence_end = n_tokens + (-n_tokens % sequence_length or 1)
        while n_tokens < sequence_end and len(order) < index.size:
            is_duplicate = text_ids == text_ids[order[-1]]
            scores[is_duplicate] = used_mask[is_duplicate] - 1
            best_doc = int(scores.argmax())
            order.append(best_doc)
            n_tokens, used_mask[best_doc] = n_tokens + lengths[best_doc], -np.inf
    return order


def _pack_shard(
    batch: pa.RecordBatch,
    encoder: Encoder,
    statistics: CorpusStatistics,
    sequence_length: int,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    texts = batch["text"]
    token_ids, offsets = encoder.ids(texts)
    lengths = np.diff(offsets) + 1
    text_ids = texts.dictionary_encode().indices.to_numpy()
    order = _order_by_retrieval(
        ShardIndex(texts, statistics), lengths.tolist(), text_ids, sequence_length
    )

    eos = np.array([eos_id], np.uint32)
    token_stream = np.concatenate(
        [
            part
            for doc in order
            for part in (token_ids[offsets[doc] : offsets[doc + 1]], eos)
        ],
        dtype="<u4",
    )
    doc_starts = sizes_to_offsets(lengths[order])
    boundaries = np.union1d(
        doc_starts, np.arange(0, len(token_stream), sequence_length)
    )
    doc_positions = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    row_indices = np.array(order)[doc_positions]
    buffers = [None, pa.py_buffer(boundaries * _ID_BYTES), pa.py_buffer(token_stream)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": boundaries[:-1] - doc_starts[doc_positions],
            "length": np.diff(boundaries),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            ).cast(pa.binary()),
            "doc_tokens": lengths[row_indices],
            "sequence_id": first_sequence_id + boundaries[:-1] // sequence_length,
            "offset": boundaries[:-1] % sequence_length,
            "copy": batch["copy"].take(row_indices),
        }
    )
