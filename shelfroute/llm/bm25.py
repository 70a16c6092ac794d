"""A BM25 inverted index over a corpus, partitioned into shards of bounded size.

Documents are assigned to shards by the MinHash of their terms, so two documents share a routing key
with probability equal to the Jaccard similarity of their term sets. Every shard weights terms using
corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfroute.llm.arrays import (
    texts_to_bytes,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)

K1 = 1.2
B = 0.75
# Statistics are aggregated per term hash slot to bound the data that is collected and broadcast.
N_HASH_SLOTS = 1 << 18
# Each document counts as at least this many bytes, which caps the number of documents per shard.
MIN_LOAD_BYTES = 1024

_CHUNK_BYTES = 1 << 20
_HASH_BASE = 0x01000193
# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to zero.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
# Terms found in more than this fraction of a shard's documents store their postings as a dense row.
_DENSE_THRESHOLD = 1 / 16
_COUNT_COLUMNS = ("n_containing", "n_occurrences", "n_routed", "load")


class Postings(NamedTuple):
    """Term frequencies per document and hashed term, sorted by document and term."""

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics for BM25 scoring and shard assignment.

    ``route_offsets`` holds the cumulative load by routing key, which is range-partitioned into shards.
    """

    idf: np.ndarray
    mean_terms: float
    route_offsets: np.ndarray


def compute_loads(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(texts).to_numpy(), MIN_LOAD_BYTES).astype(
        np.int64
    )


def build_postings(texts: pa.Array) -> Postings:
    """Tokenise texts and count terms. A term is a run of letters and digits, with A-Z lowercased."""
    data, offsets = texts_to_bytes(texts)
    term_bytes = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_TERM_BYTE_TABLE), np.uint8
    )
    in_term = term_bytes > 0
    starts = np.flatnonzero(in_term[1:] > in_term[:-1]) + 1
    spans = np.diff(starts, append=len(term_bytes))
    n_terms = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    keys = np.repeat(np.arange(len(texts)) << 32, n_terms)
    for chunk in bounded_slices(spans, _CHUNK_BYTES):
        chunk_offset = starts[chunk.start]
        keys[chunk] |= _hash_terms(
            term_bytes[chunk_offset : chunk_offset + spans[chunk].sum()],
            starts[chunk] - chunk_offset,
        )
    keys, counts = np.unique(keys, return_counts=True)
    return Postings(keys >> 32, keys & 0xFFFFFFFF, counts)


def compute_corpus_statistics(df: DataFrame) -> CorpusStatistics:
    """Compute term and routing statistics over ``text``, pre-aggregating within each partition."""
    partial_counts_df = df.select("text").mapInArrow(
        _count_slots, ", ".join(f"{name} long" for name in ("slot", *_COUNT_COLUMNS))
    )
    totals = (
        partial_counts_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .toArrow()
    )
    counts = np.zeros((len(_COUNT_COLUMNS), N_HASH_SLOTS), np.int64)
    counts[:, totals["slot"].to_numpy()] = [
        totals[name].to_numpy() for name in _COUNT_COLUMNS
    ]
    doc_freq, term_freq, n_routed, load = counts
    n_docs = n_routed.sum()
    idf = np.log1p((np.maximum(n_docs - doc_freq, 0) + 0.5) / (doc_freq + 0.5))
    mean_terms = max(term_freq.sum(), 1) / max(n_docs, 1)
    return CorpusStatistics(
        idf.astype(np.float32), float(mean_terms), sizes_to_offsets(load)
    )


def assign_shards(
    texts: pa.Array, salts: np.ndarray, statistics: CorpusStatistics, shard_bytes: int
) -> np.ndarray:
    """Return the shard id of each document.

    Small routing keys share a shard. A key that spans several shards is spread using ``salts``.
    """
    routing_keys = np.zeros(len(texts), np.int64)
    for chunk in bounded_slices(compute_loads(texts), _CHUNK_BYTES):
        routing_keys[chunk] = _compute_routing_keys(
            build_postings(texts[chunk]), chunk.stop - chunk.start
        )
    start = statistics.route_offsets[routing_keys]
    stop = statistics.route_offsets[routing_keys + 1]
    return (start + salts % np.maximum(stop - start, 1)) // shard_bytes


class ShardIndex:
    """The inverted index of one shard, queried with its own documents."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        self.size = len(texts)
        docs, terms, counts = build_postings(texts)
        relative_lengths = np.bincount(docs, counts, self.size) / statistics.mean_terms
        saturated_tf = (
            counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative_lengths[docs]))
        )
        weights = statistics.idf[terms % N_HASH_SLOTS] * saturated_tf

        term_order = np.argsort(terms)
        self._docs = docs[term_order]
        self._weights = weights[term_order]
        self._starts = np.flatnonzero(np.diff(terms[term_order], prepend=-1))
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms = np.empty(len(terms), np.int64)
        self._terms[term_order] = np.repeat(np.arange(len(self._starts)), self._sizes)
        self._first_terms = np.searchsorted(docs, np.arange(self.size + 1))

        is_dense = self._sizes > _DENSE_THRESHOLD * self.size
        self._rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), self.size), np.float32)
        dense_mask = is_dense[self._terms]
        self._dense[self._rows[self._terms[dense_mask]], docs[dense_mask]] = weights[
            dense_mask
        ]

    def search(self, query_doc: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``query_doc`` as the query."""
        terms = self._terms[
            self._first_terms[query_doc] : self._first_terms[query_doc + 1]
        ]
        dense_rows = self._rows[terms]
        sparse_terms = terms[dense_rows < 0]
        posting_indices = concat_ranges(
            self._starts[sparse_terms], self._sizes[sparse_terms]
        )
        scores = np.bincount(
            self._docs[posting_indices], self._weights[posting_indices], self.size
        )
        return scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def _hash_terms(term_bytes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each term's polynomial hash modulo 2 ** 32, rescaled to be position-independent."""
    powers = np.cumprod(
        np.full(len(term_bytes) + 1, _HASH_BASE, np.uint32), dtype=np.uint32
    )
    sums = np.add.reduceat(term_bytes * powers[:-1], starts, dtype=np.uint32)
    hashes = (
        sums
        * powers[len(term_bytes) - starts]
        * np.uint32(pow(_HASH_BASE, -len(term_bytes), 1 << 32))
    )
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    return hashes ^ hashes >> 13


def _compute_routing_keys(postings: Postings, n_docs: int) -> np.ndarray:
    """Return the slot of each document's minimum term hash, or 0 if it has no terms."""
    routing_keys = np.zeros(n_docs, np.int64)
    doc_starts = np.flatnonzero(np.diff(postings.docs, prepend=-1))
    routing_keys[postings.docs[doc_starts]] = postings.terms[doc_starts] % N_HASH_SLOTS
    return routing_keys


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(_COUNT_COLUMNS), N_HASH_SLOTS), np.int64)
    doc_freq, term_freq, n_routed, load = counts
    for batch in batches:
        sizes = compute_loads(batch["text"])
        for chunk in bounded_slices(sizes, _CHUNK_BYTES):
            postings = build_postings(batch["text"][chunk])
            slots = postings.terms & N_HASH_SLOTS - 1
            routing_keys = _compute_routing_keys(postings, chunk.stop - chunk.start)
            np.add.at(doc_freq, slots, 1)
            np.add.at(term_freq, slots, postings.counts)
            np.add.at(n_routed, routing_keys, 1)
            np.add.at(load, routing_keys, sizes[chunk])
    used_slots = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [used_slots, *counts[:, used_slots]], ["slot", *_COUNT_COLUMNS]
    )
