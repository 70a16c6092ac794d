"""Detect periodic runs: spans of text in which a sequence of words repeats consecutively.

In a text's self-match matrix, a match is a cell where word *i* equals the word *lag* positions
earlier. Matches with the same lag form a diagonal, and a run with that period is a contiguous
segment of it. Words are scanned in order, and each earlier occurrence of a word increments the match
length for its lag. A diagonal ends when the current word does not extend it, and its run is emitted
immediately if it is long enough.

Most matches are coincidental repeats of common words, and their count is quadratic in text length.
:func:`find_earlier_occurrences` prunes those that provably are not on any run's own diagonal, which
leaves at most n log n matches for n words without capping the period or the run length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    get,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from shelfroute.llm.texts import (
    map_texts,
    text_or_empty,
    row_struct,
    unpack_row_with_text,
)
from shelfroute.sources.database import Database, DataDir

_SPACED_WORD = re.compile(rb"\s*\S+")
# Convert matches to Python objects in blocks, as they use several times the memory of array entries.
_BLOCK_MARKS = 1 << 14
_FOUND = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class Run(NamedTuple):
    """A periodic run, measured in words, with a zero-based ``start`` and its minimal ``period``."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunLimits:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run repeats its period three times at least")


def find_earlier_occurrences(word_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (position, lag, guaranteed match length) tuples for ``word_ids``, ordered by position.

    A word's *context* is the k-gram ending at that word, where k is the lag rounded up to a power of
    two. A run matches for at least two periods, so from its k-th match onwards each word has the
    same context as the word one period earlier. No occurrence in between shares that context, or the
    period would equal one of its own rotations and not be minimal. For each k, only the most recent
    occurrence with the same context is therefore emitted, and unique contexts are not extended.
    """
    n_words = len(word_ids)
    match_arrays = [np.empty((3, 0), np.int64)]
    positions = np.arange(n_words)
    contexts = word_ids.astype(np.int64)
    context_size = 1
    while len(positions) > 1:
        order = contexts.argsort(kind="stable")
        positions = positions[order]
        contexts = contexts[order]
        is_repeat = contexts[1:] == contexts[:-1]
        lags = positions[1:] - positions[:-1]
        if len(
            match_indices := (
                is_repeat & (lags <= context_size) & (2 * lags > context_size)
            ).nonzero()[0]
        ):
            match_arrays.append(
                np.stack(
                    [
                        positions[match_indices + 1],
                        lags[match_indices],
                        np.full(len(match_indices), context_size),
                    ]
                )
            )

        context_ids = np.full(n_words, -1)
        repeats = is_repeat.nonzero()[0]
        context_ids[positions[repeats]] = context_ids[positions[repeats + 1]] = (
            ~is_repeat
        ).cumsum()[repeats]
        positions = (
            np.minimum(context_ids[:-context_size], context_ids[context_size:]) >= 0
        ).nonzero()[0] + context_size
        contexts = (
            context_ids[positions - context_size] * n_words + context_ids[positions]
        )
        context_size *= 2
    matches = np.concatenate(match_arrays, axis=1)
    order = matches[0].argsort(kind="stable")
    for block_start in range(0, len(order), _BLOCK_MARKS):
        yield from zip(
            *matches[:, order[block_start : block_start + _BLOCK_MARKS]].tolist()
        )


def scan_diagonals(
    occurrences: Iterable[tuple[int, int, int]], limits: RunLimits
) -> Iterator[Run]:
    """Yield each run as soon as its diagonal ends, keeping state only for active diagonals."""
    active: dict[int, int] = {}
    stop = 0

    def emit_qualifying_runs(ended: dict[int, int]) -> Iterator[Run]:
        for lag, n_matches in ended.items():
            if (length := n_matches + lag) >= max(
                limits.min_words, limits.min_repeats * lag
            ):
                yield Run(stop - length, length, lag)

    for position, matches in groupby(occurrences, itemgetter(0)):
        contiguous = active if position == stop else {}
        extended = {
            lag: contiguous.pop(lag, known_length - 1) + 1
            for _, lag, known_length in matches
        }
        yield from emit_qualifying_runs(active)
        active, stop = extended, position + 1
    yield from emit_qualifying_runs(active)


def find_runs(docs: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` for each row of ``docs``.

    Runs are maximal: they cannot be extended in either direction. They may overlap or be nested, and
    are sorted by start, then period. Collapsing removes every word after the first period of any
    run, along with its leading whitespace. All other whitespace is preserved.

    Word matching is exact and case-sensitive. Null and empty texts have no runs and collapse to an
    empty string. Rows are processed independently, so null ids and duplicates have no effect.
    """
    scanned = _scan_documents(
        docs.select("doc_id", text_or_empty("text").alias("text")), limits
    )
    collapsed = coalesce("collapsed", "row.text").alias("collapsed_text")
    return scanned.select("row.doc_id", "n_words", "runs", collapsed)


def collapse_repeated_runs(
    docs: DataFrame, limits: RunLimits = RunLimits()
) -> DataFrame:
    """Collapse every run in ``docs`` to its first period. Texts without runs are unchanged."""
    return unpack_row_with_text(_scan_documents(docs, limits), col("collapsed"))


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarise_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarise the output of :func:`find_runs`.

    Return each document's run count, most repeated run, and SHA-256 digests of its runs and its
    whitespace-normalised collapsed text.
    """
    run_lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *[run[name] for name in Run._fields]),
    )
    normalised_text = trim(
        regexp_replace("collapsed_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return doc_runs.withColumn("best", most_repeated_run("runs")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(normalised_text, 256).alias("collapsed_sha256"),
    )


def periodic_runs(
    spark: SparkSession, data_dir: DataDir, *, limits: RunLimits = RunLimits()
) -> DataFrame:
    """Return the periodic runs and collapsed text of every document."""
    return find_runs(Database(spark, data_dir).read("documents"), limits)


def _scan_documents(docs: DataFrame, limits: RunLimits) -> DataFrame:
    scan_result = map_texts(lambda text: _scan(text.encode(), limits), "text", _FOUND)
    return docs.select(row_struct(), scan_result.alias("found")).select(
        "row", "found.*"
    )


def _scan(text: bytes, limits: RunLimits) -> tuple[int, list[Run], str | None]:
    word_ids = pc.dictionary_encode(
        pa.array(text.split(), pa.large_binary())
    ).indices.to_numpy()
    unsorted_runs = scan_diagonals(find_earlier_occurrences(word_ids), limits)
    if not (runs := sorted(unsorted_runs, key=lambda run: (run.start, run.period))):
        return len(word_ids), runs, None
    keep_mask = np.ones(len(word_ids), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    stripped = text.rstrip()
    collapsed = (
        b"".join(compress(_SPACED_WORD.findall(stripped), keep_mask.tolist()))
        + text[len(stripped) :]
    )
    return len(word_ids), runs, collapsed.decode()
