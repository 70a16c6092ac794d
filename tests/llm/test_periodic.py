import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shelfroute.llm.periodic import (
    Run,
    RunLimits,
    collapse_repeated_runs,
    find_earlier_occurrences,
    find_runs,
    scan_diagonals,
    periodic_runs,
    summarise_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, rows


def brute_force_runs(words, limits=RunLimits()):
    """Find runs by trying every period over the whole text, keeping the smallest period per span."""
    words = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // limits.min_repeats + 1):
        matches = np.concatenate([[0], words[period:] == words[:-period], [0]])
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = stops - starts + period
        meets_limits = lengths >= max(limits.min_words, limits.min_repeats * period)
        for span in zip(starts[meets_limits].tolist(), lengths[meets_limits].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(Run(*span, period) for span, period in period_by_span.items())


def expected_summary(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_force_runs([word.hex() for word in words])
    runs.sort(key=lambda run: (run.start, run.period))
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run.length, run.period), default=None)
    runs_csv = "".join("%d,%d,%d\n" % run for run in runs).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run.length // top_run.period) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(b).hexdigest() for b in (runs_csv, collapsed_text)),
    )


def make_nested_repeats(rng, depth=3):
    """Generate nested repeats from a vocabulary small enough to also produce accidental matches."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 4))]
    unit = make_nested_repeats(rng, depth - 1)
    repeated = (unit * 9)[: rng.randint(len(unit), 5 * len(unit) + 3)]
    return (
        make_nested_repeats(rng, rng.randrange(depth))
        + repeated
        + make_nested_repeats(rng, 0)
    )


def find_word_runs(words, limits=RunLimits()):
    return sorted(
        scan_diagonals(find_earlier_occurrences(np.array(words, int)), limits)
    )


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(1, 3), RunLimits(10, 4)])
def test_runs_match_brute_force(limits):
    rng = random.Random(limits.min_words)
    texts = [
        fibonacci_word(1500),
        *(make_nested_repeats(rng, n % 4) for n in range(400)),
    ]
    assert [find_word_runs(words, limits) for words in texts] == [
        brute_force_runs(words, limits) for words in texts
    ]


def test_skipped_occurrences_would_only_add_multiples_of_smallest_period():
    for seed in range(40):
        words = make_nested_repeats(random.Random(seed))
        all_occurrences = (
            (i, i - j, 1)
            for i, word in enumerate(words)
            for j in range(i)
            if words[j] == word
        )
        min_period_runs = {}
        for run in sorted(scan_diagonals(all_occurrences, RunLimits())):
            assert run.period % min_period_runs.setdefault(run[:2], run).period == 0
        assert find_word_runs(words) == list(min_period_runs.values())


def test_runs_are_yielded_lazily():
    occurrences = find_earlier_occurrences(np.array([1] * 30 + [2] * 1000))
    assert next(scan_diagonals(occurrences, RunLimits())) == Run(0, 30, 1)
    assert len(list(occurrences)) > 990


def test_run_limits_are_inclusive():
    assert (find_word_runs([7] * 23), find_word_runs([7] * 24)) == ([], [Run(0, 24, 1)])
    unit = list(range(11))
    assert (find_word_runs((unit * 3)[:-1]), find_word_runs(unit * 3)) == (
        [],
        [Run(0, 33, 11)],
    )
    with pytest.raises(ValueError, match="three times"):
        RunLimits(min_repeats=2)


@pytest.mark.parametrize(
    ("words", "n_runs"),
    [([0] * 200_000, 1), (([0] * 999 + [1]) * 200, 201), (list(range(60_000)) * 3, 1)],
    ids=["one word", "sparse table", "long period"],
)
def test_complexity_stays_near_linear_on_repetitive_input(words, n_runs):
    assert len(list(find_earlier_occurrences(np.array(words)))) < 2 * len(words)
    assert len(find_word_runs(words)) == n_runs


def test_summaries_match_reference_on_edge_cases_and_sample_data(spark, sample_dir):
    rng = random.Random(2)
    texts = [
        "".join(
            f"{'aéA'[word]}{rng.choice([' ', '  ', chr(10), chr(11)])}"
            for word in words
        )
        for words in (make_nested_repeats(rng) for _ in range(40))
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 24 + "y " * 24, f"{prose(1, 1500)} " * 3]
    ids = [None, *range(1, len(texts))]
    docs = with_clashing_columns(make_documents_df(spark, texts * 2, ids * 2))
    expected = list(map(expected_summary, ids, texts))
    assert_same_rows(rows(summarise_runs(find_runs(docs))), expected * 2)
    assert rows(summarise_runs(find_runs(docs.limit(0)))) == []

    expected = [
        expected_summary(r["doc_id"], r["text"])
        for r in sample(sample_dir, "documents")
    ]
    assert_same_rows(rows(summarise_runs(periodic_runs(spark, sample_dir))), expected)


def test_collapse_preserves_whitespace_and_other_columns(spark):
    texts = [
        " Title\n\nbuy now" + "\tbuy now" * 20 + "\nThe end.\n",
        "plain  text",
        None,
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    collapsed = " Title\n\nbuy now\nThe end.\n"
    first_row, *other_rows = records(docs)
    expected = [first_row | {"text": collapsed, "n_chars": len(collapsed)}, *other_rows]
    assert records(collapse_repeated_runs(docs)) == expected
