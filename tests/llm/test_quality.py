import random
import re
from collections import Counter

import pytest

from shelfroute.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    quality_rules,
)
from shelfroute.llm.texts import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample,
    with_clashing_columns,
)
from tests.support import executed_plan, records, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COOKIE_NOTICE = (
    "We use cookies to give you the best experience on our website and to analyse our traffic, and "
    "if you continue without changing your settings we will assume that you are happy with that."
)


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    )


def test_metrics_match_reference(spark, sample_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in range(4, 8)),
        "x.\n \n \nx.\nx. \n<b>#1</b> & $5 | 3%*",
        *(prose(seed, 60, vocabulary=3) for seed in range(20)),
        prose(0, 300_000, vocabulary=20),
        *(row["text"] for row in sample(sample_dir, "documents")),
    ]
    actual = rows(
        assess_quality(make_documents_df(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [(i, *reference_metrics(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | About us | Contact", "navigation"),
        ("Shop > Garden > Hoses.", "navigation"),
        ("Read more...", "navigation"),
        ("© 2031 Acme. All Rights Reserved.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        (COOKIE_NOTICE, "boilerplate"),
        (" ".join([COOKIE_NOTICE] * 9), "boilerplate"),
        ("cheap pills best price", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("... --- ...", "punctuation"),
        ("Yes.", None),
        ("The bus came late. Nobody minded", None),
        ("图书车来了。", None),
        (
            "Type ls | wc to count the files, and ls | sort to see them in their usual order.",
            None,
        ),
        (f"The privacy policy was debated by {prose(1, 40)}", None),
    ],
)
def test_line_rules(line, rule):
    assert QualityRules().broken_by(line, len(line.split())) == rule


def test_filters_lines_then_drops_documents_over_removal_threshold(spark):
    first, second = prose(1, 40), prose(2, 40)
    texts = [
        f"Home | News | Help\n{first}\n\nShort one.\n{second}\nShort one.\nAll rights reserved.",
        f"{prose(3, 12)}\n{prose(4, 40).replace(' ', ' | ')}",
        first,
    ]
    expected_text = f"{first}\n\nShort one.\n{second}"
    cleaned_df = clean_documents(make_documents_df(spark, texts))
    assert executed_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, expected_text, len(expected_text)),
        (2, first, len(first)),
    ]


def test_assessment_matches_expected_with_injected_noise_lines(spark):
    rng, texts, expected = random.Random(1), [], []
    noise_lines = [
        "Home | News | Help",
        "Read more",
        COOKIE_NOTICE,
        "no mark",
        "BUY!! NOW!!",
        "...",
    ]
    for doc_id in range(300):
        valid_lines = [
            prose(rng.random(), rng.randint(2, 25)) for _ in range(rng.randint(0, 4))
        ]
        lines = [
            *valid_lines,
            *rng.sample([*noise_lines, *valid_lines], rng.randint(0, 3)),
        ]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
        _, n_chars, *_, base_failed = reference_metrics(texts[-1])
        n_valid_chars = sum(len(line.replace(" ", "")) for line in valid_lines)
        is_kept = not base_failed and 10 * n_valid_chars >= 6 * n_chars
        expected.append(
            (doc_id, is_kept, "\n".join(sorted(valid_lines, key=lines.index)))
        )
    quality_df = assess_quality(make_documents_df(spark, texts))
    assert rows(quality_df, "doc_id", "kept", "clean_text") == expected
    assert 50 < sum(is_kept for _, is_kept, _ in expected) < 250


def test_document_exactly_at_removal_threshold_passes(spark):
    twelve_char_line = "a b c d e f g h i j k."
    texts = [f"{twelve_char_line}\n{'x' * n}" for n in (8, 9)]
    quality_df = assess_quality(make_documents_df(spark, texts))
    assert rows(quality_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_assessment_agrees_with_sample_labels(spark, sample_dir):
    quality_by_id = {
        row["doc_id"]: row for row in records(quality_rules(spark, sample_dir))
    }
    confusion_matrix = Counter(
        (label["quality"], quality_by_id[label["doc_id"]]["kept"])
        for label in sample(sample_dir, "labels")
        if not quality_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_edge_case_inputs(spark):
    text = prose(1, 30)
    docs = with_clashing_columns(
        make_documents_df(spark, [text, text, text, None], ids=[1, 1, None, 2])
    )
    assert rows(clean_documents(docs)) == rows(docs.filter("text IS NOT NULL"))
    assert clean_documents(docs.limit(0)).columns == docs.columns
    assert rows(assess_quality(docs.limit(0))) == []
