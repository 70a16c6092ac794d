"""Line-level quality filtering: remove non-prose lines, then filter documents by removal ratio."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfroute.llm.texts import map_texts, row_struct, unpack_row_with_text
from shelfroute.sources.database import Database, DataDir

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Separators between menu or breadcrumb entries.
_MENU_SEPARATORS = ("|", "•", " · ", " > ", " » ", " › ", " / ")
_MENU_LABEL = re.compile(
    r"(?:skip to (?:main )?content|back to top|(?:read|learn|show|load) more|click here"
    r"|(?:next|previous) (?:page|post|article)|(?:log|sign) (?:in|out|up))\W*"
)
_NOTICE = re.compile(
    r"all rights reserved|(?:privacy|cookie) policy|terms of (?:use|service)|lorem ipsum"
    r"|(?:uses?|use of|accept(?: all)?) cookies|share this (?:article|page|post)"
    r"|enable javascript|javascript is (?:disabled|required)"
    r"|(?:subscribe to|sign up for) our newsletter"
)
# Cheap prefilter: every _NOTICE match contains one of these substrings.
_NOTICE_HINTS = "cookie javascript lorem newsletter policy reserved share terms".split()
# Other words that are common in boilerplate notices.
_NOTICE_WORD = re.compile(
    r"\b(?:accept|ads|agree|analy[sz]e|browse|browser|browsing|consent|continu(?:e|ing)|cookies?"
    r"|copyright|experience|partners|personali[sz]e|preferences|settings|traffic|(?:web)?site)\b"
)
# Punctuation that ends a sentence or a clause in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_MARK = re.compile(r"[.!?:;…。！？：؟۔।]")
_REPEATED_MARKS = re.compile(r"[!?#*$%&@^~=][!?#*$%&@^~=]+")
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")

_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "removed_chars",
    *(f"n_{rule}_lines" for rule in LINE_RULES),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules, followed by those for the document-level rules."""

    max_words_per_menu_entry: int = 4
    max_notice_percent: int = 6
    max_repeated_marks_per_word: float = 0.3
    min_words: int = 10
    max_repeated_percent: int = 20
    max_removed_percent: int = 40

    def broken_by(self, line: str, n_words: int) -> str | None:
        """Return the first rule in :data:`LINE_RULES` that a non-blank line violates, if any."""
        n_separators = sum(map(line.count, _MENU_SEPARATORS))
        words_per_entry = (n_words - n_separators) / (n_separators + 1)
        normalized = line.strip().lower()
        if n_separators > 1 and words_per_entry <= self.max_words_per_menu_entry:
            return "navigation"
        if _MENU_LABEL.fullmatch(normalized):
            return "navigation"
        # Use a ratio so that prose which merely mentions a privacy policy is kept.
        if 100 * _count_notice_words(normalized) > self.max_notice_percent * n_words:
            return "boilerplate"
        if not (_SENTENCE_MARK.search(line) and _LETTER_OR_DIGIT.search(line)):
            return "punctuation"
        if (
            len(_REPEATED_MARKS.findall(line))
            > self.max_repeated_marks_per_word * n_words
        ):
            return "punctuation"
        return None


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, pass/fail flags and ``clean_text`` for each row of ``docs``.

    A line is removed if it is a menu or link label (navigation), is a standard notice or duplicates
    an earlier line (boilerplate), or has no sentence punctuation, no letters or digits, or too many
    runs such as ``!!`` (punctuation). Blank lines are preserved. A document is ``base_failed`` if,
    before cleaning, it has too few words or too many words in duplicate 5-grams. Otherwise it is
    ``kept`` if the removed lines account for at most the allowed percentage of its ``word_chars``.

    Values exactly at a threshold pass. Null and empty texts have all-zero metrics and fail. Rows
    are evaluated independently, so null ids and duplicate rows do not affect the result.
    """
    return _apply_quality_rules(docs.select("doc_id", "text"), rules).select(
        "row.doc_id",
        *_MEASURES[:5],
        "base_failed",
        "kept",
        *_MEASURES[5:],
        coalesce("clean_text", "row.text").alias("clean_text"),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with failing lines removed."""
    return unpack_row_with_text(
        _apply_quality_rules(docs, rules).filter("kept"), col("clean_text")
    )


def quality_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report quality metrics, removed line counts and pass/fail flags for every document."""
    return assess_quality(Database(spark, data_dir).read("documents")).drop(
        "clean_text"
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    schema = ", ".join([*(f"{name} long" for name in _MEASURES), "clean_text string"])
    metrics = map_texts(
        lambda text: _compute_text_metrics(text) | _filter_lines(text, rules),
        "text",
        schema,
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    too_much_removed = 100 * col("removed_chars") > rules.max_removed_percent * col(
        "word_chars"
    )
    return (
        docs.select(row_struct(), metrics.alias("found"))
        .select("row", "found.*")
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & ~too_much_removed)
    )


def _filter_lines(text: str, rules: QualityRules) -> dict:
    """Return line-level metrics and ``clean_text``, which is None if no line was removed."""
    kept_lines = []
    seen_lines = set()
    removed_by_rule = Counter()
    word_chars = removed_chars = n_dup_lines = 0
    for line in text.split("\n"):
        violation = None
        if words := line.encode().split():
            n_chars = len(b"".join(words).decode())
            violation = (
                "boilerplate"
                if line in seen_lines
                else rules.broken_by(line, len(words))
            )
            n_dup_lines += line in seen_lines
            word_chars += n_chars
            seen_lines.add(line)
        if violation:
            removed_by_rule[violation] += 1
            removed_chars += n_chars
        else:
            kept_lines.append(line)
    return {
        "word_chars": word_chars,
        "n_dup_lines": n_dup_lines,
        "removed_chars": removed_chars,
        **{f"n_{rule}_lines": removed_by_rule[rule] for rule in LINE_RULES},
        "clean_text": "\n".join(kept_lines) if removed_chars else None,
    }


def _count_notice_words(line: str) -> int:
    """Count words in boilerplate phrases plus other notice keywords, or 0 if no phrase matches."""
    phrases = (
        _NOTICE.findall(line) if any(map(line.__contains__, _NOTICE_HINTS)) else []
    )
    if not phrases:
        return 0
    return len(" ".join(phrases).split()) + len(
        _NOTICE_WORD.findall(_NOTICE.sub(" ", line))
    )


def _compute_text_metrics(text: str) -> dict:
    word_ids = pc.dictionary_encode(
        pa.array(text.encode().split(), pa.binary())
    ).indices.to_numpy()
    return {
        "n_words": len(word_ids),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_repeat_words": _count_repeat_words(word_ids),
    }


def _count_repeat_words(word_ids: np.ndarray) -> int:
    """Count words in duplicate n-grams, extending n-grams word by word and pruning unique ones."""
    starts = np.arange(max(len(word_ids) - REPEAT_WINDOW + 1, 0))
    ngram_ids = word_ids[starts].astype(np.int64)
    for offset in range(1, REPEAT_WINDOW):
        extended_ids = ngram_ids * len(word_ids) + word_ids[starts + offset]
        _, ngram_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
        if not len(starts):
            return 0
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
