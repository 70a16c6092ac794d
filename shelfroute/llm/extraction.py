"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). The probability *p* that a feature lies in the main text is estimated from
labelled pages. A word scores -log(1 - p), which is positive, and a tag log(p), which is negative.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit, pmod, xxhash64

from shelfroute.llm.markup import Token, tokenize_html
from shelfroute.llm.texts import map_texts
from shelfroute.sources.database import Database, DataDir

SAMPLE_PAGES = 5000
# Prior main-text probability for each context, and the prior's weight as a pseudocount.
PRIOR_SHARES = {"body": 0.98, "margin": 0.02, "links": 0.1, "named": 0.001}
PRIOR_STRENGTH = 4

_LEAST_SHARE = 0.001


def fit_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Learn feature weights from the labelled pages in a sample of about ``sample_pages`` pages.

    A page is labelled if exactly one element has the attribute ``data-main-text``, or else if it
    has exactly one ``<article>``. There are fewer than 300 features; unseen ones keep their prior.
    """
    pages = pages.select("html")
    sampled = pages.filter(
        pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_pages
    )
    counts = map_texts(
        _count_features, "html", "array<struct<feature string, n long, main long>>"
    )
    totals = (
        sampled.select(counts.alias("counts"))
        .select(inline("counts"))
        .groupBy("feature")
        .agg(F.sum("main"), F.sum("n"))
    )
    return {
        feature: _compute_feature_weight(feature, n_main, n)
        for feature, n_main, n in totals.collect()
    }


def best_subsequence(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum slice (Kadane's algorithm); empty if no sum is > 0."""
    best_slice = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_slice = slice(start, index + 1)
            best_total = total
    return best_slice


def extract_page_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the text of the top-scoring region, minus boilerplate inside its prose or body."""
    tokens = tokenize_html(html)
    scores = (
        (weights.get(feature) or _compute_feature_weight(feature))
        * (n_words if _is_word_feature(feature) else 1)
        for feature, n_words, *_ in tokens
    )
    region = tokens[best_subsequence(scores)]
    prose_indices = [
        index
        for index, token in enumerate(region)
        if token.n_words and not token.is_furniture
    ]
    if not prose_indices:
        return ""

    def is_inner_boilerplate(index: int, token: Token) -> bool:
        is_inside = prose_indices[0] < index < prose_indices[
            -1
        ] or token.feature.endswith(" body")
        return token.is_furniture and token.n_words > 0 and is_inside

    fragments = (
        token.text
        for index, token in enumerate(region)
        if not is_inner_boilerplate(index, token)
    )
    return " ".join("".join(fragments).split())


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Replace ``html`` with the extracted main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, and whitespace within and between blocks is collapsed to a
    single space. The maximum subsequence alone determines where the text starts and ends; adverts,
    forms, link lists and comments inside it are then removed. ``weights`` defaults to the result
    of :func:`fit_weights` on ``pages``.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis. Each row is processed independently, regardless of its id.
    """
    weights = dict(fit_weights(pages) if weights is None else weights)
    text = map_texts(lambda html: extract_page_text(html, weights), "html", "string")
    return pages.withColumn("text", text).drop("html")


def html_main_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the article text of every page, without menus, adverts, comments or markup."""
    pages = Database(spark, data_dir).read("pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def _is_word_feature(feature: str) -> bool:
    return feature.startswith("word ")


def _compute_feature_weight(feature: str, n_main: int = 0, n: int = 0) -> float:
    prior = PRIOR_SHARES[feature.rpartition(" ")[2]]
    probability = (n_main + PRIOR_STRENGTH * prior) / (n + PRIOR_STRENGTH)
    probability = min(max(probability, _LEAST_SHARE), 1 - _LEAST_SHARE)
    return (
        -math.log1p(-probability)
        if _is_word_feature(feature)
        else math.log(probability)
    )


def _count_features(html: str) -> list[tuple[str, int, int]]:
    tokens = [
        token
        for token in tokenize_html(html)
        if token.n_words or not _is_word_feature(token.feature)
    ]
    main_counts = Counter(token.feature for token in tokens if token.is_labelled)
    total_counts = Counter(token.feature for token in tokens) if main_counts else {}
    return [(feature, n, main_counts[feature]) for feature, n in total_counts.items()]
