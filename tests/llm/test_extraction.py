"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import html
import random
import re
from unittest import mock

import pytest

from shelfroute.llm import extraction
from shelfroute.llm.extraction import (
    best_subsequence,
    extract_main_text,
    fit_weights,
    html_main_text,
    extract_page_text,
)
from tests.llm.corpus import prose, sample, with_clashing_columns, random_words
from tests.support import rows

LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><div>{notice}</div><main><article>"
    "<header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}<footer>{menu}</footer>"
    "</article><section>{comments}</section></main><footer>{footer}</footer>",
    "named": '<form><div id="topNav">{menu}</div><div class="cookie-bar">{notice}</div>'
    '<div class="page has-sidebar"><div class="post tag-social"><h1>{title}</h1>'
    '<div class="text">{first}<div class="ad">{advert}</div>{rest}</div></div>'
    '<div id="comments">{comments}</div></div><div class="footer">{footer}</div></form>',
    "unnamed": "<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{first}{rest}{menu}</div>"
    "<div>{advert}</div><div>{comments}</div><div>{footer}</div>",
    "split": '<div class="a">{menu}</div><div><h1>{title}</h1><div class="b">{first}</div>'
    '<aside>{advert}</aside><div class="b">{rest}</div><div class="c">{comments}</div></div>',
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}"
    "<tr><td>{footer}</table>",
}


def make_page(layout, seed):
    rng = random.Random(seed)

    def random_text(max_words):
        return prose(rng.random(), rng.randint(5, max_words))

    title = random_text(9)
    paragraphs = [random_text(90) for _ in range(rng.randint(3, 8))]
    markup = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        menu="<ul>"
        + "".join(f'<li><a href="/">{word}</a>' for word in random_words(seed, 6))
        + "</ul>",
        comments="".join(
            f"<div><b>Eva</b><p>{random_text(50)}</p></div>" for _ in range(3)
        ),
        **{name: random_text(30) for name in ("notice", "advert", "footer")},
    )
    return f"<html><title>{title}</title><body>{markup}", " ".join([title, *paragraphs])


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


def test_best_subsequence_finds_maximum_subarray():
    rng = random.Random(1)
    for n in list(range(12)) * 30:
        scores = [rng.randint(-5, 5) for _ in range(n)]
        max_sum = max(
            sum(scores[start:stop])
            for stop in range(n + 1)
            for start in range(stop + 1)
        )
        assert sum(scores[best_subsequence(scores)]) == max_sum
    assert best_subsequence([0, 2, -2, 2, 0]) == slice(1, 2)


def test_weights_fitted_on_one_layout_generalise_to_all_layouts(spark):
    weights = fit_weights(
        make_pages_df(spark, [make_page("semantic", seed)[0] for seed in range(100)])
    )
    assert all(
        (weight > 0) == name.startswith("word") for name, weight in weights.items()
    )
    assert weights["word p body"] > 100 * weights["word p margin"]
    for layout in LAYOUTS:
        held_out = [make_page(layout, seed) for seed in range(100, 200)]
        for model in (weights, {}):
            assert (
                sum(
                    extract_page_text(markup, model) == text
                    for markup, text in held_out
                )
                >= 95
            ), layout


def test_training_labels_determine_extracted_text(spark):
    def make_quote_page(seed, label=""):
        quote = f"<blockquote {label}>{prose(seed, 9)}</blockquote>"
        return f"<div><p>{prose(-1, 60)}<p>{prose(-2, 60)}</div>{quote}"

    weights = fit_weights(
        make_pages_df(spark, [make_quote_page(i, "data-main-text") for i in range(200)])
    )
    assert extract_page_text(make_quote_page(999), weights) == prose(999, 9)
    assert (
        extract_page_text(make_quote_page(999), {})
        == f"{prose(-1, 60)} {prose(-2, 60)}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>Fish &amp;\n chips&nbsp;&#8364;5 &amp;lt;", "Fish & chips €5 &lt;"),
        ("<P>un<B>believ</B>able<BR>now<p>Next", "unbelievable now Next"),
        ('<p title="a>b">One<script>x("</p>")</script><!-- <p>no --> two', "One two"),
        (
            '<p>One two three<span hidden>no</span><p class="ad">no<p>four',
            "One two three four",
        ),
        ("<p>1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>Cut short <a href=", "Cut short"),
        ("<p>Cut short <!-- a comment", "Cut short"),
        ("<![if x]><p>Odd &#" + "9" * 5000 + ";<![ ]>", "Odd \ufffd"),
        ("<div>" * 5000 + "Deep" + "</span>" * 5000, "Deep"),
        ("<nav>Home</nav><footer>Bye</footer>", ""),
        ("No markup", "No markup"),
        ("Stray</p>ends</br>break", "Stray ends break"),
        (
            '<article><h2 id="social">Life</h2>Is long<article>I agree</article>',
            "Life Is long",
        ),
    ],
    ids=range(13),
)
def test_handles_html_edge_cases(markup, text):
    assert extract_page_text(markup, {}) == text


@pytest.mark.parametrize(
    "frame", ["{}", "<nav>{menu}</nav>{}<div>{small}</div><footer>{small}"]
)
@pytest.mark.parametrize(
    "article",
    [
        '<article class="post comments-open"><h2>{title}</h2>{first}{rest}</article>',
        '<div class="content-sidebar-wrap"><article><h2>{title}</h2>{first}{rest}</article>'
        "<aside><p>{long}</p></aside></div>",
        '<div class="sidebar-wrap"><article><h2>{title}</h2>{first}{rest}</article></div>',
        '<div class="widget"><div class="post"><h3>{title}</h3>{first}{rest}</div></div>',
        "<form><div><h2>{title}</h2>{first}{rest}</div></form>",
        "<form><article><h2><a>{title}</a></h2>{first}<form>{small}</form>{rest}</article></form>",
        '<h1>{title}</h1><div class="article-body share-enabled">{first}{rest}</div>',
        '<article><h1>{title}</h1>{first}<section id="related-work">{rest}</section></article>',
        "<article><h1>{title}</h1>{first}{menu}{rest}</article>",
        "<article><h1>{title}</h1>{first}<p><a>One</a> | <a>Two</a> | <a>Six</a>{rest}</article>",
        "<article><h1>{title}</h1>{first}{rest}<div><b>Eva</b><p>{small}</p></div></article>",
        "<article><h1>{title}</h1>{first}{rest}<h3>2 comments</h3><p>{long}</p></article>",
        "<article><h1>{title}</h1>{first}{rest}</article>"
        '<div id="comments"><p>{long}<p>{long}</div>',
    ],
)
def test_keeps_content_with_misleading_names_and_removes_unlabelled_boilerplate(
    frame, article
):
    title = prose(0, 6)
    first = prose(1, 40)
    second = prose(2, 30)
    third = prose(3, 20)
    markup = frame.replace("{}", article).format(
        title=title,
        first=f"<p>{first}</p>",
        rest=f"<p>{second}</p><p>{third}</p>",
        menu="<ul>"
        + "".join(f'<li><a href="/">{word}</a>' for word in random_words(4, 30))
        + "</ul>",
        small=prose(5, 12),
        long=prose(6, 400),
    )
    assert extract_page_text(markup, {}) == " ".join([title, first, second, third])


def test_every_sample_page_requires_subsequence_selection(sample_dir):
    pages = [row["html"] for row in sample(sample_dir, "pages")]
    articles = [extract_page_text(markup, {}) for markup in pages]
    with mock.patch.object(extraction, "best_subsequence", return_value=slice(None)):
        assert not any(
            extract_page_text(markup, {}) == text
            for markup, text in zip(pages, articles)
        )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in sample(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert rows(html_main_text(spark, sample_dir)) == sorted(expected)


def test_handles_dataframe_edge_cases(spark):
    paragraphs = [prose(i, 20) for i in range(5000)]
    pages = make_pages_df(spark, [None, "", "<p>".join(["<article>", *paragraphs])])
    pages = with_clashing_columns(pages.union(pages).selectExpr("*", "'old' AS text"))
    expected = [(0, ""), (1, ""), (2, " ".join(paragraphs))]
    assert rows(extract_main_text(pages), "page_id", "text") == sorted(expected * 2)
    assert rows(extract_main_text(pages.limit(0))) == []
