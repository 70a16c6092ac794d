"""All hostnames in these tests are fictitious."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfroute.llm.urls import (
    RULED_PAGES,
    PropagationConfig,
    apply_rules,
    filter_urls,
    compute_host_scores,
    create_rule_table,
    url_filter,
)
from shelfroute.sources.scratch import materialize
from tests.llm.corpus import staying_in_the_jvm, with_clashing_columns
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("allow", "org/"),
        ("block", "example.org/es/"),
        ("allow", "a.example.org/es/"),
        ("allow", "tie.test"),
        ("block", "tie.test"),
    ]
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://b.a.example.org/es/",
            "b.a.example.org",
            "/es/",
            "a.example.org/es/",
            "allow",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://x.org/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("x://É.borg/a\nb", "É.borg", "/a\nb", None, None),
        ("http://tie.test", "tie.test", "", "tie.test", "block"),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame(
        [(i, case[0], None) for i, case in enumerate(cases)], PAGE_SCHEMA
    )
    actual = rows(apply_rules(pages, create_rule_table(spark, rules)))
    assert actual == [(i, *case[1:]) for i, case in enumerate(cases)]


def test_scores_match_matrix_iteration(spark):
    rng, n = random.Random(1), 40
    links = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(150)]
    adjacency = np.zeros((n, n))
    for source, target in links:
        adjacency[source, target] += source != target

    def propagate(weights, seeds):
        transition = weights / np.maximum(weights.sum(1, keepdims=True), 1)
        scores = restart = 0.15 * np.isin(np.arange(n), seeds)
        for _ in range(6):
            scores = restart + 0.85 * scores @ transition
        return scores

    scores = compute_host_scores(
        spark.createDataFrame(
            [*links, (None, 1), (1, "")], "source string, target string"
        ),
        spark.createDataFrame(
            [
                (1, "allow"),
                (1, "allow"),
                (2, "allow"),
                (0, "block"),
                (3, None),
                (None, "block"),
            ],
            "host string, verdict string",
        ).selectExpr("*", "1 AS weight"),
        PropagationConfig(steps=6),
    )
    actual = np.zeros((n, 2))
    for host, *values in rows(scores, "host", "trust", "distrust"):
        actual[int(host)] = values
    expected = np.array([propagate(adjacency, [1, 2]), propagate(adjacency.T, [0])])
    assert actual.T == pytest.approx(expected, abs=1e-9)


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    anchors = {
        "good": '<a href="https://cited.test/">',
        "cited": "<A class=x HREF='//SPAM.test'>",
        "farm": '<a href=http://spam.test/1><a href="http://spam.test/2">',
        "feeder": '<a href="http://farm.test?x">',
        "spam": '<a href="http://victim.test/">',
        "victim": '<a href="/local"><img src="http://spam.test/">',
    }
    pages = [(0, f"http://{name}.test/", html) for name, html in anchors.items()]
    pages += [(None, "http://farm.test/ok", None), *[(None, None, "")] * 2]
    rules = [
        ("allow", "good.test/"),
        ("block", "spam.test/"),
        ("allow", "farm.test/ok"),
    ]
    pages = with_clashing_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    with staying_in_the_jvm():
        verdicts_df = filter_urls(
            pages,
            create_rule_table(spark, rules),
            propagation=PropagationConfig(steps=3),
        )
        verdicts_df = materialize(verdicts_df)
    assert rows(verdicts_df, "host", "path", "verdict") == [
        *[("", "", "allow")] * 2,
        ("cited.test", "/", "allow"),
        ("farm.test", "/", "block"),
        ("farm.test", "/ok", "allow"),
        ("feeder.test", "/", "block"),
        ("good.test", "/", "allow"),
        ("spam.test", "/", "block"),
        ("victim.test", "/", "allow"),
    ]


def count_verdicts_by_group(spark, links, blocked_weights, steps):
    """Count host verdicts, grouped by the first label of the hostname."""
    seeds = [(host, "block", weight) for host, weight in blocked_weights.items()]
    scores = compute_host_scores(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(seeds, "host string, verdict string, weight double"),
        PropagationConfig(steps=steps),
    )
    return Counter(
        (host.split(".")[0], verdict)
        for host, verdict in rows(scores, "host", "verdict")
    )


@pytest.mark.parametrize("size", [10, 13, 10_000])
def test_link_farm_verdict_is_independent_of_farm_size(spark, size):
    targets = {
        "direct": "spam",
        "hidden": "front",
        "mild": "mixed",
        "innocent": "faint",
    }
    links = [
        (f"{farm}.{n}", target) for farm, target in targets.items() for n in range(size)
    ]
    links += [("front", "spam"), *(("front", f"decoy.{n}") for n in range(50))]
    verdict_counts = count_verdicts_by_group(
        spark, links, {"spam": 1.0, "mixed": 0.14, "faint": 0.01}, steps=2
    )
    assert [verdict_counts[farm, "block"] for farm in targets] == [size, size, size, 0]


def test_distrust_still_blocks_after_repeated_fan_out(spark):
    links = [
        (f"tier{tier + 1}.{n}", f"tier{tier}.0")
        for tier in range(4)
        for n in range(1000)
    ]
    verdict_counts = count_verdicts_by_group(spark, links, {"tier0.0": 1.0}, steps=4)
    assert verdict_counts["tier4", "block"] == 1000


def test_scores_converge_to_exact_solution_and_cycles_do_not_amplify_low_weight_seed(
    spark,
):
    links = [(a, b) for a in (1, 2, 3) for b in (0, 1, 2, 3) if a != b] + [
        (4, 5),
        (5, 4),
    ]
    seeds = [("0", "block", 0.01), ("4", "block", 1.0)]
    scores = compute_host_scores(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(seeds, "host string, verdict string, weight double"),
        PropagationConfig(damping=0.6),
    )
    reverse_adjacency = np.zeros((6, 6))
    reverse_adjacency[tuple(zip(*links))[::-1]] = 1
    damped_transition = (
        0.6 * reverse_adjacency / reverse_adjacency.sum(1, keepdims=True)
    )
    expected = np.linalg.solve(
        np.eye(6) - damped_transition.T, 0.4 * np.array([0.01, 0, 0, 0, 1, 0])
    )
    _, distrust, verdicts = zip(*rows(scores, "host", "distrust", "verdict"))
    assert distrust == pytest.approx(expected, abs=2e-5)
    assert verdicts == ("allow",) * 4 + ("block",) * 2


def test_sample_pages_use_matching_rule_or_fall_back_to_host_verdict(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        rule_results = rows(connection.sql(RULED_PAGES).to_arrow_table())
    # The sample has no cross-host links, so each host's scores depend only on its own pages.
    n_pages = Counter(row[1] for row in rule_results)
    n_verdicts = Counter((row[1], row[4]) for row in rule_results)

    def get_host_verdict(host):
        n_blocked = n_verdicts[host, "block"]
        is_blocked = (
            n_blocked > n_verdicts[host, "allow"] and 15 * n_blocked >= n_pages[host]
        )
        return "block" if is_blocked else "allow"

    actual = rows(
        url_filter(spark, sample_dir), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (*row[:4], row[4] or get_host_verdict(row[1])) for row in rule_results
    ]


def test_link_at_end_of_very_long_page_propagates_distrust(spark, tmp_path):
    padding = "x" * 1_000_000
    urls = [
        "http://a.example.com/de/",
        f"http://b.example.com/{padding}",
        f"http://{padding}.com/it/",
    ]
    html = [
        "",
        f'<a title="{padding}">{"<a " * 100_000}<a href=http://a.example.com/>',
        padding,
    ]
    pages = pa.table({"page_id": [0, 1, 2], "url": urls, "html": html})
    pq.write_table(pages, tmp_path / "pages.parquet")
    actual = rows(url_filter(spark, str(tmp_path)), "page_id", "verdict")
    assert actual == [(0, "block"), (1, "block"), (2, "allow")]


def test_empty_pages_and_rules(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    rules = create_rule_table(spark, [])
    assert rows(filter_urls(pages, rules, propagation=PropagationConfig(steps=1))) == []
