"""Rule-based URL filtering, with a fallback to trust and distrust scores from the host graph.

Trust is personalised PageRank seeded with trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates from blocked hosts over the reversed graph, to the hosts that
link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Everything is
implemented in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, islice
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from shelfroute.operators.joins import lookup, union_all
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = VERDICTS = ["allow", "block"]

# Rules for the built-in job. Each is a host followed by a path prefix.
RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]

# DuckDB reference query for the rule that matches each page. Tests compare the job against it.
RULED_PAGES = f"""
WITH rules AS (
    SELECT *, split_part(rule, '/', 1) AS domain FROM (VALUES {str(RULES)[1:-1]}) r (verdict, rule)
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule, verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || domain) AND starts_with(domain || path, rule)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_URL = r"://([^/?#]*)([^?#]*)"
_ABSOLUTE_LINK = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
_STEPS_PER_SUM = 10


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. A seed of weight 1 starts with a score of ``1 - damping``.

    A host is blocked if its distrust exceeds its trust and is at least ``min_distrust``. The
    threshold is waived if a blocked seed's initial score, damped once per hop to the host, still
    meets it. The threshold therefore exempts hosts whose seeds are weak or distant, but not hosts
    whose score is only diluted by fan-out. Cycles and multiple paths cannot inflate the damped
    seed score.

    Propagation runs until no host's score increases by more than ``tolerance`` in an iteration, or
    for exactly ``steps`` iterations if that is set.
    """

    damping: float = 0.85
    min_distrust: float = 0.01
    tolerance: float = 1e-5
    steps: int | None = None

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0 and self.min_distrust > 0):
            raise ValueError(
                "scores settle only with a damping below 1 and limits above 0"
            )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame from ``(verdict, rule)`` pairs such as ``("block", "example.org/ads")``."""
    rule_structs = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    typed_structs = rule_structs.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_structs))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` host of every anchor in ``html`` that has a host."""
    targets = regexp_extract_all(col("html").cast("string"), lit(_ABSOLUTE_LINK), 1)
    return pages.select(
        extract_host("url").alias("source"), explode(targets).alias("target")
    ).select(
        "source", translate("target", ascii_uppercase, ascii_lowercase).alias("target")
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, and matching ``rule`` and ``verdict``.

    A rule is a host followed by a path prefix, and also matches subdomains. The longest rule takes
    precedence, with ties going to block rules. Rules are joined by host, so large rule sets scale.
    """
    parsed_urls = materialize(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
    )
    domain = substring_index("rule", "/", 1)
    rules = rules.filter(col("verdict").isin(VERDICTS) & (domain != "")).select(
        "rule",
        "verdict",
        translate(domain, ascii_uppercase, ascii_lowercase).alias("domain"),
        substr("rule", length(domain) + 1).alias("prefix"),
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -n - 1) for n in range(max_labels))
    )
    hosts = parsed_urls.select("host").distinct()
    hosts = hosts.withColumn("domain", explode(array_distinct(host_suffixes)))
    best_matches = (
        lookup(
            parsed_urls.drop("page_id"),
            lookup(hosts, rules, "domain", "inner"),
            "host",
            "inner",
        )
        .filter(col("path").startswith(col("prefix")))
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("best"))
    )
    return lookup(parsed_urls, best_matches, ["host", "path"]).select(
        "page_id", "host", "path", "best.rule", "best.verdict"
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reached from a seed.

    ``links`` has a ``source`` and a ``target`` host, and duplicate links increase the edge weight.
    Self-loops and links with a null or empty endpoint are ignored. ``seeds`` has a ``host``, its
    ``verdict`` and a ``weight``, normally 1. The scores of dangling nodes are not redistributed.
    """
    key_cols = ["is_trust", "host"]
    edges = _build_weighted_edges(links, propagation.damping)
    seed_scores = materialize(
        seeds.filter(
            col("verdict").isin(VERDICTS) & (col("host") != "") & (col("weight") > 0)
        )
        .groupBy((col("verdict") == ALLOW).alias("is_trust"), "host")
        .agg(((1 - propagation.damping) * F.max("weight")).alias("score"))
        .withColumn("nearness", when(~col("is_trust"), col("score")))
    )

    def aggregate_deltas(deltas: list[DataFrame]) -> DataFrame:
        agg_exprs = F.sum("score").alias("score"), F.max("nearness").alias("nearness")
        return union_all(deltas).groupBy(*key_cols).agg(*agg_exprs)

    # A score is the sum of its per-iteration deltas. Only the latest delta is propagated.
    delta, deltas = seed_scores, [seed_scores]
    for _ in islice(count(), propagation.steps):
        contributions = lookup(edges, delta, key_cols, "inner").select(
            "is_trust",
            col("next").alias("host"),
            (col("share") * col("score")).alias("score"),
            (propagation.damping * col("nearness")).alias("nearness"),
        )
        is_active = col("score") > (0 if propagation.steps else propagation.tolerance)
        is_active |= col("nearness") >= propagation.min_distrust
        delta, metrics = materialize_with_metrics(
            aggregate_deltas([contributions]), n=count_if(is_active)
        )
        deltas.append(delta)
        if not metrics.n:
            break
        if len(deltas) > _STEPS_PER_SUM:
            deltas = [materialize(aggregate_deltas(deltas))]

    def sum_scores(condition: Column) -> Column:
        # Round so that floating-point summation order cannot break a tie. Use significant digits
        # so that a score split across many hosts does not round to zero.
        raw_sum = F.sum(when(condition, col("score")).otherwise(0.0))
        return format_string("%.9e", raw_sum).cast("double")

    is_trust = col("is_trust")
    distrust = col("distrust")
    threshold = propagation.min_distrust
    is_blocked = (distrust > col("trust")) & (distrust >= col("floor"))
    return (
        union_all(deltas)
        .groupBy("host")
        .agg(
            sum_scores(is_trust).alias("trust"),
            sum_scores(~is_trust).alias("distrust"),
            when(F.max("nearness") >= threshold, 0.0)
            .otherwise(threshold)
            .alias("floor"),
        )
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
        .drop("floor")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Run :func:`apply_rules`, add host scores, and use the host's verdict if no rule matches.

    ``links`` defaults to the output of :func:`extract_page_links`. If ``seeds`` is omitted, a host's
    trust and distrust weights are the fractions of its pages that the rules allow and block.

    A null URL, or one without ``://``, has an empty host and path. It is allowed, as are unscored
    hosts and hosts with tied scores. Every row gets a verdict regardless of its ID, and URLs and
    HTML are never truncated.
    """
    rule_results = materialize(apply_rules(pages, rules))
    if seeds is None:
        weights = [
            (count_if(col("verdict") == v) / F.count("*")).alias(v) for v in VERDICTS
        ]
        seeds = (
            rule_results.groupBy("host")
            .agg(*weights)
            .unpivot("host", VERDICTS, "verdict", "weight")
        )
    scores = compute_host_scores(
        extract_page_links(pages) if links is None else links, seeds, propagation
    )
    return lookup(
        rule_results, scores.withColumnRenamed("verdict", "host_verdict"), "host"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "host_verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def url_filter(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its host's scores."""
    return filter_urls(
        Database(spark, data_dir).read("pages"), create_rule_table(spark, RULES)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL, group), lit(""))


def _build_weighted_edges(links: DataFrame, damping: float) -> DataFrame:
    """Build forward and reverse edges with the ``share`` of a ``host``'s score sent to ``next``."""
    source, target = col("source"), col("target")
    link_counts = materialize(
        links.filter((source != target) & (source != "") & (target != ""))
        .groupBy(source, target)
        .count()
    )
    edges = link_counts.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)",
        "count",
    )
    degrees = edges.groupBy("is_trust", "host").agg(F.sum("count").alias("degree"))
    return materialize(
        lookup(edges, degrees, ["is_trust", "host"]).select(
            "is_trust",
            "host",
            "next",
            (damping * col("count") / col("degree")).alias("share"),
        )
    )
