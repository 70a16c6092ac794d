import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from shelfroute.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    source_mix,
)
from shelfroute.llm.texts import WORD_PATTERN
from shelfroute.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    sample,
    staying_in_the_jvm,
    with_clashing_columns,
)
from tests.support import records, rows


def reference_capped_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if scale * weights[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_near_targets(plan, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_capped_targets(source_sizes)
    for row in plan:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_sample_data_mix_is_within_tolerance_of_targets(spark, sample_dir):
    with staying_in_the_jvm():
        plan = records(materialize(source_mix(spark, sample_dir)))
    assert {row["doc_id"]: row["size"] for row in plan} == {
        row["doc_id"]: len(re.findall(WORD_PATTERN, row["text"]))
        for row in sample(sample_dir, "documents")
    }
    assert_near_targets(plan, 0.02)


def test_each_stratum_samples_fixed_number_of_lowest_ranked_rows(spark):
    rng = random.Random(1)
    sources = rng.choices(["a", "B", "é", "c", "", None], [9, 3, 1, 1, 1, 2], k=8000)
    docs = make_documents_df(
        spark, ["w " * rng.randint(1, 60) for _ in sources], sources=sources
    )
    plan = records(plan_mix(docs, assign_cyclic_weights(docs)))
    assert_near_targets(plan, 0.01)

    hash_bits = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12)
    uniform_draws = dict(rows(docs.select("doc_id", hash_bits / 2**52)))
    strata = defaultdict(list)
    for row in plan:
        if 0 < (p := row["inclusion"]) < 1:
            u = uniform_draws[row["doc_id"]]
            base_copies = int(row["target"] / row["source_size"])
            entry = (u / (1 - u) / (p / (1 - p)), row["copies"] - base_copies, p)
            strata[row["source"], int(2 * math.log2(row["size"]))].append(entry)
    assert max(map(len, strata.values())) > 300
    assert any(len({p for _, _, p in entries}) > 1 for entries in strata.values())
    for entries in strata.values():
        sample_size = round(sum(p for _, _, p in entries))
        extra_copies = [extra for _, extra, _ in sorted(entries)]
        assert (
            extra_copies == sorted(extra_copies, reverse=True)
            and abs(sum(extra_copies) - sample_size) <= 1
        )

    mixed_df = mix_documents(docs.repartition(5), assign_cyclic_weights(docs))
    copies = Counter({row["doc_id"]: row["copies"] for row in plan})
    assert Counter(doc_id for doc_id, in rows(mixed_df, "doc_id")) == copies


def test_sample_size_is_exact_when_duplicate_rows_tie_at_cutoff(spark, small_pieces):
    ids = [*range(10), *[10] * 5000]
    docs = make_documents_df(spark, ["a b c"] * len(ids), ids)
    with staying_in_the_jvm() as query_plans:
        plan = rows(plan_mix(docs, assign_cyclic_weights(docs)), "doc_id", "copies")
    assert "collect_list(rank" not in "".join(query_plans)
    hash_bits = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12)
    draws = dict(rows(docs.select("doc_id", hash_bits)))
    assert plan[:10] == [
        (doc_id, 1 + (draws[doc_id] < draws[10])) for doc_id in range(10)
    ]
    assert len(plan) == len(ids) and set(plan[10:]) == {(10, 1), (10, 2)}
    assert sum(copies for _, copies in plan) == 1.5 * len(ids)

    mixed_df = mix_documents(
        with_clashing_columns(docs).repartition(3), assign_cyclic_weights(docs)
    )
    assert rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in plan for _ in range(copies)
    ]


def test_edge_case_inputs(spark):
    texts = [None, " ", "a b", "a b", "w " * 100_000, "left out"]
    sources = ["empty", None, None, None, None, "unweighted"]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [1, 2, 3, 3, None, 4], sources)
    )
    weights = spark.createDataFrame(
        [(None, 1), ("empty", 5)], "source string, weight int"
    )
    config = MixConfig(volume=9, max_copies=3)
    assert rows(plan_mix(docs, weights, config), "doc_id", "taken", "target") == [
        (1, 0, 0),
        (2, 0, 300_012),
        *[(3, 6, 300_012)] * 2,
        (4, 0, 0),
        (None, 300_000, 300_012),
    ]
    assert rows(plan_mix(docs.limit(0), weights)) == []
