import math
import zlib
from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit

from shelfroute.llm import sharding
from shelfroute.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from shelfroute.llm.sharding import sample_communication_matrix, shuffle_into_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sample,
    staying_in_the_jvm,
    with_clashing_columns,
)
from tests.support import assert_same_rows, executed_plan, rows


def long(value):
    return lit(value).cast("long")


def assert_chi_square_plausible(observed, expected, dof):
    """Assert chi-square is within four standard deviations of its mean; biased or overly even counts fail."""
    statistic = ((np.asarray(observed) - expected) ** 2 / expected).sum()
    assert abs(statistic - dof) < 4 * math.sqrt(2 * dof)


def assert_independent(x, y):
    contingency = np.zeros((max(x) + 1, max(y) + 1))
    np.add.at(contingency, (x, y), 1)
    expected = np.outer(contingency.sum(1), contingency.sum(0)) / contingency.sum()
    assert_chi_square_plausible(contingency, expected, max(x) * max(y))


def assert_exact_shards(assignments, n_shards):
    assert sorted(assignments) == sorted(
        (n % n_shards, n // n_shards) for n in range(len(assignments))
    )


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts = [3, 0, 5, 2, 4]
    sample_size = 6
    n_draws = 40_000
    draw_col = sample_multivariate_hypergeometric(
        array(*map(long, counts)), long(sample_size), col("id")
    )
    frequencies = Counter(
        tuple(draw) for (draw,) in rows(spark.range(n_draws).select(draw_col))
    )
    support = [
        draw
        for draw in product(*(range(n + 1) for n in counts))
        if sum(draw) == sample_size
    ]
    n_combinations = np.array(
        [math.prod(map(math.comb, counts, draw)) for draw in support]
    )
    assert set(frequencies) == set(support)
    observed = [frequencies[draw] for draw in support]
    assert_chi_square_plausible(
        observed, n_draws * n_combinations / n_combinations.sum(), len(support) - 1
    )


def test_draws_from_large_population_have_expected_mean_and_std(spark):
    population_size = 10**12
    n_successes = 10**11
    sample_size = 10**4
    n_draws = 2000
    draw_col = sample_hypergeometric(
        long(population_size), long(n_successes), long(sample_size), col("id")
    )
    draws = np.array(rows(spark.range(n_draws).select(draw_col)))
    assert draws.mean() == pytest.approx(1000, abs=4 * 30 / math.sqrt(n_draws))
    assert draws.std() == pytest.approx(30, rel=0.07)


def test_communication_matrix_has_exact_marginals_and_random_cells(spark):
    partition_sizes = {
        partition: 200 + 70 * (partition % 5)
        for partition in range(40)
        if partition % 7
    }
    shard_sizes = [1000, 2000, 3000, sum(partition_sizes.values()) - 6000]
    partitions_df = spark.createDataFrame(
        partition_sizes.items(), "partition long, n_rows long"
    )
    counts_by_partition = dict(
        rows(sample_communication_matrix(partitions_df, 40, shard_sizes, seed=1))
    )
    matrix = np.array([counts_by_partition[partition] for partition in partition_sizes])
    assert (matrix.sum(0).tolist(), matrix.sum(1).tolist()) == (
        shard_sizes,
        list(partition_sizes.values()),
    )
    expected = np.outer(matrix.sum(1), shard_sizes) / matrix.sum()
    assert_chi_square_plausible(matrix, expected, (len(partition_sizes) - 1) * 3)


def test_shuffle_is_independent_of_input_order_and_partitions(spark, small_pieces):
    input_df = spark.range(0, 20_003, 1, 5)
    with staying_in_the_jvm() as query_plans:
        shuffled_df = shuffle_into_shards(input_df, 12)
        query_plans.append(executed_plan(shuffled_df))
    actual = rows(shuffled_df)
    assert_exact_shards([row[1:] for row in actual], 12)
    ids, shards, slots = np.array(actual).T
    assert_independent(ids * 20 // len(ids), shards)
    assert_independent(ids * 20 // len(ids), slots * 10 // (slots.max() + 1))
    assert_independent(shards[:-1:2], shards[1::2])

    with mock.patch.object(sharding, "BROADCAST_CELLS", 0):
        assert rows(shuffle_into_shards(input_df, 12)) == actual
    assert_independent(
        shards, np.array(rows(shuffle_into_shards(input_df, 12, seed=1)))[:, 1]
    )


def test_sharding_preserves_all_sample_documents(spark, sample_dir):
    actual = rows(sharding.uniform_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in sample(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row[6]) for row in actual], expected)
    assert_exact_shards([row[4:6] for row in actual], 24)


@pytest.mark.parametrize("n_shards", [1, 30])
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, n_shards):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000] * 2
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [None, *range(10)] * 2)
    ).repartition(3)
    sharding.write_shards(shuffle_into_shards(docs, n_shards), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(rows(written_df.drop("shard", "slot")), rows(docs.drop("shard")))
    assert_exact_shards(rows(written_df, "shard", "slot"), n_shards)


def test_shard_index_distinguishes_intact_from_corrupted_copy(spark, tmp_path):
    def write_and_index(name, sharded_df):
        sharding.write_shards(sharded_df, str(tmp_path / name))
        return rows(sharding.build_shard_index(spark, str(tmp_path / name), 7))

    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_TEXTS * 7))
    index = write_and_index("first", shuffle_into_shards(docs, 7))
    assert [row[:3] for row in index] == [(shard, 10, True) for shard in range(7)]
    written_df = spark.read.parquet(str(tmp_path / "first"))
    assert write_and_index("copy", written_df.repartition(3)) == index

    # Inject corruption: a gap, a truncation, a missing shard, a duplicate, a swap and an edit.
    corrupted_df = (
        written_df.filter(
            "NOT (shard = 0 AND slot = 4 OR shard = 1 AND slot = 9 OR shard = 2)"
        )
        .union(written_df.filter("shard = 3 AND slot = 0"))
        .withColumn("slot", expr("if(shard = 4 AND slot < 2, 1 - slot, slot)"))
        .withColumn("text", expr("if(shard = 5 AND slot = 0, 'other', text)"))
    )
    actual = write_and_index("damaged", corrupted_df)
    assert [row in index for row in actual] == [False] * 6 + [True]
    assert [row[1:3] for row in actual[:4]] == [
        (9, False),
        (9, True),
        (0, True),
        (11, False),
    ]
    assert write_and_index("empty", written_df.limit(0)) == [
        (shard, 0, True, 0) for shard in range(7)
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert rows(shuffle_into_shards(make_documents_df(spark, ["text"]).limit(0))) == []
    with pytest.raises(ValueError, match="a shard at least"):
        shuffle_into_shards(spark.range(1), 0)
