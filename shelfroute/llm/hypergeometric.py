"""Column expressions for sampling without replacement, deterministic for a given ``seed``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)


def sample_hypergeometric(
    total: Column,
    n_successes: Column,
    n_draws: Column,
    seed: Column,
    finish: Callable[[Column], Column] = lambda hits: hits,
) -> Column:
    """Sample the number of successes in ``n_draws`` from ``total`` items with ``n_successes``.

    Uses weighted reservoir sampling over the support: each value replaces the current sample with
    probability equal to its share of the cumulative mass. That share is computed from the ratio of
    consecutive probabilities, so there are no factorials to overflow or approximate. By Bernstein's
    inequality the truncated tails have a total probability below 2^-64, which is beyond double
    precision. ``finish`` can reference the result several times without resampling.
    """
    mean = n_draws * (n_successes / greatest(total, lit(1)))
    max_deviation = 10 * sqrt(mean) + 32
    lower_bound = greatest(
        lit(0), n_draws + n_successes - total, floor(mean - max_deviation)
    )
    upper_bound = least(n_successes, n_draws, ceil(mean + max_deviation))

    def update_reservoir(acc: Column, hits: Column) -> Column:
        weight = acc.share * (n_successes - hits + 1) * (n_draws - hits + 1)
        preceding_weight = hits.cast("double") * (total - n_successes - n_draws + hits)
        accept_probability = coalesce(weight / (weight + preceding_weight), lit(1.0))
        uniform = shiftrightunsigned(xxhash64(seed, hits), 11) / float(2**53)
        selected = when(uniform < accept_probability, hits).otherwise(acc.hits)
        return struct(accept_probability.alias("share"), selected.alias("hits"))

    initial_state = lit(None).cast("struct<share double, hits long>")
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_reservoir,
        lambda acc: finish(acc.hits),
    )


def sample_multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` from a population with the given ``counts``."""

    def make_state(
        total: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            total.alias("total"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return sample_hypergeometric(
            acc.total,
            count,
            acc.wanted,
            xxhash64(seed, size(acc.taken)),
            lambda hits: make_state(
                acc.total - count, acc.wanted - hits, array_append(acc.taken, hits)
            ),
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    initial_state = make_state(total, n_draws.cast("long"), array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category, lambda acc: acc.taken)
