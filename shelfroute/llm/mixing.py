"""Mix sources to target weights using Pareto order sampling in Spark SQL.

Each document first gets the whole number of copies guaranteed by its source's target. The remainder
of the target is sampled without replacement: documents are ranked by random odds divided by their
inclusion odds, and a fixed-size sample is selected (Rosén, "On sampling with probability
proportional to size", 1997). Inclusion odds are proportional to document size.

A fixed sample size only gives a predictable word count if the documents are of similar size, so
sampling is stratified within each source. Sizes in a stratum differ by less than a factor of sqrt(2).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from shelfroute.llm.texts import WORD_PATTERN, row_struct
from shelfroute.operators.joins import lookup
from shelfroute.operators.running import with_running_aggregates, with_row_numbers
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.scratch import materialize

# The source is wrapped in a struct, ``origin``, to make the join key null-safe.
_STRATUM = ["origin", "stratum"]
_BAND_ROWS = 256


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``volume`` scales the corpus word count; ``max_copies`` is a per-document cap."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    numbered = with_row_numbers(
        materialize(sources), "corpus", [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the number of ``copies`` and words (``taken``) each row of ``docs`` adds to the mix.

    ``weights`` has ``source`` and ``weight`` columns. The volume is allocated to sources by weight.
    Each ``target`` is capped at ``max_copies`` times ``source_size``, and the excess is redistributed
    to the other sources. Sources without a positive weight are excluded from the mix. ``inclusion``
    is the probability that the document gets one extra copy.

    A null source is treated as a regular source. Documents with no words have size 0 and no copies.
    Sampling is deterministic: random draws depend only on the seed, id and text. Rows in a source
    with the same id and text tie, and ties at the cutoff are only selected up to the sample size.
    """
    sized_docs = materialize(docs.select("doc_id", *_sampling_columns(config)))
    return _with_copies(sized_docs, _plan_strata(sized_docs, weights, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "origin.source",
        "copies",
        "inclusion",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`, preserving its id."""
    strata = _plan_strata(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    planned = _with_copies(
        docs.select(row_struct(), *_sampling_columns(config)), strata
    )
    return planned.select(inline(array_repeat("row", col("copies"))))


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with source weights cycling through 3, 1, 2."""
    docs = Database(spark, data_dir).read("documents")
    return plan_mix(docs, assign_cyclic_weights(docs))


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_columns(config: MixConfig) -> list[Column]:
    size = coalesce(regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0))
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    return [
        _source_key(),
        size.cast("long").alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("uniform"),
    ]


def _with_stratum(sized_docs: DataFrame) -> DataFrame:
    return sized_docs.withColumn("stratum", coalesce(floor(2 * log2("size")), lit(-1)))


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _with_pareto_rank(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    """Join documents to their strata and add the ``inclusion`` probability and Pareto ``rank``."""
    n_docs = col("n_docs")
    n_drawn = col("n_drawn")
    inclusion_weight = n_drawn * try_divide(col("size") * n_docs, col("words"))
    inclusion = coalesce(
        inclusion_weight / (inclusion_weight + (n_docs - n_drawn)), lit(0.0)
    )
    return (
        lookup(_with_stratum(sized_docs), strata, _STRATUM)
        .withColumn("inclusion", inclusion)
        .withColumn("rank", try_divide(_odds(col("uniform")), _odds(col("inclusion"))))
    )


def _with_copies(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    def with_copy_count(df: DataFrame, sample_condition: str) -> DataFrame:
        copies = expr(
            f"int(if(size > 0, whole_copies + if({sample_condition}, 1, 0), 0))"
        )
        return df.withColumn("copies", copies)

    ranked = _with_pareto_rank(sized_docs, strata)
    sampled_by_rank = with_copy_count(ranked, "n_drawn = n_docs OR rank <= last_rank")
    if strata.dropna(subset="room_for_ties").isEmpty():
        return sampled_by_rank
    is_tied = expr("room_for_ties IS NOT NULL AND rank <=> last_rank")
    # Break ties by content hash first, so input order only matters for exact duplicate rows.
    tiebreakers = {
        "content": xxhash64(struct(*sized_docs.columns).cast("string")),
        "arrival": monotonically_increasing_id(),
    }
    tied = with_row_numbers(
        materialize(ranked.filter(is_tied).withColumns(tiebreakers)),
        _STRATUM,
        list(tiebreakers),
    )
    resolved_ties = with_copy_count(tied, "place <= room_for_ties").select(
        *sampled_by_rank.columns
    )
    return sampled_by_rank.filter(~is_tied).unionByName(resolved_ties)


def _plan_strata(
    sized_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the per-stratum sampling parameters needed to derive each row's copy count."""
    totals = materialize(
        _with_stratum(sized_docs)
        .groupBy(*_STRATUM)
        .agg(
            count("*").alias("n_docs"),
            F.sum("size").alias("words"),
            F.sum(col("size").cast("decimal(10)") * col("size").cast("int")).alias(
                "squares"
            ),
        )
    )
    strata = materialize(
        _allocate_sample_sizes(totals, _compute_source_targets(totals, weights, config))
    )
    return materialize(
        strata.join(_find_cutoff_ranks(sized_docs, strata), _STRATUM, "left")
    )


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the target word count of each source by weighted water-filling.

    Sources saturate in order of capacity per unit weight, and the others share the remaining volume.
    Assuming that the first k are saturated underestimates the fill level (words per unit weight) for
    every k except the correct one, so the true level is the maximum over all k.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        totals.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
    )
    capacity = config.max_copies * col("source_size")
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_running_aggregates(
        sources.filter(weight > 0).withColumn("corpus", lit(0)),
        "corpus",
        [capacity / weight, "origin"],
        {"full_words": (F.sum, capacity), "full_weight": (F.sum, weight)},
    ).fillna(0, ["full_words", "full_weight"])
    candidate_levels = try_divide(
        config.volume * lit(total_words or 0) - col("full_words"),
        lit(total_weight or 0) - col("full_weight"),
    )
    fill_level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", least(capacity, fill_level * weight)).drop(
        "weight"
    )


def _allocate_sample_sizes(totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Allocate the sample size ``n_drawn`` of each stratum.

    Strata are processed in descending order of document size, so shorter documents absorb the
    rounding error. Each source has fewer than 64 strata.
    """

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        n_docs = stratum["n_docs"]
        n_words = stratum["words"].cast("double")
        fraction = try_divide(acc["wanted"], acc["left"])
        fraction = least(greatest(fraction, lit(0)), lit(1))
        # The sample is biased towards longer documents; the bias shrinks as the fraction grows.
        mean_size = fraction * n_words / n_docs + (1 - fraction) * try_divide(
            stratum["squares"], n_words
        )
        n_drawn = coalesce(
            F.round(try_divide(fraction * n_words, mean_size)).cast("long"), lit(0)
        )
        return struct(
            (acc["wanted"] - least(n_drawn * mean_size, n_words)).alias("wanted"),
            (acc["left"] - n_words).alias("left"),
            array_append(acc["n_drawn"], n_drawn).alias("n_drawn"),
        )

    strata = collect_list(struct("stratum", "n_docs", "words", "squares"))
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    initial_state = struct(
        (col("target") - whole_copies * col("source_size")).alias("wanted"),
        col("source_size").cast("double").alias("left"),
        array().cast("array<long>").alias("n_drawn"),
    )
    return (
        totals.groupBy("origin")
        .agg(sort_array(strata, asc=False).alias("strata"))
        .join(targets, "origin")
        .withColumn(
            "n_drawn", aggregate("strata", initial_state, allocate_stratum)["n_drawn"]
        )
        .select(*targets.columns, inline(arrays_zip("strata", "n_drawn")))
        .select(
            *targets.columns, whole_copies.alias("whole_copies"), "strata.*", "n_drawn"
        )
    )


def _find_cutoff_ranks(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    """Find the rank of the last selected document in each partially sampled stratum.

    To avoid sorting a whole stratum, ranks are bucketed into bands of a few hundred documents and
    counted. Only the band containing the cutoff is sorted, with tied documents grouped into one row.
    If only some of the ties at the cutoff fit in the sample, ``room_for_ties`` is the number that do.
    """
    scaled_rank = col("rank") * _odds(col("n_drawn") / col("n_docs"))
    band = floor(scaled_rank / (1 + scaled_rank) * ceil(col("n_docs") / _BAND_ROWS))
    ranked = (
        _with_pareto_rank(sized_docs, strata)
        .filter(col("rank").isNotNull())
        .withColumn("band", band)
    )
    band_counts = materialize(ranked.groupBy(*_STRATUM, "band", "n_drawn").count())
    cutoff_position = col("n_drawn") - coalesce("n_before", lit(0))
    cutoff_bands = (
        with_running_aggregates(
            band_counts, _STRATUM, ["band"], {"n_before": (F.sum, col("count"))}
        )
        .filter(cutoff_position.between(1, col("count")))
        .select(*_STRATUM, "band", cutoff_position.alias("place"))
    )
    tie_limit = expr("if(reached > place, count - (reached - place), NULL)")
    return (
        lookup(ranked, materialize(cutoff_bands), [*_STRATUM, "band"], "inner")
        .groupBy(*_STRATUM, "place", "rank")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*_STRATUM).orderBy("rank")),
        )
        .filter(col("reached") >= col("place"))
        .groupBy(*_STRATUM)
        .agg(
            F.min("rank").alias("last_rank"),
            min_by(tie_limit, "rank").alias("room_for_ties"),
        )
    )
