"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves path lengths, and a node's neighbours are only aggregated, never collected
into a list, so it scales to both long chains and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, some, when

from shelfroute.operators.joins import lookup
from shelfroute.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``input_edges`` has two columns of the same orderable type. Roots get no row of their own.
    """
    src, dst = input_edges.columns
    edges = materialize(
        input_edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, _find_lowest_neighbours(edges), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "side", "node")
        .groupBy("node")
        .agg(count("*").alias("degree"), some(col("side") == "high").alias("has_lower"))
        .filter(col("has_lower") & (col("degree") > 1))
        .isEmpty()
    )
