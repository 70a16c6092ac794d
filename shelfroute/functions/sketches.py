"""Fixed-size, mergeable sketches for counts that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch for use with ``hll_sketch_estimate``."""
    # Hash first, because the sketch would otherwise decode every string in order to hash it.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, LOG2_REGISTERS)
