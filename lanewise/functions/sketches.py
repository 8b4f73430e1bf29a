"""Approximate distinct vehicle counts in bounded memory.

A theta sketch retains the smallest hashes it has seen. It is exact for small groups, can be merged
without double counting, and gives the same estimate regardless of row order or duplicates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 hashes: at most 64 KiB per stored sketch, for a standard error of 1.1%.
SKETCH_LG_K = 13


def vehicle_sketch() -> Column:
    """Aggregate non-null `vehicle_id` values into a sketch, hashing first because sketches skip empty strings."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull("vehicle_id"), F.xxhash64("vehicle_id")), SKETCH_LG_K
    )


def union_sketches(sketches: Column | str) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(sketches, SKETCH_LG_K)
