"""Helpers for building per-row array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return `size(values) + 1` prefix aggregates, where entry `i` folds the first `i` integers starting from 0.

    Each append copies the accumulator array, so values are processed in blocks to limit the cost on long arrays.
    """

    def append_prefix(acc: Column, item: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), item))

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(items, F.array(initial), append_prefix)

    def split_into_blocks(items: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(items), F.lit(SCAN_BLOCK_SIZE))
        return F.transform(
            offsets, lambda offset: F.slice(items, offset + 1, SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                initial_values,
                lambda block, initial: F.slice(
                    scan(block, initial), 1, SCAN_BLOCK_SIZE
                ),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
