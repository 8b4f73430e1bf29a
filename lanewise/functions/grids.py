"""Neighbour offsets for grid cells, used to express adjacency as an equi-join."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CellOffset = tuple[int, ...]


def neighbour_offsets(dimensions: int, radius: int = 1) -> list[CellOffset]:
    """Return the offsets to all cells within `radius` on each axis, including the zero offset."""
    return list(itertools.product(range(-radius, radius + 1), repeat=dimensions))


def forward_offsets(dimensions: int, radius: int = 1) -> list[CellOffset]:
    """Return one offset from each opposite pair, so each pair of distinct neighbours is matched once."""
    return [
        offset
        for offset in neighbour_offsets(dimensions, radius)
        if offset > (0,) * dimensions
    ]


def explode_offsets(offsets: Sequence[CellOffset]) -> Column:
    """Explode each row into one row per offset, with the offset as an array."""
    return F.explode(F.lit([list(offset) for offset in offsets]))
