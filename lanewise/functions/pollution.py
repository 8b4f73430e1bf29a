"""Expressions for a reading's pollution score and pollution level."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.nulls import or_zero

# The unweighted terms of the score, in summation order.
SCORE_TERMS = (
    "vehicle_co2",
    "vehicle_co",
    "vehicle_hc",
    "vehicle_pmx",
    "vehicle_noise",
)

# Pollution levels, and the minimum scores for RAISED and HIGH.
LOW, RAISED, HIGH = 0, 1, 2
RAISED_THRESHOLD = 2700
HIGH_THRESHOLD = 5000


def pollution_score() -> Column:
    """Return a reading's pollution score, or null if any term is null."""
    return reduce(operator.add, map(F.col, SCORE_TERMS))


def sum_pollution_terms() -> Column:
    """Return a reading's contribution to a pollution total, treating null terms as zero."""
    return reduce(operator.add, map(or_zero, SCORE_TERMS))


def pollution_level(score: Column) -> Column:
    """Map a score to its pollution level, or return null for a null score."""
    return (
        F.when(score < RAISED_THRESHOLD, LOW)
        .when(score < HIGH_THRESHOLD, RAISED)
        .when(score >= HIGH_THRESHOLD, HIGH)
    )


def has_valid_level() -> Column:
    """Return whether `pollution_index` is one of the three levels."""
    return F.col("pollution_index").isin(LOW, RAISED, HIGH)


def is_polluting() -> Column:
    """Return whether `pollution_index` is raised or high, the positive class of the binary classifier."""
    return F.col("pollution_index") >= RAISED


def sound_energy(level_db: Column) -> Column:
    """Convert a sound level in dB to relative energy. Unlike dB levels, energies can be summed and averaged."""
    return F.pow(10.0, level_db / 10)


def decibels(energy: Column) -> Column:
    """Convert relative energy to a sound level in dB. Inverse of `sound_energy`."""
    return 10 * F.log10(energy)
