"""Gaps-and-islands grouping of consecutive values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData

from lanewise.operators.ranking import rank_within


def group_runs(df: DataFrame, keys: Sequence[str], step: Column) -> GroupedData:
    """Group rows by `keys` and `run`, where a run is a sequence of consecutive integers in `step`.

    Each key must have at most one row per step. When `step` is time, this bounds the rows one task sorts
    by the length of the period, regardless of traffic volume.
    """
    return df.withColumn("run", step - rank_within(keys, [step])).groupBy(*keys, "run")
