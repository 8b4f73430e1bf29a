"""Exact percentiles for groups of any size. Spark's built-in `percentile` holds a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null
from lanewise.operators.ordered import running_sums


def distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's cumulative frequency distribution, with one row per distinct non-null value.

    `occurrences` is the value's frequency, `reached` the number of rows at or below the value, and
    `reached_total` the group total. If `df` is pre-aggregated, `weight` names its count column.
    """
    occurrences = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys, value_col)
        .agg(occurrences.alias("occurrences"))
    )
    return running_sums(counts, keys, [value_col], reached=F.col("occurrences"))


def percentile(value: Column | str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a `distribution`.

    This is the smallest value with at least `percent` percent of the rows at or below it.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.min(
        F.when(F.col("reached") * 100 >= F.col("reached_total") * percent, value)
    )
