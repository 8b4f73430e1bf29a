"""Top-N selection. Spark applies the limit in each task before the shuffle, which reduces skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def rank_within(keys: Sequence[str], order_by: Order) -> Column:
    """Return the 1-based row number within each group. For groups of unknown size, use `top_per_key`."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in `rank_col`."""
    return df.withColumn(rank_col, rank_within(keys, order_by)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def top_overall(
    df: DataFrame, order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of the whole DataFrame, with their rank in `rank_col`."""
    return (
        df.orderBy(*order_by).limit(n).withColumn(rank_col, rank_within([], order_by))
    )
