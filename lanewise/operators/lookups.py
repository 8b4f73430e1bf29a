"""Size-based join hints for lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.workspace import materialize_with_metrics

BROADCAST_BYTES = 64 << 20


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the size of `df` in bytes as JSON, which is null if `df` is empty."""
    return F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size as JSON is at most `max_bytes`.

    Spark can't tell at planning time that an aggregate of a large table is small, and would shuffle the
    other side of the join before finding out. A table over the limit uses a sort-merge join, where
    adaptive query execution splits skewed partitions.
    """
    materialized, metrics = materialize_with_metrics(df, size=total_bytes(df))
    return materialized.hint(
        "broadcast" if (metrics["size"] or 0) <= max_bytes else "merge"
    )
