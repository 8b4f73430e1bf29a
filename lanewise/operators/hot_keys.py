"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.lookups import broadcast_if_small, total_bytes
from lanewise.workspace import materialize_with_metrics, store_with_metrics

SMALL_SUMMARY_BYTES = 8 << 20
SALTS_PER_PARTITION = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows, or None if there are none."""
    oversized = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    hot_keys, metrics = materialize_with_metrics(oversized, found=F.count("*"))
    return broadcast_if_small(hot_keys) if metrics["found"] else None


def split_by_hot_keys(df: DataFrame, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular rows and hot-key rows. `crowded` is the result of `find_hot_keys`."""
    regular_df, hot_df = (
        df.join(crowded, crowded.columns, how).select(*df.columns)
        for how in ("anti", "semi")
    )
    return regular_df, hot_df


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    count: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to its per-key `summary` without sending all rows of a hot key to one task.

    The summary has at most one row per `key`, with the group size in the column named by `count`. It is
    broadcast if its size is at most `SMALL_SUMMARY_BYTES`. Otherwise each key gets salt buckets in proportion
    to its count, and its rows are assigned to them by hashing `salt_cols`. `how` is "inner" or "left".
    """
    summary, metrics = store_with_metrics(
        summary, size=total_bytes(summary), total=F.sum(count)
    )
    if (metrics["size"] or 0) <= SMALL_SUMMARY_BYTES:
        return df.join(F.broadcast(summary), key, how)

    target_buckets = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.ceil(F.col(count) / metrics["total"] * target_buckets)
    # Fewer than `target_buckets` keys can need more than one salt, which bounds the size of this broadcast.
    hot_keys = F.broadcast(
        summary.select(key, num_salts.alias("_salts")).filter("_salts > 1")
    )
    salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce("_salts", F.lit(1)))
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated_summary = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_summary, [key, "_salt"], how).drop("_salt", "_salts")
