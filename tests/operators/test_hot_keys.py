"""Tests for joins and duplicate handling on skewed data, where one key holds most rows."""

import pytest
from pyspark.sql import functions as F

from lanewise.operators import hot_keys
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_join_summary_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SMALL_SUMMARY_BYTES", 0)
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).when(F.col("id") < 2990, F.col("id") % 50)
    )
    summary_df = skewed_df.groupBy("key").count().filter("key != 7")
    joined_df = hot_keys.join_summary(
        skewed_df, summary_df, "key", "count", ["id"], "left"
    )
    assert_same_rows(joined_df, skewed_df.join(summary_df, "key", "left"))
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
    )
    assert partition_ids_df.count() > 2
