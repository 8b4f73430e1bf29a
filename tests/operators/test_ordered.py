"""Tests that the ordered operators match plain window functions, even when a hot key spans many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanewise.operators.hot_keys import find_hot_keys
from lanewise.operators.lookups import broadcast_if_small
from lanewise.operators.ordered import (
    rank_overall,
    running_max,
    running_sums,
    with_next,
)
from lanewise.operators.percentiles import distribution, percentile
from tests.compare import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    values = [
        (rng.choice(["hot"] * 12 + ["", "a", "z"]), position, rng.randint(-9, 99))
        for position in range(800)
    ]
    return spark.createDataFrame(
        [*values, ("single", 800, 5)], "key string, place int, value int"
    )


def ordered_group_window():
    return Window.partitionBy("key").orderBy("place")


def test_running_sums(rows):
    expected_df = rows.select(
        "*",
        F.sum("value").over(ordered_group_window()),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert_same_rows(
        running_sums(rows, ["key"], ["place"], so_far=F.col("value")), expected_df
    )


def test_running_sums_spreads_hot_key_across_partitions(rows):
    sums_df = running_sums(rows, ["key"], ["place"], so_far=F.col("value")).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in sums_df.collect() if row.key == "hot"}) > 1


def test_running_max(rows):
    expected_df = rows.select("*", F.max("value").over(ordered_group_window()))
    assert_same_rows(
        running_max(rows, ["key"], ["place"], F.col("value"), "peak"), expected_df
    )


def test_rank_overall(rows):
    sorted_rows = sorted(rows.collect(), key=lambda row: (-row.value, row.place))
    expected = [
        (*row, rank, len(sorted_rows)) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(rank_overall(rows, [F.desc("value"), "place"]), expected)


@pytest.mark.parametrize("max_rows, crowded", [(100, ["hot"]), (1000, None)])
def test_with_next(rows, max_rows, crowded):
    hot_keys_df = find_hot_keys(rows, ["key"], max_rows)
    assert (
        None if hot_keys_df is None else [row.key for row in hot_keys_df.collect()]
    ) == crowded
    rows = rows.withColumn("value", F.when(F.col("value") > 40, F.col("value")))
    expected_df = rows.select(
        "*", F.lead(F.struct("place", "value")).over(ordered_group_window())
    )
    assert_same_rows(
        with_next(rows.union(rows.filter("place < 300")), ["key"], ["place"], max_rows),
        expected_df,
    )


def test_percentiles_use_nearest_rank(rows):
    percents, expected = (1, 15, 50, 85, 100), []
    for key, values in (
        rows.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    ):
        expected.append(
            (
                key,
                *(
                    values[(percent * len(values) + 99) // 100 - 1]
                    for percent in percents
                ),
            )
        )
    groups = distribution(rows, ["key"], "value").groupBy("key")
    assert_same_rows(
        groups.agg(*(percentile("value", percent) for percent in percents)), expected
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(rows, max_bytes, join):
    joined_df = rows.join(
        broadcast_if_small(rows.groupBy("key").count(), max_bytes), "key"
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == rows.count()
