"""Tests for the physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql import functions as F

from lanewise.functions.clock import Period
from lanewise.functions.geo import CITY_CENTRE
from lanewise.ml.data_checks import pairwise_correlations
from lanewise.plans import areas, congestion, lanes, quality, roads, trips
from lanewise.plans.readings import decode_messages, pair_logs
from lanewise.plans.seconds import MAX_TRACK_ROWS, vehicle_seconds, vehicle_tracks
from lanewise.sources.tables import load
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def observations(spark, sample_dir):
    return load(spark, sample_dir, "observations")


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_area_report_pushes_down_filters_and_prunes_columns(observations):
    plan = get_physical_plan(
        areas.motion_statistics(
            areas.select_area(observations, CITY_CENTRE, Period(300, 54))
        )
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    for column in ("vehicle_x", "vehicle_y", "timestep_time"):
        assert (
            f"GreaterThan({column}" in pushed_filters
            and f"LessThan({column}" in pushed_filters
        )
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 6
    assert (
        count_plan_nodes(plan, "Scan parquet")
        == count_plan_nodes(plan, "Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "analysis, shuffles",
    [
        (lanes.lane_statistics, 1),
        (congestion.congestion_findings, 3),
        (quality.profile_columns, 2),
        (trips.summarise_trips, 1),
        (trips.find_stops, 1),
        (trips.trips_between_cells, 2),
        (roads.top_corridors, 2),
    ],
)
def test_plan_has_single_scan_and_no_redundant_shuffles(
    observations, analysis, shuffles
):
    plan = get_physical_plan(analysis(observations))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir):
    decoded_df = decode_messages(
        load(spark, sample_dir, "messages"), filled=["location_id", "vehicle_speed"]
    )
    assert (
        get_physical_plan(decoded_df.filter("readable and vehicle_x > 0")).count(
            "from_json"
        )
        == 1
    )


def test_skewed_input_is_deduplicated_before_shuffle_by_vehicle(observations):
    single_row_df = (
        observations.filter("vehicle_id is not null")
        .orderBy("vehicle_id", "timestep_time")
        .limit(1)
    )
    duplicates_df = single_row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(MAX_TRACK_ROWS)))
    ).drop("copy")
    baseline_df, skewed_df = (
        vehicle_tracks(df, "vehicle_speed")
        for df in (observations, observations.union(duplicates_df))
    )
    assert (
        count_plan_nodes(get_physical_plan(baseline_df), "HashAggregate"),
        count_plan_nodes(get_physical_plan(skewed_df), "HashAggregate"),
    ) == (0, 2)
    assert_same_rows(skewed_df, vehicle_seconds(observations, "vehicle_speed"))


def test_pair_logs_shuffles_each_log_once(spark, sample_dir):
    logs = (
        load(spark, sample_dir, name) for name in ("motion_export", "emission_export")
    )
    assert count_plan_nodes(get_physical_plan(pair_logs(*logs)), "Exchange") == 2


def test_correlations_aggregate_before_exploding_pairs(observations):
    plan = get_physical_plan(
        pairwise_correlations(observations, ["vehicle_x", "vehicle_y", "vehicle_speed"])
    )
    nodes_after_scan = re.findall(
        r"^\(\d+\) (\w+)", plan.partition(") Scan parquet")[2], re.MULTILINE
    )
    assert nodes_after_scan.index("HashAggregate") < nodes_after_scan.index("Generate")
