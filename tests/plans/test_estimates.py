"""Tests that sketches stay within their error bounds on inputs too large for exact results."""

import pytest
from pyspark.sql import functions as F

from lanewise.jobs.vehicle_counts import (
    estimate_distinct_vehicles,
    store_vehicle_sketches,
)
from lanewise.plans.estimates import (
    POLLUTANTS,
    QUANTILES,
    emission_quantiles,
    heavy_hitter_lanes,
)
from lanewise.sources.tables import load
from lanewise.sql_text import sql_text
from tests.compare import assert_same_rows, connect_duckdb


def test_quantile_rank_error_is_within_bounds(spark):
    num_rows = 100_000
    permuted_id = (F.col("id") * 7919 % num_rows).cast("double")
    measures = {f"vehicle_{name}": permuted_id for name in POLLUTANTS} | {
        "vehicle_hc": F.lit(None).cast("double")
    }
    rows = emission_quantiles(
        spark.range(num_rows).withColumns({"vehicle_eclass": F.lit(""), **measures})
    ).collect()
    assert {row.pollutant for row in rows} == set(POLLUTANTS) - {"hc"}
    for row in rows:
        assert row.value_count == num_rows
        assert all(
            abs(row[name] / num_rows - quantile) <= 0.001
            for name, quantile in QUANTILES.items()
        )


def test_finds_heavy_hitters_when_lanes_far_outnumber_counters(spark):
    bucket = F.col("id") % 1000
    lane = (
        F.when(bucket < 333, "hot")
        .when(bucket < 343, "one percent")
        .when(bucket < 350, "too light")
    )
    observations_df = spark.range(200_000).select(
        F.lit(3.0).alias("sim_hour"),
        lane.otherwise(F.col("id").cast("string")).alias("vehicle_lane"),
    )
    heavy_hitters = heavy_hitter_lanes(observations_df).collect()
    assert {row.hour_rows for row in heavy_hitters} == {200_000}
    estimates = {row.vehicle_lane: row.estimated_rows for row in heavy_hitters}
    assert estimates == pytest.approx({"hot": 66_600, "one percent": 2000}, abs=200)


def test_distinct_vehicle_count_is_exact_at_low_cardinality(
    spark, awkward_dir, tmp_path
):
    sketches_df = store_vehicle_sketches(
        load(spark, awkward_dir, "observations"), str(tmp_path)
    )
    exact_counts = connect_duckdb(awkward_dir).sql(
        f"""SELECT location_id, hour_index, count(DISTINCT vehicle_id) FROM ({sql_text("identified_observations")})
        WHERE location_id IS NOT NULL GROUP BY CUBE (location_id, hour_index)"""
    )
    assert_same_rows(
        estimate_distinct_vehicles(sketches_df).drop("grain"), exact_counts.fetchall()
    )


def test_distinct_vehicle_estimate_is_accurate_and_ignores_duplicates(spark, tmp_path):
    fleet_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("vehicle_id"),
        F.explode(F.lit([0.0, 3600.0])).alias("timestep_time"),
        F.lit(21.9).alias("vehicle_x"),
        F.lit(43.3).alias("vehicle_y"),
    )
    estimates_df = estimate_distinct_vehicles(
        store_vehicle_sketches(fleet_df, str(tmp_path / "once"))
    )
    assert [row.vehicles for row in estimates_df.collect()] == pytest.approx(
        [60_000] * 6, rel=0.04
    )
    duplicate_input_sketches_df = store_vehicle_sketches(
        fleet_df.union(fleet_df).repartition(7), str(tmp_path / "twice")
    )
    assert_same_rows(
        estimate_distinct_vehicles(duplicate_input_sketches_df), estimates_df
    )
    assert (
        duplicate_input_sketches_df.agg(F.max(F.octet_length("sketch"))).first()[0]
        <= 64 << 10
    )
