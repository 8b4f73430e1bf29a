"""The split by vehicle and the models that build on it, judged on data that they haven't seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from lanewise.ml.anomalies import score_trips
from lanewise.ml.co2 import estimate_co2
from lanewise.ml.forecast import forecast_speeds, minute_speeds
from lanewise.ml.regimes import MEASURES, driving_regimes
from lanewise.plans.seconds import vehicle_seconds
from lanewise.sources.tables import load, read_table
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows


@pytest.fixture
def observations(spark, sample_dir):
    return load(spark, sample_dir, "observations")


def test_co2_is_estimated_everywhere_and_far_better_than_by_the_mean(observations):
    rows = estimate_co2(observations).toPandas()
    assert (rows.predicted_co2 >= 0).all()
    assert ((rows.split == "missing") == rows.vehicle_co2.isna()).all()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert not set(train.vehicle_id) & set(test.vehicle_id)
    guesses = test.predicted_co2, train.vehicle_co2.mean()
    by_model, by_mean = ((test.vehicle_co2 - guess).abs().mean() for guess in guesses)
    assert by_model < 0.4 * by_mean


def test_the_forecast_beats_the_baseline(observations):
    rows = forecast_speeds(observations, first_minute=300).toPandas()
    past = minute_speeds(observations).where("minute_index < 300").toPandas()
    usual = rows.location_id.map(
        past.groupby("location_id").actual_speed.mean()
    ).fillna(past.actual_speed.mean())
    assert np.allclose(rows.baseline_speed, usual)
    assert (rows.actual_speed - rows.predicted_speed).abs().mean() < (
        rows.actual_speed - usual
    ).abs().mean()


def test_a_forecast_does_not_see_its_own_or_a_later_minute(observations):
    def forecasts(rows):
        return forecast_speeds(rows, first_minute=300).drop("actual_speed")

    original = forecasts(observations)
    minute = original.agg(F.percentile_approx("minute_index", 0.5)).first()[0]
    altered = F.when(F.col("timestep_time") >= minute * 60, F.col("vehicle_speed") + 50)
    changed = forecasts(
        observations.withColumn("vehicle_speed", F.coalesce(altered, "vehicle_speed"))
    )
    until_then = F.col("minute_index") <= minute
    assert_same_rows(changed.where(until_then), original.where(until_then))


def test_without_history_there_is_no_forecast(spark):
    rows = forecast_speeds(
        make_dataframe(
            spark, [make_observation("a", 540 * 60, x=21.88, y=43.29, speed=4.0)]
        )
    )
    assert_same_rows(rows, [("0_0", 540, 4.0, None, None)])


def test_regimes_are_a_k_means_solution(observations):
    regimes = driving_regimes(observations).orderBy("regime").toPandas()
    columns = list(MEASURES.values())
    points = (
        vehicle_seconds(observations, *columns, filled=columns)
        .toPandas()[columns]
        .to_numpy()
    )
    scale = points.std(axis=0, ddof=1)
    to_means = (
        ((points[:, None] - regimes[list(MEASURES)].to_numpy()) / scale) ** 2
    ).sum(axis=2)

    assert (
        list(regimes.regime) == [0, 1, 2, 3, 4]
        and regimes.speed.is_monotonic_increasing
    )
    assert set(regimes.total_rows) == {regimes.row_count.sum()} == {len(points)}
    assert 0.995 <= to_means.min(axis=1).sum() / regimes.squared_error.sum() <= 1 + 1e-9
    assert (
        regimes.squared_error.sum()
        < 0.5 * (((points - points.mean(axis=0)) / scale) ** 2).sum()
    )


@pytest.mark.parametrize("different_speeds", [0, 1, 3, 5])
def test_as_many_regimes_as_there_are_different_points(spark, different_speeds):
    speeds = [0.0, 1e-6, 1e-3, 1.0, 1000.0][:different_speeds]
    same = {"acceleration": 0.1, "co2": 0.1, "noise": 0.1}
    rows = [
        make_observation("a", second, speed=speed, **same)
        for second, speed in enumerate(speeds + speeds[:1] * 300)
    ]
    regimes = driving_regimes(make_dataframe(spark, rows)).orderBy("regime").collect()
    assert [regime.speed for regime in regimes] == speeds


def test_a_single_second_is_a_single_regime(spark):
    only = make_dataframe(
        spark,
        [make_observation("a", 0, speed=1.0, acceleration=2.0, co2=3.0, noise=4.0)],
    )
    assert_same_rows(driving_regimes(only), [(0, 1, 1, 1.0, 2.0, 3.0, 4.0, 0.0)])


def test_planted_anomalies_are_flagged_for_the_right_reason(spark):
    draw = random.Random(8)

    def trip(vehicle, eclass, co2, seconds=30, braking=-2.0):
        pace = draw.uniform(9, 11)
        thirst = draw.uniform(0.9, 1.1)
        return [
            make_observation(
                vehicle,
                second,
                eclass=eclass,
                speed=pace,
                co2=co2 * thirst,
                acceleration=braking * thirst,
            )
            for second in range(seconds)
        ]

    rows = [
        row
        for n in range(20)
        for row in trip(f"car{n}", "petrol", 2000) + trip(f"lorry{n}", "diesel", 9000)
    ]
    rows += trip("smoker", "petrol", 9000) + trip(
        "braker", "petrol", 2000, braking=-8.0
    )
    rows += trip("gentle", "petrol", 2000, braking=-0.1) + trip(
        "too short", "petrol", 9000, seconds=3
    )
    scores = score_trips(make_dataframe(spark, rows))
    assert scores.count() == 44
    assert_same_rows(
        scores.where("unusual").select("vehicle_id", "trait", "low_evidence"),
        [
            ("smoker", "co2_rate", False),
            ("braker", "hardest_braking", False),
            ("too short", "co2_rate", True),
        ],
    )


@pytest.mark.parametrize("lorries", [0, 30])
def test_an_electric_car_that_emits_stands_out(spark, lorries):
    fleet = [(f"car{n}", "electric", 0.0) for n in range(30)] + [
        ("smoker", "electric", 9000.0)
    ]
    fleet += [(f"lorry{n}", "diesel", 9000.0 + 20 * n) for n in range(lorries)]
    rows = [
        make_observation(vehicle, second, eclass=eclass, co2=co2)
        for vehicle, eclass, co2 in fleet
        for second in range(20)
    ]
    flagged = score_trips(make_dataframe(spark, rows)).where("unusual")
    assert_same_rows(flagged.select("vehicle_id", "trait"), [("smoker", "co2_rate")])
