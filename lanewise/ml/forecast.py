"""Forecast each grid cell's mean speed one minute ahead.

The forecast starts from the cell's level, its smoothed mean over all earlier minutes. A ridge regression then
learns how much of a recent deviation from that level persists into the next minute.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.clock import MINUTE, minute_index
from lanewise.functions.geo import CITY_GRID, Grid
from lanewise.functions.nulls import or_zero
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize_with_metrics

CLOSING_SECONDS = 10
RECENT_MINUTES = 15

# Weight of the prior, in minutes of observations. Shrinks means with few samples towards a broader mean.
PRIOR_MINUTES = 3

DEVIATION_FEATURES = ("last_minute", "last_seconds", "recent_minutes")


def minute_speeds(observations: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute the mean speed per grid cell and minute, over the full minute and over its last `CLOSING_SECONDS`."""
    location = grid.location_id().alias("location_id")
    is_closing_second = (
        F.pmod("timestep_time", F.lit(MINUTE)) >= MINUTE - CLOSING_SECONDS
    )
    return (
        vehicle_seconds(
            observations, location, "vehicle_speed", filled=[*POSITION, "vehicle_speed"]
        )
        .groupBy("location_id", minute_index().alias("minute_index"))
        .agg(
            F.avg("vehicle_speed").alias("actual_speed"),
            F.avg(F.when(is_closing_second, F.col("vehicle_speed"))).alias(
                "closing_speed"
            ),
        )
    )


def _smoothed_mean(window: WindowSpec, prior: Column) -> Column:
    total = or_zero(F.sum("actual_speed").over(window)) + PRIOR_MINUTES * prior
    return total / (F.count("actual_speed").over(window) + PRIOR_MINUTES)


def _with_history(speeds: DataFrame, city_speed: Column) -> DataFrame:
    """Add `level` and the `DEVIATION_FEATURES`. All window frames end before the current minute to avoid leakage."""
    cell_window = Window.partitionBy("location_id").orderBy("minute_index")
    level = F.col("level")
    previous_minute = cell_window.rangeBetween(-1, -1)
    with_level = speeds.withColumn(
        "level",
        _smoothed_mean(
            cell_window.rangeBetween(Window.unboundedPreceding, -1), city_speed
        ),
    )
    return with_level.withColumns(
        {
            "last_minute": or_zero(F.max("actual_speed").over(previous_minute) - level),
            "last_seconds": or_zero(
                F.max("closing_speed").over(previous_minute) - level
            ),
            "recent_minutes": _smoothed_mean(
                cell_window.rangeBetween(-RECENT_MINUTES, -1), level
            )
            - level,
        }
    )


def forecast_speeds(
    observations: DataFrame, first_minute: int = 540, grid: Grid = CITY_GRID
) -> DataFrame:
    """Train on the minutes before `first_minute`, then forecast each remaining minute from its history.

    `baseline_speed` is the naive benchmark forecast: the cell's mean over the training period.
    """
    is_train = F.col("minute_index") < first_minute
    train_mean = F.avg(F.when(is_train, F.col("actual_speed")))
    speeds, metrics = materialize_with_metrics(
        minute_speeds(observations, grid), city_speed=train_mean
    )
    city_speed = F.lit(metrics["city_speed"]).cast("double")

    baseline = F.coalesce(
        train_mean.over(Window.partitionBy("location_id")), city_speed
    )
    history = _with_history(speeds, city_speed).withColumn("baseline_speed", baseline)
    if metrics["city_speed"] is None:
        forecasts = history.withColumn("predicted_speed", city_speed)
    else:
        features_df = VectorAssembler(
            inputCols=list(DEVIATION_FEATURES), outputCol="features"
        ).transform(history)
        train_df = features_df.filter(is_train).withColumn(
            "label", F.col("actual_speed") - F.col("level")
        )
        predictions = (
            LinearRegression(regParam=0.1, solver="normal")
            .fit(train_df)
            .transform(features_df)
        )
        forecasts = predictions.withColumn(
            "predicted_speed",
            F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0)),
        )
    columns = (
        "location_id",
        "minute_index",
        "actual_speed",
        "baseline_speed",
        "predicted_speed",
    )
    return forecasts.filter(~is_train).select(*columns)


def forecast_location_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute-ahead speed forecasts per grid cell, starting at the tenth hour of the run."""
    return forecast_speeds(load(spark, data_dir, "observations"))
