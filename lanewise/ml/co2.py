"""Estimate CO2 from vehicle motion to impute missing values in the emission log."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import second_index
from lanewise.functions.nulls import or_zero
from lanewise.ml.features import fit_trees
from lanewise.ml.splits import SEED, TRAIN, vehicle_split
from lanewise.plans.seconds import vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize

GRAVITY = 9.81
MISSING = "missing"

MOTION_FEATURES = ("vehicle_speed", "vehicle_acceleration")
CATEGORICAL_FEATURES = ("vehicle_type", "vehicle_eclass")


def estimate_co2(observations: DataFrame) -> DataFrame:
    """Return `predicted_co2` for every vehicle-second, using a random forest trained on 70% of the vehicles.

    `split` is `train`, `test`, or `missing` where no CO2 was logged. Fuel use depends on engine power, which
    trees would need many splits to approximate, so power per kilogram is added as a derived feature.
    """
    slope = or_zero("vehicle_slope")
    power = F.col("vehicle_speed") * (
        F.col("vehicle_acceleration") + GRAVITY * F.sin(F.radians(slope))
    )
    split = F.when(F.isnull("vehicle_co2"), MISSING).otherwise(vehicle_split())
    seconds_df = vehicle_seconds(
        observations,
        *MOTION_FEATURES,
        *CATEGORICAL_FEATURES,
        "vehicle_slope",
        "vehicle_co2",
        filled=MOTION_FEATURES
    )
    seconds_df = materialize(seconds_df).withColumns(
        {"vehicle_slope": slope, "power": power, "split": split}
    )

    forest = RandomForestRegressor(
        numTrees=6, maxDepth=9, featureSubsetStrategy="all", seed=SEED
    )
    train_df = seconds_df.filter(F.col("split") == TRAIN)
    model = fit_trees(
        train_df,
        forest,
        F.col("vehicle_co2"),
        [*MOTION_FEATURES, "vehicle_slope", "power"],
        CATEGORICAL_FEATURES,
    )
    return model.transform(seconds_df).select(
        "vehicle_id",
        second_index().alias("timestep_time"),
        "vehicle_co2",
        "split",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_co2"),
    )


def predict_co2_from_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged and estimated CO2 for every vehicle-second."""
    return estimate_co2(load(spark, data_dir, "observations"))
