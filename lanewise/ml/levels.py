"""Multiclass classifier for the three pollution levels. Uses a random forest because MLlib's GBTs are binary-only."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.pollution import HIGH
from lanewise.ml.classifier import is_usable, replace_model
from lanewise.ml.features import fit_trees
from lanewise.ml.splits import SEED, TRAIN, vehicle_split
from lanewise.ml.store import ModelStore
from lanewise.schemas import READING_KEY, READING_NUMBERS
from lanewise.sources.tables import load
from lanewise.workspace import materialize, new_folder_path


def fit_level_classifier(usable: DataFrame) -> PipelineModel:
    """Fit a random forest that predicts `pollution_index` directly."""
    forest = RandomForestClassifier(
        numTrees=15, maxDepth=6, featureSubsetStrategy="0.7", maxBins=64, seed=SEED
    )
    # Declaring the class count saves MLlib a pass over the data and stays correct if a class is absent.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": HIGH + 1}}
    label = (
        F.col("pollution_index").cast("double").alias("label", metadata=label_metadata)
    )
    return fit_trees(usable, forest, label, READING_NUMBERS, ["location_id"])


def predict_levels(labelled_df: DataFrame, model_path: str) -> DataFrame:
    """Train on 70% of the vehicles, save the model, and predict the level of every usable vehicle-second."""
    usable_df = materialize(
        labelled_df.filter(is_usable()).distinct().withColumn("split", vehicle_split())
    )
    store = ModelStore(labelled_df.sparkSession, model_path)
    model = replace_model(
        store, usable_df.filter(F.col("split") == TRAIN), fit_level_classifier
    )
    return model.transform(usable_df).select(
        *READING_KEY, "pollution_index", "split", F.col("prediction").cast("int")
    )


def classify_three_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pollution level of each labelled reading, including those from held-out vehicles."""
    return predict_levels(
        load(spark, data_dir, "labelled_readings"),
        new_folder_path(spark, "level-classifier"),
    )
