"""Scratch space in the cluster's shared folder, for intermediate results that must survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _create_temp_folder() -> str:
    """Create a temporary folder that is deleted when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="lanewise-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for runs without an explicit output path."""
    return f"{shared_folder(spark)}/lanewise/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` with `materialize` and compute aggregate metrics in the same pass.

    Loops use this for their stop condition, which would otherwise cost a second job per iteration.
    """
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with `metrics` attached, and the Observation that holds their values after an action runs."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, as an alternative to `materialize` for large results.

    Parquet is smaller than a checkpoint and supports column pruning, and Spark deletes the upstream shuffle
    files immediately. A job with several large shuffles then needs disk space for only one of them.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` with `store` and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return store(observed_df), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
