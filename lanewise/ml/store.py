"""Versioned storage for fitted models."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lanewise.folders import VersionedOutput, exists, parse_partition_number
from lanewise.ml.features import is_trained


class ModelStore:
    """Stores a versioned model at a path. Saves are atomic, so a running scorer never loads a partial model."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedOutput(spark, path)
        self._loaded: tuple[int, PipelineModel] | None = None

    def save(self, model: PipelineModel) -> None:
        """Save `model`, including its location index, as the new current version."""
        if not is_trained(model):
            raise ValueError(
                "there are no usable labelled readings; the store stays as it is"
            )
        with self.versions.new() as version_dir:
            model.save(version_dir)

    def folder(self) -> str:
        """Return the current model's directory, for use with `PipelineModel.load`."""
        return self.versions.latest() or self.versions.root

    def version(self) -> int | None:
        """Return the current version: 0 for a pipeline saved directly to the root path, None if there is no model."""
        latest_dir = self.versions.latest()
        if latest_dir:
            return parse_partition_number(latest_dir, "version")
        return (
            0 if exists(self.versions.spark, f"{self.versions.root}/metadata") else None
        )

    def load_numbered(self) -> tuple[int, PipelineModel]:
        """Return the current `(version, model)`. The model is cached until the version changes."""
        version, root = self.version(), self.versions.root
        if version is None:
            raise FileNotFoundError(f"no model is stored at {root}")
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, PipelineModel.load(
                f"{root}/version={version}" if version else root
            )
        return self._loaded

    def load(self) -> PipelineModel:
        """Return the current model."""
        return self.load_numbered()[1]
