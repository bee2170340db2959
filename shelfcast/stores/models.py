"""Storage for tree models and the ordered feature names, feature settings and label encodings used to train them."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.dictionary import Dictionary
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.models import ModelSet
from shelfcast.settings import FeatureSettings
from shelfcast.sources.tables import Table

# A run of trees can be megabytes and readers load whole row groups, so keep groups small and check size on every row.
_RUN_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ModelStore:
    """Versioned releases of a model set under ``<folder>/models``, with trees packed into runs.

    Reads default to the latest release.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._dictionary = Table(spark, f"{folder}/models/dictionary")
        self._runs = Table(
            spark, f"{folder}/models/tree_runs", options=_RUN_WRITE_OPTIONS
        )
        self._models = Table(spark, f"{folder}/models/saved_models")

    def release(self) -> int:
        """Return the latest release number, or 0 if there is none."""
        return self._models.version()

    def fingerprint(self) -> list[str]:
        """Return an identifier for the latest release that is unique across stores."""
        return self._models.folders()

    def holds(self, **properties: Any) -> bool:
        """Return whether the latest release was saved with the given properties."""
        return self._models.has(**properties)

    def save(
        self, models: ModelSet, features: FeatureSet, **properties: Any
    ) -> "ModelStore":
        """Save ``models`` and the metadata of ``features`` as a new release, visible only once fully written."""
        runs_version, dict_version = run_concurrently(
            self._models.spark,
            lambda: self._runs.replace(models.runs).version(),
            lambda: self._dictionary.replace(features.dictionary.table).version(),
        )
        settings = asdict(features.settings)
        self._models.replace(
            models.models,
            runs=runs_version,
            dictionary=dict_version,
            features=settings,
            **properties,
        )
        return self

    def load(self, release: int | None = None, need_global: bool = True) -> ModelSet:
        """Load a release. Raises if none exists, or if ``need_global`` is set and the global model is missing."""
        runs_df = self._runs.read(version=self.properties(release)["runs"])
        model_set = ModelSet(self._models.read(version=release), runs_df)
        return model_set.loaded() if need_global else model_set

    def dictionary(self, release: int | None = None) -> Dictionary:
        """Return the label encodings and group means of a release."""
        return Dictionary(
            self._dictionary.read(version=self.properties(release)["dictionary"])
        )

    def feature_settings(self, release: int | None = None) -> FeatureSettings:
        """Return the feature settings that a release was trained with."""
        return FeatureSettings.from_json(self.properties(release)["features"])

    def properties(self, release: int | None = None) -> dict[str, Any]:
        """Return the properties saved with a release. Raises if no release exists."""
        if not self.release():
            raise FileNotFoundError(
                f"no global model or other models are saved at {self._models.path}; train first"
            )
        return self._models.properties(release)
