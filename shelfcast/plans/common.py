"""Shared helpers for loading the series, features and models used by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.dictionary import Dictionary
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.layout import repartition_by_keys
from shelfcast.operators.models import GLOBAL_MEMBER, ModelIndex, ModelSet
from shelfcast.operators.series import filter_prices_by_weeks, pack_sales, with_prices
from shelfcast.operators.tree_runs import pack_runs
from shelfcast.settings import FeatureSettings, Settings
from shelfcast.sources.inputs import RAW_TABLES, Inputs
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.stores.features import FeatureStore
from shelfcast.stores.models import ModelStore

# Spark's default file split size.
_SPLIT_BYTES = 128 << 20


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Where a job writes: ``out_dir``, or else a new folder under ``spark.checkpoint.dir``."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark)


def load_series(
    inputs: Inputs, first_day: int = 1, last_day: int | None = None
) -> DataFrame:
    """Load the packed sales series, repartitioning only if the export has fewer file splits than there are cores."""
    series = pack_sales(inputs.sales_wide, first_day, last_day)
    num_splits = inputs.size("sales_wide") // _SPLIT_BYTES
    return (
        series
        if num_splits >= inputs.spark.sparkContext.defaultParallelism
        else repartition_by_keys(series, "id")
    )


def load_priced_series(
    inputs: Inputs, first_day: int = 1, last_day: int | None = None
) -> DataFrame:
    """Load the packed sales series with their weekly prices.

    Prices are read only for the weeks from ``first_day`` to ``last_day``; all other weeks are null.
    """
    timeline, prices = run_concurrently(
        inputs.spark, lambda: inputs.timeline, lambda: inputs.read("sell_prices")
    )
    filtered_prices = filter_prices_by_weeks(
        prices, timeline.week_keys[max(first_day - 1, 0) : last_day]
    )
    return with_prices(pack_sales(inputs.sales_wide), filtered_prices, timeline)


def load_features(
    inputs: Inputs, settings: FeatureSettings, dictionary: Dictionary | None = None
) -> FeatureSet:
    """Build features from the raw tables, taking label codes and group means from ``dictionary`` or fitting them."""
    return FeatureSet.fit(
        load_priced_series(inputs),
        inputs.calendar,
        inputs.timeline,
        settings,
        dictionary,
    )


def get_or_build_feature_store(
    inputs: Inputs,
    store_dir: str,
    settings: FeatureSettings,
    rebuild: bool = False,
    trained: ModelStore | None = None,
    indexed: bool = False,
) -> FeatureStore:
    """Return the feature store in ``store_dir``, building it unless it already matches the inputs and settings.

    Args:
        trained: Model store whose label codes and group means the features should use.
        indexed: Whether a build also writes the selection index used to validate requests.
    """
    store = FeatureStore(inputs.spark, store_dir)
    fingerprint = [
        *inputs.fingerprint(*RAW_TABLES),
        *(trained.fingerprint() if trained else ()),
    ]
    if rebuild or not store.holds(fingerprint, settings):
        store.save(
            load_features(inputs, settings, trained and trained.dictionary()),
            fingerprint,
            indexed,
        )
    return store


def load_models(inputs: Inputs, settings: Settings) -> ModelSet:
    """Load the latest trained models from ``settings.model_dir`` if set, otherwise the models in the input tables."""
    return _load_released_models(inputs, settings).loaded()


def load_model_index(inputs: Inputs, settings: Settings) -> ModelIndex:
    """Load model metadata from the same source as ``load_models``, for jobs that do not need the trees."""
    if settings.model_dir:
        return ModelStore(inputs.spark, settings.model_dir).load(need_global=False)
    return ModelIndex(inputs.read("saved_models"))


def load_serving_features(inputs: Inputs, settings: Settings) -> FeatureSet:
    """Build features from the raw tables with the feature settings and encoding that the serving models expect."""
    if not settings.model_dir:
        return load_features(inputs, settings.features)
    model_store = ModelStore(inputs.spark, settings.model_dir)
    return load_features(
        inputs, model_store.feature_settings(), model_store.dictionary()
    )


def get_or_build_serving_store(
    inputs: Inputs, store_dir: str, settings: Settings, indexed: bool = False
) -> FeatureStore:
    """Return a feature store in ``store_dir`` with the features of ``load_serving_features``, building it if needed."""
    if not settings.model_dir:
        return get_or_build_feature_store(
            inputs, store_dir, settings.features, indexed=indexed
        )
    model_store = ModelStore(inputs.spark, settings.model_dir)
    return get_or_build_feature_store(
        inputs,
        store_dir,
        model_store.feature_settings(),
        trained=model_store,
        indexed=indexed,
    )


def load_models_and_features(
    inputs: Inputs, settings: Settings
) -> tuple[ModelSet, FeatureSet]:
    """Run ``load_models`` and ``load_serving_features`` concurrently."""
    return run_concurrently(
        inputs.spark,
        lambda: load_models(inputs, settings),
        lambda: load_serving_features(inputs, settings),
    )


def load_global_model_and_features(
    inputs: Inputs, settings: Settings
) -> tuple[ModelSet, FeatureSet]:
    """Load the global model and the serving features concurrently, skipping the segment models' trees."""
    return run_concurrently(
        inputs.spark,
        lambda: _load_released_models(inputs, settings).only(GLOBAL_MEMBER).loaded(),
        lambda: load_serving_features(inputs, settings),
    )


def load_models_and_store(
    inputs: Inputs, store_dir: str, settings: Settings
) -> tuple[ModelSet, FeatureStore]:
    """Run ``load_models`` and ``get_or_build_serving_store`` concurrently, with indexing enabled for requests."""
    return run_concurrently(
        inputs.spark,
        lambda: load_models(inputs, settings),
        lambda: get_or_build_serving_store(inputs, store_dir, settings, indexed=True),
    )


def _load_released_models(inputs: Inputs, settings: Settings) -> ModelSet:
    if settings.model_dir:
        return ModelStore(inputs.spark, settings.model_dir).load(need_global=False)
    models, nodes = run_concurrently(
        inputs.spark,
        lambda: inputs.read("saved_models"),
        lambda: inputs.read("model_nodes"),
    )
    return ModelSet(models, pack_runs(nodes))
