"""Tests that the linear model fitted on packed series matches MLlib fitted on one vector per series and day."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression

from shelfcast.kernels.linear import log_transform
from shelfcast.operators.linear import fit_linear
from shelfcast.plans.common import load_features
from shelfcast.settings import DEFAULTS
from shelfcast.sources.inputs import Inputs
from tests import shop


@pytest.fixture(scope="module")
def features(spark, shop_dir):
    return load_features(Inputs(spark, shop_dir), DEFAULTS.training_features)


@pytest.mark.parametrize("every", [1, 2])
def test_fit_matches_mllib_without_caching_daily_rows(
    spark, features, monkeypatch, every
):
    dates = features.timeline.dates_of(range(1, shop.NUM_DAYS + 1, every))
    with monkeypatch.context() as patch:
        patch.setattr(type(features.series), "persist", None)
        model = fit_linear(features, dates, power=1.1)

    (series,) = features.for_models(dates).toArrow().combine_chunks().to_batches()
    _, labels, feature_columns = features.vectorizer().labelled(series)
    design_matrix = log_transform(feature_columns.T, model.logarithmic)
    np.testing.assert_allclose(
        [model.lowest, model.highest],
        [design_matrix.min(axis=0), design_matrix.max(axis=0)],
        rtol=1e-14,
    )
    non_constant_features = design_matrix[:, np.ptp(design_matrix, axis=0) > 0]
    train_df = spark.createDataFrame(
        zip(labels.tolist(), map(Vectors.dense, non_constant_features)),
        ["label", "features"],
    )
    estimator = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.1, linkPower=0.0, regParam=0.01
    )
    mllib_model = estimator.fit(train_df.repartition(1).localCheckpoint())
    expected = np.exp(
        non_constant_features @ mllib_model.coefficients.toArray()
        + mllib_model.intercept
    )
    np.testing.assert_allclose(model.predict(feature_columns.T), expected, rtol=1e-5)
