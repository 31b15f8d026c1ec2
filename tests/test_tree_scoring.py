"""Tests that tree-by-tree ensemble scoring matches MLlib's predicted probabilities."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit

from roadflow.functions.levels import PROBABILITY_COLUMNS
from roadflow.models import classifiers, registry
from roadflow.models.boosting import OrdinalBoosting
from roadflow.models.forest import CompactForest
from roadflow.models.tree_scoring import flat_trees, forest_chances
from roadflow.sources.store import Store
from tests.fitting import predict_probabilities, make_keyed_examples

FEATURE_NAMES = ["first", "second", "third"]


def assert_scored_like_mllib(spark, store_dir, estimator, tolerance):
    """Assert that probabilities match MLlib, including at split thresholds and for NaN/inf."""
    rng = np.random.default_rng(0)
    store = Store(spark, str(store_dir))
    values = rng.integers(0, 10, (1_000, 3)).astype(float)
    labels = np.digitize(values.sum(axis=1) + rng.normal(0, 2, 1_000), [11, 16])
    models = classifiers.fit_classifiers(
        make_keyed_examples(spark, values, labels), {"one": estimator}
    )
    registry.save_models(store, models, FEATURE_NAMES, spark.range(1), len(labels))
    loaded_model = registry.load_model(store).detached()
    test_values = rng.choice(
        [*np.arange(-1, 11, 0.5), np.nan, np.inf, -np.inf], (3_000, 3)
    )
    vectors_df = make_keyed_examples(
        spark, test_values, np.zeros(len(test_values))
    ).coalesce(1)
    features_df = vectors_df.select(
        "id", *[col("values")[i].alias(name) for i, name in enumerate(FEATURE_NAMES)]
    )
    expected = predict_probabilities(loaded_model.pipeline, vectors_df)
    with patch.object(
        PipelineModel, "transform", side_effect=AssertionError("scored row by row")
    ):
        scored_dfs = classifiers.with_predictions(
            features_df, models["one"], FEATURE_NAMES
        ), loaded_model.predict(features_df)
    for scored_df in scored_dfs:
        actual = scored_df.orderBy("id").select(*PROBABILITY_COLUMNS).collect()
        np.testing.assert_allclose(actual, expected, rtol=0, atol=tolerance)
    with pytest.raises(PythonException, match="must not be null"):
        loaded_model.predict(features_df.withColumn("first", lit(None))).collect()


def test_forest_probabilities_match_mllib_exactly(spark, tmp_path):
    assert_scored_like_mllib(
        spark, tmp_path, CompactForest(numTrees=9, maxDepth=5, seed=1), 0
    )


def test_boosted_tree_probabilities_match_mllib(spark, tmp_path):
    booster = GBTClassifier(maxIter=4, maxDepth=3, seed=1)
    assert_scored_like_mllib(spark, tmp_path, OrdinalBoosting(booster), 1e-12)


def test_deep_trees_deduplicate_splits_and_match_mllib_probabilities(spark):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 10, (2_000, 3)).astype(float)
    labels = rng.integers(0, 3, 2_000)
    train_df = make_keyed_examples(spark, values, labels)
    model = CompactForest(numTrees=4, maxDepth=10, seed=1).fit(train_df)
    trees = flat_trees(model)
    assert max(tree.depth for tree in trees) == 10
    assert sum(map(len, trees[0].splits.values())) <= 3 * 10
    test_values = rng.choice(
        [*np.arange(-1, 11, 0.5), np.nan, np.inf, -np.inf], (10_001, 3)
    )
    expected = predict_probabilities(
        model, make_keyed_examples(spark, test_values, np.zeros(len(test_values)))
    )
    assert (forest_chances(trees, test_values) == expected).all()
