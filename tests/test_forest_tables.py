"""Tests that a forest is fitted, saved, loaded and scored as tables that MLlib can also read."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from roadflow.functions.levels import PROBABILITY_COLUMNS
from roadflow.models import classifiers, registry
from roadflow.models.forest import CompactForest
from roadflow.sources.store import Store
from tests.fitting import predict_probabilities, make_keyed_examples


@pytest.mark.parametrize("learner", [CompactForest, RandomForestClassifier])
def test_forest_saves_and_predicts_without_loading_mllib_model(
    spark, tmp_path, learner
):
    rng = np.random.default_rng(0)
    store = Store(spark, str(tmp_path))
    values = rng.integers(0, 10, (500, 2)).astype(float)
    labels = rng.integers(0, 3, 500)
    examples = make_keyed_examples(spark, values, labels)
    features_df = examples.selectExpr("id", "values[0] first", "values[1] second")
    with patch.object(
        RandomForestClassificationModel, "read", side_effect=AssertionError("read")
    ):
        fitted_models = classifiers.fit_classifiers(
            examples, {"one": learner(numTrees=3, maxDepth=3)}
        )
        registry.save_models(
            store, fitted_models, ["first", "second"], spark.range(1), len(labels)
        )
        loaded_model = registry.load_model(store).detached()
        actual = (
            loaded_model.predict(features_df)
            .orderBy("id")
            .select(*PROBABILITY_COLUMNS)
            .collect()
        )
    assert not isinstance(
        loaded_model.pipeline.stages[0], RandomForestClassificationModel
    )
    mllib_model = PipelineModel.load(f"{loaded_model.folder}/pipeline")
    assert (np.array(actual) == predict_probabilities(mllib_model, examples)).all()
    assert (
        loaded_model.pipeline.stages[0].featureImportances
        == mllib_model.stages[0].featureImportances
    )
