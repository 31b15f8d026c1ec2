"""Tests for the model jobs, using one end-to-end run from the sample feed to scored requests.

The run uses small ensembles, which must already reach the accuracy expected of the full ones.
"""

import math
import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from roadflow.functions.levels import PROBABILITY_COLUMNS
from roadflow.models.classifiers import standard_classifiers
from roadflow.operators.features import aligned_features
from roadflow.plans import training
from roadflow.queries.features_sql import BUILD_FEATURE_MATRIX
from roadflow.queries.preparation_sql import CLEANING_AUDIT
from roadflow.sources.tables import load
from tests.builders import at, write_table


def small_classifiers(train_rows):
    classifiers = standard_classifiers(train_rows)
    classifiers["random_forest"].setNumTrees(10)
    for name in ("boosted_trees", "subsampled_boosting"):
        classifiers[name].inner.booster.setMaxIter(15)
    return classifiers


def assert_most_probable_class(row, class_index, tolerance):
    probabilities = [row[name] for name in PROBABILITY_COLUMNS]
    assert sum(probabilities) == pytest.approx(1, abs=tolerance)
    assert 0 <= min(probabilities) and probabilities[class_index] == max(probabilities)


def test_standard_classifiers_use_production_hyperparameters(spark):
    classifiers = standard_classifiers(1_000)
    forest = classifiers["random_forest"]
    regression = classifiers["logistic"].getStages()[-1].inner
    assert (regression.getMaxIter(), regression.getRegParam()) == (500, 0.001)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        12,
        42,
    )
    assert forest.getMinWeightFractionPerNode() == 0
    param_names = (
        "maxIter maxDepth stepSize subsamplingRate featureSubsetStrategy seed".split()
    )
    assert [
        tuple(map(classifiers[name].inner.booster.getOrDefault, param_names))
        for name in ("boosted_trees", "subsampled_boosting")
    ] == [(200, 5, 0.05, 1, "all", 42), (300, 6, 0.05, 0.8, "0.8", 42)]


def test_refitting_one_model_preserves_test_split_of_another(spark, tmp_path):
    csv_path = tmp_path / "features.csv"
    rng = random.Random(0)
    lines = ["noise,congestion_level", *[f"{rng.random()},{n % 3}" for n in range(300)]]
    csv_path.write_text("\n".join(lines))
    paths = (str(csv_path), str(tmp_path / "models"))
    reports = []
    evaluate = partial(
        training.evaluate_models, spark, *paths, str(tmp_path / "report")
    )
    for name, test_fraction in {"random_forest": 0.2, "logistic": 0.5}.items():
        training.train_models(
            spark, *paths, [name], test_fraction, make_classifiers=small_classifiers
        )
        reports.append(
            {row.model: row for row in evaluate().read("comparison").collect()}
        )
    assert reports[1]["random_forest"] == reports[0]["random_forest"]
    assert [reports[1][name].test_rows for name in ("random_forest", "logistic")] == [
        60,
        150,
    ]
    csv_path.write_text("\n".join(lines[:200]))
    with pytest.raises(ValueError, match="now test rows"):
        evaluate()
