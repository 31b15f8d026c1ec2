"""Tests for gradient boosting: parity with MLlib, data passes, and row and feature subsampling."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from roadflow.models import boosted_trees, boosting
from roadflow.models.blocks import ArrayBlocks
from roadflow.models.boosting import OrdinalBoosting, get_boosters
from tests.fitting import predict_probabilities, spy_on_data_passes, make_keyed_examples


@pytest.fixture(scope="module")
def problem(spark):
    """Build a dataset with noisy ordinal labels and low-cardinality features that bin losslessly."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, [8, 8, 8, 2, 3, 1, 40], (3_000, 7)).astype(float)
    signal = features[:, 0] + features[:, 1] * features[:, 2] / 7 + features[:, 3]
    labels = np.digitize(signal + rng.normal(0, 2, 3_000), [4, 7])
    return features, make_keyed_examples(spark, features, labels)


def test_both_boosters_match_mllib_with_one_pass_per_tree_level(problem, monkeypatch):
    monkeypatch.setattr(boosted_trees, "_LINEAGE_ROUNDS", 3)
    features, df = problem
    booster = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.05, minInstancesPerNode=5)
    with spy_on_data_passes() as passes:
        model = OrdinalBoosting(booster).fit(df)
    assert passes.call_count == 5 * 3
    for level, actual in enumerate(get_boosters(model)):
        expected = booster.fit(
            df.withColumn("label", (col("label") > level).cast("double"))
        )
        np.testing.assert_allclose(
            actual.featureImportances, expected.featureImportances, atol=1e-5
        )
        for row in map(Vectors.dense, features[:40]):
            np.testing.assert_allclose(
                actual.predictRaw(row), expected.predictRaw(row), atol=1e-5
            )


def test_rejects_unsupported_param(problem):
    with pytest.raises(ValueError, match="minInfoGain"):
        OrdinalBoosting(GBTClassifier(minInfoGain=0.1)).fit(problem[1])


def test_row_subsampling_varies_by_round_and_is_independent_of_partitioning(problem):
    def boost_spy(*args):
        fits.append(boosted_trees.boost(*args))
        return fits[-1]

    params = {"subsamplingRate": 0.8, "featureSubsetStrategy": "0.8", "seed": 42}
    estimator = OrdinalBoosting(GBTClassifier(maxIter=4, maxDepth=2, **params))
    fits = []
    df = problem[1]
    with patch.object(boosting, "boost", boost_spy):
        baseline = estimator.fit(df.coalesce(1))
    with patch.object(boosting, "task_count", return_value=3):
        repartitioned = estimator.fit(df.repartition(4))
    assert (
        predict_probabilities(baseline, df) == predict_probabilities(repartitioned, df)
    ).all()
    sample_sizes = [trees[0]["rows"][0] for _, trees in fits[0]]
    assert (
        sample_sizes == pytest.approx([2_400] * 4, abs=90)
        and len(set(sample_sizes)) > 1
    )


def test_each_round_is_added_to_margins_at_most_twice(problem, monkeypatch):
    monkeypatch.setattr(boosted_trees, "_LINEAGE_ROUNDS", 2)
    with patch.object(
        ArrayBlocks, "update", autospec=True, side_effect=ArrayBlocks.update
    ) as spy:
        OrdinalBoosting(GBTClassifier(maxIter=8, maxDepth=1)).fit(problem[1])
    round_counts = Counter(
        id(r) for call in spy.mock_calls for r in call.args[1].keywords["rounds"]
    )
    assert sorted(round_counts.values()) == [1, 1, 1, 1, 2, 2, 2]
