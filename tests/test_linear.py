"""Tests that logistic regression converges in few data passes on highly correlated features."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadflow.models.classifiers import linear_classifier, standard_classifiers
from roadflow.models.sparse import SparseIndicators
from roadflow.operators.splits import Split
from roadflow.plans import training
from roadflow.sources.scratch import materialize
from tests.fitting import predict_probabilities, spy_on_data_passes, make_keyed_examples

NUM_ROWS = 4_000


@pytest.fixture(scope="module")
def problem():
    """Generate five noisy copies of a load signal, a constant, and labels with 40 road biases."""
    rng = np.random.default_rng(0)
    load = rng.normal(size=NUM_ROWS)
    bias = rng.normal(0, 0.5, 40)[np.arange(NUM_ROWS) % 40]
    values = (load[:, None] + rng.normal(0, 0.1, (NUM_ROWS, 6))) * [1, 1, 3, 10, 30, 0]
    return values, np.digitize(load + bias + rng.normal(0, 0.4, NUM_ROWS), [0, 1])


def test_sparse_fit_matches_mllib_optimum_in_few_passes(spark, problem):
    df = make_keyed_examples(spark, *problem).drop("features")
    df = df.withColumns({"road": F.hex(col("id") % 40), "sky": F.hex(col("id") % 3)})
    numeric_columns = [col("values")[i] for i in range(6)]
    vectors_df = SparseIndicators.learn(df, ["road", "sky"]).with_vectors(
        df, numeric_columns
    )
    examples = materialize(vectors_df.coalesce(1), "examples")
    with spy_on_data_passes() as passes:
        model = linear_classifier(NUM_ROWS).fit(examples)
    assert 0 < passes.call_count <= 50
    mllib_estimator = LogisticRegression(
        maxIter=500, regParam=1 / NUM_ROWS, standardization=False, tol=1e-9
    )
    expected = predict_probabilities(mllib_estimator.fit(examples), examples)
    np.testing.assert_allclose(
        predict_probabilities(model, examples), expected, atol=1e-3
    )


def test_standardised_fit_converges_to_zero_gradient_without_caching_vectors(
    spark, problem
):
    values, labels = problem
    load_exprs = [f"values[{i}] load_{i}" for i in range(6)]
    examples = make_keyed_examples(spark, values, labels)
    matrix = examples.selectExpr(
        "'A' road_id", "id seq", "int(label) congestion_level", *load_exprs
    )
    with (
        spy_on_data_passes() as passes,
        patch.object(
            type(matrix), "persist", side_effect=AssertionError("vectors were cached")
        ),
    ):
        split = Split(matrix, lit(False), NUM_ROWS, 0)
        fitted_models = training.fit_models(split, ["logistic"], standard_classifiers)
    assert 0 < passes.call_count <= 12
    model = fitted_models["logistic"].stages[-1]
    standardised = (values - values.mean(axis=0)) / np.maximum(
        values.std(axis=0, ddof=1), 1e-9
    )
    weights = model.coefficientMatrix.toArray()
    exp_logits = np.exp(standardised @ weights.T + model.interceptVector.toArray())
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
    np.testing.assert_allclose(residuals.T @ standardised + weights, 0, atol=0.05)
    np.testing.assert_allclose(residuals.sum(axis=0), 0, atol=0.05)
