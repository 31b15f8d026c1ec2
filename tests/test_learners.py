"""Tests for three-level ordinal boosting and block aggregation against direct calculations."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col

from roadflow.models.blocks import ArrayBlocks
from roadflow.models.boosting import LevelProbabilities, OrdinalBoosting, get_boosters
from roadflow.sources.tables import create_literal_df
from tests.compare import get_executed_plan


@pytest.fixture(scope="module")
def problem():
    """Generate three classes determined by the first two of four features; the last is constant."""
    values = np.random.default_rng(0).integers(0, 10, (600, 4)) * [1.0, 1.0, 1.0, 0.0]
    return values, (values[:, 0] > 3) * (1 + (values[:, 1] > 6))


def make_examples(spark, values, labels):
    rows = zip(values.tolist(), labels.tolist(), strict=True)
    df = create_literal_df(spark, rows, "values array<double>, label double")
    return df.select(array_to_vector("values").alias("features"), "label")


def fit_boosted_model(df, **params):
    booster = GBTClassifier(maxIter=12, maxDepth=2, seed=42, **params)
    return OrdinalBoosting(booster).fit(df)


def predict_probabilities(model, df):
    return np.array(
        model.transform(df).select(vector_to_array("probability")).collect()
    )[:, 0]


def test_two_binary_boosters_classify_three_levels_after_reload(
    spark, problem, tmp_path
):
    values, labels = problem
    examples = make_examples(spark, values, labels)
    fit_boosted_model(examples.repartition(3)).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert [booster.getNumTrees for booster in get_boosters(model)] == [12, 12]
    assert (predict_probabilities(model, examples).argmax(axis=1) == labels).all()
    assert "Python" not in get_executed_plan(model.transform(examples))


def test_seeded_fit_is_reproducible_and_handles_missing_class(spark, problem):
    examples = make_examples(spark, problem[0], np.minimum(problem[1], 1)).coalesce(2)
    first, second = (
        predict_probabilities(
            fit_boosted_model(examples, subsamplingRate=0.8), examples
        )
        for _ in range(2)
    )
    np.testing.assert_allclose(first, second)
    assert (first.argmax(axis=1) == np.minimum(problem[1], 1)).all()


def test_non_monotonic_booster_scores_yield_valid_probabilities(spark):
    scores_df = create_literal_df(
        spark, [(0.9, 0.2), (0.3, 0.6)], "above_low double, above_medium double"
    )
    vectors = {
        name: array_to_vector(array(1 - col(name), name)) for name in scores_df.columns
    }
    actual = predict_probabilities(LevelProbabilities(), scores_df.withColumns(vectors))
    np.testing.assert_allclose(actual, [[0.1, 0.7, 0.2], [0.7, 0.0, 0.3]])


def test_array_blocks_sum_across_partitions_after_cache_eviction(spark):
    df = spark.range(0, 30, numPartitions=40)
    with ArrayBlocks(df, lambda batch: {"id": batch["id"].to_numpy() * 2}) as blocks:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert (
            blocks.sum(lambda partition: sum(block["id"].sum() for block in partition))
            == 29 * 30
        )
