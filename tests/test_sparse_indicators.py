"""Tests that sparse one-hot vectors match the dense encoding and scale to high cardinality."""

from unittest.mock import patch

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from roadflow.models import classifiers
from roadflow.models.sparse import SparseIndicators
from roadflow.operators.categories import INDICATOR_PREFIXES, learn_encodings
from roadflow.queries.features_sql import ONE_HOT_CATEGORIES
from roadflow.sources.scratch import materialize
from roadflow.sources.tables import load, create_literal_df
from tests.builders import at, write_table
from tests.compare import assert_rows, get_executed_plan, collect_rows, run_sql


def test_sparse_vectors_match_dense_indicators_without_python_udfs(spark, odd_dir):
    records_df = load(spark, odd_dir, "traffic_records")
    vectors_df = SparseIndicators.learn(records_df, INDICATOR_PREFIXES).with_vectors(
        records_df, [lit(0.1 + 0.2)]
    )
    dense_sql = (
        f"SELECT id, [0.3] || event_flags || weather_flags FROM ({ONE_HOT_CATEGORIES})"
    )
    expected = [
        (key, list(map(float, flags)))
        for key, flags in collect_rows(run_sql(dense_sql, odd_dir))
    ]
    assert_rows(vectors_df.select("id", vector_to_array("features")), expected)
    assert "Python" not in get_executed_plan(vectors_df)


def test_unseen_categories_and_missing_columns_encode_as_zeros(spark):
    train_df = create_literal_df(
        spark, [("a", "x"), ("b", "x")], "first string, second string"
    )
    test_df = create_literal_df(spark, [("b",), ("c",), (None,)], "first string")
    vectors_df = SparseIndicators.learn(train_df, train_df.columns).with_vectors(
        test_df, []
    )
    expected = [("b", [0.0, 1.0, 0.0]), ("c", [0.0] * 3), (None, [0.0] * 3)]
    assert_rows(vectors_df.select("first", vector_to_array("features")), expected)


def test_high_cardinality_training_does_not_collect_categories_to_driver(spark):
    event_id = col("id") % 100_000
    train_df = spark.range(200_000).select(
        lit("A").alias("road_id"),
        F.hex(event_id).alias("special_events"),
        pmod(F.hash(event_id), lit(3)).alias("congestion_level"),
    )
    collected = []
    original_collect = type(train_df).collect

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with patch.object(type(train_df), "collect", spy_collect):
        indicators = SparseIndicators.learn(train_df, ["special_events"])
        vectors_df = indicators.with_vectors(train_df, []).select(
            "features", classifiers.level_label()
        )
        model = classifiers.linear_classifier(200_000).fit(
            materialize(vectors_df, "examples")
        )
        scored_df = classifiers.with_predictions(train_df, model, [], indicators)
        assert scored_df.where("predicted_class = congestion_level").count() == 200_000
    assert model.numFeatures == 100_000
    assert sum(map(len, collected)) == 1
    with pytest.raises(ValueError, match="train_sparse_classifier"):
        learn_encodings(train_df)
