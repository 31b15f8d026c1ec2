"""Tests for the physical plan properties that affect performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from roadflow.operators.categories import learn_encodings
from roadflow.operators.features import feature_matrix, with_own_capacity
from roadflow.operators.ordered import OrderedRows
from roadflow.plans.preparation import bucket_readings, bucketed_matrix
from roadflow.queries import analytics, features, monitoring, preparation
from roadflow.queries.inputs import create_processed_dir
from roadflow.session import FORCE_SKEW_JOIN_SETTING
from roadflow.sources.datasets import read_dataset
from roadflow.sources.store import Store
from tests.compare import assert_rows, get_executed_plan, collect_rows


def count_shuffles(df):
    return len(re.findall(r"Exchange (hash|range)partitioning", get_executed_plan(df)))


def test_filters_are_pushed_down_to_scan(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_executed_plan(analytics.filter_records(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*)\]", plan)
    for predicate in (
        "EqualTo(road_id,KD7)",
        "EqualTo(congestion_level",
        "OrEqual(ts",
        "LessThan(ts",
    ):
        assert predicate in pushed_filters[1]
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 2025-01-06[^]]* < 2025-02-03", plan
    )


def test_congestion_summary_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(analytics.congestion_summary(spark, data_dir))
    assert "ReadSchema: struct<road_id:string,congestion_level:string>" in plan


def test_cleaning_shuffles_once(spark, data_dir):
    assert count_shuffles(preparation.clean_readings(spark, data_dir)) == 1


def test_all_lags_and_rolling_statistics_share_one_shuffle_and_sort(spark, data_dir):
    features_df = features.lag_rolling_features(spark, data_dir)
    plan = get_executed_plan(features_df)
    assert (
        count_shuffles(features_df),
        plan.count("Sort ["),
        plan.count("Window ["),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    ("query", "scans_and_shuffles"),
    # The history query reads two tables, and each requests scan also shuffles to deduplicate.
    [
        (features.lag_rolling_features, (2, 3)),
        (features.attach_request_history, (4, 5)),
    ],
)
def test_splitting_roads_into_blocks_adds_one_scan_and_shuffles_trailing_rows(
    spark, data_dir, tiny_blocks, query, scans_and_shuffles
):
    result_df = query(spark, data_dir)
    plan = get_executed_plan(result_df)
    assert (plan.count("FileScan"), count_shuffles(result_df)) == scans_and_shuffles
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_bucketed_readings_give_same_features_with_one_scan_and_no_shuffle(
    spark, odd_dir, tmp_path, tiny_blocks, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    processed_dir = create_processed_dir(spark, odd_dir)
    bucketed_dir = bucket_readings(
        spark, processed_dir, str(tmp_path / "Ann's readings é")
    ).root
    readings_df = read_dataset(spark, processed_dir, "readings")
    encodings = learn_encodings(readings_df)
    with patch.object(
        OrderedRows, "of", side_effect=AssertionError("a sample was taken")
    ):
        matrix_df = bucketed_matrix(Store(spark, bucketed_dir), encodings.vocabulary)
    plan = get_executed_plan(matrix_df)
    assert [plan.count(node) for node in ("FileScan", "Window [", "Exchange")] == [
        1,
        1,
        0,
    ]
    assert_rows(matrix_df, collect_rows(feature_matrix(readings_df, *encodings)))
    assert (
        not Store(spark, bucketed_dir)
        .read("reading_blocks")
        .where("is_lead_in")
        .isEmpty()
    )


def test_latest_rows_per_road_are_limited_before_shuffle(spark, data_dir):
    for query in (analytics.route_advice, analytics.prediction_history):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, data_dir))
        )


def test_histories_and_outcomes_are_matched_without_a_join(spark, data_dir):
    for query in (features.attach_request_history, monitoring.logged_confusion_matrix):
        assert "Join" not in get_executed_plan(query(spark, data_dir))


def test_request_features_use_no_python_udfs(spark, data_dir):
    assert "Python" not in get_executed_plan(features.request_features(spark, data_dir))


def test_sequence_windows_repartition_by_road_and_block_after_join(
    spark, data_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(features.sequence_windows(spark, data_dir))
    assert re.search(r"hashpartitioning\(road_id#\d+, block#", plan)


@pytest.mark.parametrize("is_aggregated", [False, True])
@pytest.mark.parametrize("own_choice", [None, "true", "false"])
def test_skew_join_splits_hot_key_when_roads_are_too_large_to_broadcast(
    spark, setting, own_choice, is_aggregated
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting(FORCE_SKEW_JOIN_SETTING, own_choice or "false")
    if own_choice is None:
        spark.conf.unset(FORCE_SKEW_JOIN_SETTING)
    road_id = when(col("id") % 2 == 0, 0).otherwise(col("id") % 999).alias("road_id")
    records_df = spark.range(200_000).select(
        road_id, xxhash64("id").alias("vehicle_count")
    )
    roads_df = spark.range(999).select(
        col("id").alias("road_id"), col("id").alias("capacity")
    )
    if is_aggregated:
        roads_df = records_df.groupBy("road_id").agg(count("*").alias("capacity"))
    joined_df = with_own_capacity(records_df, roads_df)
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_executed_plan(joined_df)
    # If grouping by road could reuse the join's partitioning, Spark would skip the skew split.
    peaks_df = joined_df.groupBy("road_id").max("own_capacity_ratio")
    assert peaks_df.toArrow().num_rows == 999
    assert "skew=true" in get_executed_plan(peaks_df)
    assert spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) == own_choice
