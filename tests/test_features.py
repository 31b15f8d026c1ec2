"""Tests for feature engineering on a short time series, with hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadflow.functions.traffic import Formulas
from roadflow.operators import categories, features, splits
from roadflow.operators.cleaning import process_readings
from roadflow.plans.maintenance import apply_record_edits
from roadflow.plans.preparation import ordered_split, refresh_features
from roadflow.queries.features_sql import LAG_ROLLING_FEATURES
from roadflow.queries.inputs import shallow_clone_store
from roadflow.schemas import RECORDS
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from tests.builders import at, make_store, raw_reading, record, table, write_table
from tests.compare import assert_matches_sql, assert_rows, collect_rows

COUNTS = [100, 200, 0, 400, 500, 600, 300, 300, 300, 100, 200, 0, 350, 700]


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        record(record_id, vehicle_count=count)
        for record_id, count in enumerate(COUNTS, start=1)
    ]
    return table(spark, "traffic_records", rows)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build features from the series on R99 and a road one reading short of a full lag history."""
    rows = [
        raw_reading(n, road_id="R99", vehicle_count=count)
        for n, count in enumerate(COUNTS)
    ]
    rows += [
        raw_reading(n, road_id="R100", weather_condition="clear") for n in range(12)
    ]
    readings = process_readings(table(spark, "raw_readings", rows))
    encodings = categories.learn_encodings(readings)
    return materialize(features.feature_matrix(readings, *encodings), "matrix")


def test_lags_and_rolling_statistics_exclude_current_reading(series):
    columns = "vehicle_count_lag_1 vehicle_count_lag_12 rolling_avg_3 rolling_std_3 rolling_avg_12"
    actual = {
        row.id: [row[name] for name in [*columns.split(), "traffic_growth_rate"]]
        for row in features.lag_rolling_features(series).collect()
    }
    expected = {
        1: [None, None, None, 0, None, 0],
        2: [100, None, 100, 0, 100, 1],
        3: [200, None, 150, 70.7107, 150, -1],
        4: [0, None, 100, 100, 100, 0],
        10: [300, None, 300, 0, 300, -0.6667],
        13: [0, 100, 100, 100, 250, 0],
        14: [350, 200, 183.3333, 175.5942, 270.8333, 1],
    }
    for record_id, values in expected.items():
        assert actual[record_id] == pytest.approx(values, abs=1e-4)


def test_lags_and_windows_are_configurable(series, tiny_blocks):
    features_df = features.lag_rolling_features(series, lags=[13], windows=[2])
    columns = ["vehicle_count_lag_13", "rolling_avg_2", "traffic_growth_rate"]
    assert_rows(features_df.where("id = 14").select(columns), [(100, 175.0, 1.0)])


def test_value_column_is_configurable_and_rolling_statistics_skip_nulls(spark):
    speeds = [1e9 + 0.5, 1e9 + 1.5, 1e9 + 2.5, None, 7.0]
    rows = [
        record(record_id, average_speed=speed) for record_id, speed in enumerate(speeds)
    ]
    records = table(spark, "traffic_records", rows)
    features_df = features.lag_rolling_features(
        records, [2], [48], value="average_speed"
    )
    latest_df = features_df.where("id = 4").select(
        "average_speed_lag_2", "rolling_avg_48", "rolling_std_48"
    )
    assert_rows(latest_df, [(1e9 + 2.5, 1e9 + 1.5, 1.0)])


def test_rejects_negative_lag(series):
    with pytest.raises(ValueError, match="at least 1"):
        features.lag_rolling_features(series, lags=[-1])


def test_encodings_are_fitted_on_all_readings_and_case_sensitive(matrix):
    lowercase_indicator = categories.indicator_name("weather_condition", "clear")
    actual_df = matrix.select(
        "road_id", "seq", "road_id_enc", "weather_clear", lowercase_indicator
    )
    assert_rows(actual_df, [("R99", 13, 1, 1, 0), ("R99", 14, 1, 1, 0)])


def test_one_hot_encodes_every_value_of_high_cardinality_column(spark):
    readings = spark.range(5_001).select(F.hex("id").alias("special_events"))
    assert (
        len(categories.Vocabulary.of(categories.value_counts(readings)).indicators())
        == 5_001
    )


def test_label_is_excluded_from_features(spark, matrix, tmp_path):
    matrix_store = Store(spark, str(tmp_path / "features"))
    matrix_store.replace("matrix", matrix)
    split_store = ordered_split(
        spark, matrix_store.commit().root, str(tmp_path / "split")
    )
    assert features.LABEL not in features.feature_names(matrix)
    for split, seq in (("train", 13), ("test", 14)):
        assert (
            features.LABEL
            not in spark.read.parquet(f"{split_store.root}/{split}_features").columns
        )
        assert_rows(
            split_store.read(f"{split}_features").select("vehicle_count"),
            [(COUNTS[seq - 1],)],
        )
        assert_rows(
            split_store.read(f"{split}_labels"),
            [("R99", seq, at(seq - 1), 0, seq - 12)],
        )


def test_split_rounds_test_size_up_using_exact_arithmetic(spark):
    df = spark.range(100).select(lit("A").alias("road_id"), col("id").alias("seq"))
    assert splits.train_test_split(df, test_share=0.07).test.count() == 7


def test_sequence_windows_span_blocks_but_not_roads(spark):
    df = spark.range(18_000).select(
        (col("id") % 2).cast("string").alias("road_id"),
        (expr("id div 2") + 13).alias("seq"),
        lit(None).cast("timestamp_ntz").alias("ts"),
        lit(0).alias(features.LABEL),
        col("id").alias("vehicle_count"),
    )
    actual_df = features.sequence_windows(df, steps=3).select(
        "road_id", "seq", "time_steps"
    )
    expected = [
        (str(n % 2), n // 2 + 13, [[n - 6], [n - 4], [n - 2]]) for n in range(6, 18_000)
    ]
    assert_rows(actual_df, expected)


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    store = shallow_clone_store(spark, odd_dir, RECORDS)
    for as_of in (
        datetime(2025, 2, 16),
        datetime(2025, 3, 2),
        datetime.max,
        datetime.max,
    ):
        output = refresh_features(spark, store, str(tmp_path), as_of)
    assert_matches_sql(output.read("features"), LAG_ROLLING_FEATURES, odd_dir)


def test_refresh_reflects_updated_and_deleted_records(spark, tmp_path):
    rows = [
        record(n, road_id="ABC"[n % 3], vehicle_count=n, created_at=at(n))
        for n in range(150)
    ]
    store = make_store(spark, tmp_path, traffic_records=rows)
    output_dir = str(tmp_path / "features")
    refresh_features(spark, store, output_dir, at(120))
    update = {"op": "update", "set_fields": ["vehicle_count"], "vehicle_count": -1}
    edits = [{"edit_id": 1, "record_id": 60, **update}]
    edits += [
        {"edit_id": record_id, "record_id": record_id, "op": "delete"}
        for record_id in (4, 118, 140)
    ]
    edited_store = apply_record_edits(
        spark, write_table(tmp_path, "record_edits", edits), store
    )
    rebuilt_df = features.lag_rolling_features(edited_store.read(RECORDS.name))
    assert_rows(
        refresh_features(spark, store, output_dir, at(150)).read("features"),
        collect_rows(rebuilt_df),
    )
