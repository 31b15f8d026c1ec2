"""Tests that feature building shuffles narrow readings rather than wide feature rows."""

import gzip

import pytest
from pyspark.sql.functions import lit

from roadflow.operators import features, splits
from roadflow.operators.categories import Vocabulary
from roadflow.operators.ordered import MIN_BLOCK_ROWS_SETTING
from roadflow.operators.partitions import TASK_ROWS_SETTING
from roadflow.plans.preparation import bucket_readings, build_feature_matrix
from roadflow.sources.datasets import read_dataset
from roadflow.sources.scratch import materialize
from roadflow.sources.tables import create_literal_df
from tests.builders import at
from tests.compare import assert_rows, get_executed_plan, collect_rows

ROWS_PER_ROAD = {"A": 20, "B": 120, "C": 5, "D": 30}


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (road, at(n), n * n % 97, n % 3)
        for road, size in ROWS_PER_ROAD.items()
        for n in range(size)
    ]
    schema = (
        "road_id string, ts timestamp_ntz, vehicle_count long, congestion_level int"
    )
    return materialize(create_literal_df(spark, rows, schema), "readings")


@pytest.fixture
def codes(spark, setting):
    """Return road encodings, with broadcast joins disabled and readings split across tasks."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(TASK_ROWS_SETTING, 60)
    return create_literal_df(
        spark, [("A", 0), ("B", 1), ("D", 3)], "road_id string, road_id_enc long"
    )


def assert_no_shuffle_after_lags(df):
    downstream_plan, lag_match, _ = get_executed_plan(df).partition("lag(vehicle_count")
    assert lag_match and "Exchange" not in downstream_plan


@pytest.mark.parametrize("block_rows", [10, 1_000])
def test_road_encoding_join_adds_no_shuffle_after_lags(
    readings, codes, setting, block_rows
):
    setting(MIN_BLOCK_ROWS_SETTING, block_rows)
    matrix = features.feature_matrix(readings, Vocabulary({}), codes)
    assert_no_shuffle_after_lags(matrix)
    roads = enumerate(ROWS_PER_ROAD.items())
    expected = [
        (road, seq, code) for code, (road, size) in roads for seq in range(13, size + 1)
    ]
    assert_rows(matrix.select("road_id", "seq", "road_id_enc"), expected)


@pytest.mark.parametrize("share", [0, 0.25, 0.4, 1])
def test_train_test_split_pushes_down_road_filter(spark, setting, share):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    keys = [(road, seq) for road in "ABCD" for seq in range(13, 18)]
    matrix = materialize(
        create_literal_df(spark, keys, "road_id string, seq long"), "matrix"
    )
    split_dfs = splits.numbered_train_test(matrix, share)
    train_df, test_df = (
        df.withColumn("split", lit(name)) for name, df in split_dfs.items()
    )
    assert "GreaterThanOrEqual(road_id" in get_executed_plan(test_df)
    assert_rows(
        train_df.union(test_df), collect_rows(splits.numbered_split(matrix, share))
    )


def test_matrix_is_saved_as_gzipped_csv_with_header(spark, readings, codes, tmp_path):
    readings.write.parquet(f"{tmp_path}/readings")
    bucketed_dir = bucket_readings(
        spark, f"{tmp_path}/readings", f"{tmp_path}/bucketed"
    ).root
    matrix = build_feature_matrix(spark, bucketed_dir, f"{tmp_path}/features").read(
        "matrix"
    )
    part_files = list((tmp_path / "features/matrix").glob("*.csv.gz"))
    headers = {
        gzip.decompress(file.read_bytes()).decode().splitlines()[0]
        for file in part_files
    }
    assert headers == {",".join(matrix.columns)}
    expected = collect_rows(features.feature_matrix(readings, Vocabulary({}), codes))
    assert_rows(matrix, expected)
    assert_rows(read_dataset(spark, f"{tmp_path}/features/matrix", "matrix"), expected)


@pytest.mark.parametrize("block_rows", [10, 1_000])
def test_sequence_windows_add_no_shuffle_after_lags(
    readings, codes, setting, block_rows
):
    setting(MIN_BLOCK_ROWS_SETTING, block_rows)
    blocks_df = features.feature_matrix(readings, Vocabulary({}), codes, overlap=6)
    sequences_df = features.sequence_windows(blocks_df, overlap=6)
    assert_no_shuffle_after_lags(sequences_df)
    expected_df = features.sequence_windows(
        features.feature_matrix(readings, Vocabulary({}), codes)
    )
    assert_rows(sequences_df, collect_rows(expected_df))
