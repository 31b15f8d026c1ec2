"""Tests that intermediate files are cleaned up after building a feature matrix or model."""

from pathlib import Path

import pytest

from roadflow.queries import inputs, models
from roadflow.sources import scratch
from roadflow.sources.store import Store
from tests.disk import list_shuffle_files, find_leftover_shuffle_files


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write 5,000 synthetic readings for each of four roads and return their directory."""
    base_dir = tmp_path_factory.mktemp("feed")
    spark.range(0, 20_000, 1, 1).selectExpr(
        "string(timestamp_ntz'2025-01-01 00:00:00' + id * interval 1 minute) ts",
        "string(id % 4) road_id",
        "pmod(xxhash64(id), 900) vehicle_count",
        "pmod(hash(id), 600) / 10 average_speed",
        "'Clear' weather_condition",
        "0 day_of_week",
        "0 holiday_flag",
        "'None' special_events",
        "'Low' congestion_level",
    ).write.parquet(f"{base_dir}/raw_readings.parquet")
    return str(base_dir)


def list_scratch_folders(spark, prefix):
    return set(Path(scratch.get_shared_folder(spark)).glob(f"roadflow*/**/{prefix}-*"))


def test_saving_matrix_cleans_up_intermediate_readings_and_shuffle_files(
    spark, feed_dir
):
    dirs_before = list_scratch_folders(spark, "processed")
    shuffle_files_before = list_shuffle_files(spark)
    features_dir = inputs.create_features_dir(spark, feed_dir)
    assert not find_leftover_shuffle_files(
        spark, shuffle_files_before, min_bytes=20_000
    )
    assert (
        list_scratch_folders(spark, "features")
        and list_scratch_folders(spark, "processed") == dirs_before
    )
    assert Store(spark, features_dir).read("matrix").count() == 20_000 - 4 * 12


def test_overlapping_cleanup_contexts_restore_session_config(spark, setting):
    config_key = scratch._SHUFFLE_CLEANUP_SETTING
    setting(config_key, "false")
    contexts = [scratch.short_lived_shuffles(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context, expected in zip(contexts, ["true", "false"], strict=True):
        context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == expected


def test_model_query_cleans_up_training_matrix(spark, feed_dir):
    dirs_before = list_scratch_folders(spark, "features")
    assert models.top_features(spark, feed_dir).count() == 20
    assert list_scratch_folders(spark, "features") == dirs_before
