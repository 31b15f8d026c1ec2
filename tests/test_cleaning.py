"""Tests for feed cleaning, with hand-computed audit counts."""

from pathlib import Path

import pytest

from roadflow.operators import cleaning
from roadflow.plans.preparation import build_feature_matrix, prepare_readings
from roadflow.sources.csv_files import read_feed
from roadflow.sources.tables import load
from tests.builders import at
from tests.compare import assert_rows, collect_rows

# Synthetic feed with deliberate duplicates, missing values and invalid values.
DIRTY_FEED = """\
timestamp,road_id,vehicle_count,average_speed,congestion_level,weather_condition,day_of_week,\
holiday_flag,special_events
2025-01-06 08:00:00,A,600,15.0,High,Clear,0,0,Match
2025-01-06T08:00,A,600.0,15.0,High,Clear,0,0,Match
2025-01-06 08:00:00,A,610,15.0,High,Clear,0,0,Match
not-a-time,A,100,60.0,Low,Clear,0,0,Match
2025-01-06 08:30:00,A,,20.0,High,Clear,0,0,Match
2025-01-06 09:00:00,A,-5,50.0,Low,Clear,0,0,Match
2025-01-06 09:30:00,A,100,-1.0,Low,Clear,0,0,Match
2025-01-06 10:00:00,A,0,0.0,Low,Foggy,0,0,Concert
2025-01-06 10:30:00,A,350,30.0,medium,Clear,0,0,Match
2025-01-06 11:00:00,B,320,40.0,Medium,Rainy,0,0,None
"""


def prepare_from_csv(spark, base_dir, csv_text):
    feed_path = base_dir / "feed.csv"
    feed_path.write_text(csv_text)
    return prepare_readings(spark, str(feed_path), str(base_dir / "processed"))


def test_audit_accounts_for_every_row_of_dirty_feed(spark, tmp_path):
    output = prepare_from_csv(spark, tmp_path, DIRTY_FEED)
    assert_rows(output.read("audit"), [(10, 1, 1, 1, 2, 1, 4)])
    assert_rows(
        output.read("readings").select(
            "ts", "vehicle_count", "congestion_level", "special_events"
        ),
        [
            (at(16), 600, 2, "Match"),
            (at(16), 610, 2, "Match"),
            (at(20), 0, 0, "Concert"),
            (at(22), 320, 1, "None"),
        ],
    )
    readings_dir = output.path("readings")
    for path in Path(readings_dir.removeprefix("file:")).glob("*.csv"):
        assert path.read_text().startswith("ts,road_id,")


def test_treating_none_string_as_null_drops_reading(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(DIRTY_FEED)
    raw_df = read_feed(spark, str(tmp_path), missing_words=["None"])
    assert_rows(cleaning.cleaning_audit(raw_df), [(10, 1, 2, 1, 2, 1, 3)])


def test_feed_with_missing_columns_overwrites_output_and_builds_features(
    spark, tmp_path
):
    prepare_from_csv(spark, tmp_path, DIRTY_FEED)
    lines = [f"A,{at(n)},{n - 1},Low,7" for n in range(15)]
    header = "road_id,timestamp,vehicle_count,congestion_level,battery"
    processed = prepare_from_csv(spark, tmp_path, "\r\n".join([header, *lines]))
    assert_rows(processed.read("audit"), [(15, 0, 0, 0, 1, 0, 14)])
    matrix = build_feature_matrix(
        spark, processed.root, str(tmp_path / "features")
    ).read("matrix")
    assert not {"speed_drop_rate", "weather_clear", "battery"} & set(matrix.columns)
    assert_rows(matrix.select("seq", "vehicle_count_lag_12"), [(13, 0), (14, 1)])


def test_rerun_is_idempotent_and_csv_output_is_readable_downstream(spark, tmp_path):
    lines = [f"007,{at(n):%d/%m/%Y %H.%M},{n},Low,{n / 2},x" for n in range(14)]
    feed_path = tmp_path / "feed.csv"
    readings_dir = f"{tmp_path}/processed/readings"
    header = "road_id,timestamp,vehicle_count,congestion_level,battery,firmware"
    feed_path.write_text("\n".join([header, *lines]))
    options = {"time_formats": ["dd/MM/yyyy HH.mm"], "extra_columns": ["battery"]}
    for _ in range(2):
        prepare_readings(spark, str(feed_path), f"{tmp_path}/processed", **options)
    assert spark.read.csv(readings_dir, header=True).count() == len(lines)
    matrix = build_feature_matrix(spark, readings_dir, str(tmp_path / "features")).read(
        "matrix"
    )
    expected = [("007", at(n), n / 2) for n in (12, 13)]
    assert_rows(matrix.select("road_id", "ts", "battery"), expected)


def test_build_feature_matrix_raises_without_processed_readings(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="readings not found"):
        build_feature_matrix(
            spark, str(tmp_path / "processed"), str(tmp_path / "features")
        )


def test_cleaning_is_idempotent_and_ignores_duplicates_and_row_order(spark, odd_dir):
    raw_df = load(spark, odd_dir, "raw_readings")
    cleaned_df = cleaning.process_readings(raw_df)
    expected = collect_rows(cleaned_df)
    assert_rows(
        cleaning.process_readings(raw_df.union(raw_df).repartition(5)), expected
    )
    assert_rows(cleaning.process_readings(cleaned_df), expected)
