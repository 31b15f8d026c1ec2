"""Tests for building a feature matrix from portable traffic counter files."""

import pytest

from roadflow.plans.preparation import build_feature_matrix, counter_files_to_features
from roadflow.queries import features
from roadflow.queries.features_sql import BUILD_FEATURE_MATRIX
from roadflow.sources.csv_files import FEED_HEADERS
from roadflow.sources.store import Store
from tests.builders import at, raw_reading, write_table
from tests.compare import assert_matches_sql, assert_rows

HEADERS_WITH_BATTERY = {"battery_pct": "battery_pct"} | dict(
    reversed(FEED_HEADERS.items())
)


def csv_text(headers, readings):
    lines = [
        headers.values(),
        *[[str(row[name]) for name in headers] for row in readings],
    ]
    return "".join(",".join(fields) + "\n" for fields in lines)


def format_day_first(slot):
    return f"{at(slot):%d/%m/%Y %H:%M}"


def test_mixed_file_layouts_produce_same_matrix_as_single_feed(spark, tmp_path):
    feed = [raw_reading(n, road_id="AB"[n % 2], vehicle_count=n * n) for n in range(60)]
    reformatted = [
        row | {"ts": format_day_first(row["id"]), "battery_pct": 50}
        for row in feed[40:]
    ]
    csv_texts = [
        csv_text(FEED_HEADERS, feed[:40]),
        *[csv_text(HEADERS_WITH_BATTERY, reformatted)] * 2,
    ]
    feed_files = [
        {"file_name": f"{n}.csv", "csv_text": text} for n, text in enumerate(csv_texts)
    ]
    write_table(tmp_path, "feed_files", feed_files)
    write_table(tmp_path, "raw_readings", feed)
    matrix = features.counter_files_to_features(spark, str(tmp_path))
    assert_matches_sql(matrix.drop("battery_pct"), BUILD_FEATURE_MATRIX, str(tmp_path))
    expected_battery = [(at(n), 0.0 if n < 40 else 50.0) for n in range(24, 60)]
    assert_rows(matrix.select("ts", "battery_pct"), expected_battery)


def test_extra_column_is_cleaned_and_used_as_final_tiebreaker(spark, tmp_path):
    battery_levels = [
        *enumerate([90] * 12),
        (12, 70),
        (12, 8.5),
        (12, 70),
        (13, "NA"),
        (14, "low"),
    ]
    readings = [raw_reading(slot, battery_pct=level) for slot, level in battery_levels]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text(
        csv_text(HEADERS_WITH_BATTERY, readings) + "," * 10
    )
    (tmp_path / "files/b.csv").write_text(
        csv_text({"ts": "timestamp"}, [raw_reading(15)])
    )
    dirs = [str(tmp_path / name) for name in ("files", "processed", "features")]
    for _ in range(2):
        counter_files_to_features(spark, *dirs, extra_columns=["battery_pct"])
    csv_df = spark.read.csv(str(tmp_path / "features/matrix"), header=True)
    assert_rows(csv_df.select("seq", "battery_pct"), [("13", "8.5"), ("14", "70.0")])
    processed = Store(spark, dirs[1])
    assert_rows(processed.read("audit"), [(18, 0, 3, 1, 0, 0, 14)])
    assert_rows(
        processed.read("rejected_lines"), [("a.csv", "," * 10, "too_many_cells")]
    )


def test_no_input_files_produce_empty_matrix_with_typed_schema(spark, tmp_path):
    write_table(tmp_path, "feed_files", [])
    matrix = features.counter_files_to_features(spark, str(tmp_path))
    assert matrix.isEmpty()
    assert {("congestion_level", "int"), ("battery_pct", "double")} <= set(
        matrix.dtypes
    )


def test_tiebreaking_is_independent_of_column_order(spark, tmp_path):
    tied_rows = [
        raw_reading(12, vehicle_count=count, average_speed=9 - count)
        for count in (1, 2)
    ]
    readings = [
        row | {"congestion_level": 0}
        for row in [*map(raw_reading, range(12)), *tied_rows]
    ]
    path = tmp_path / "processed.csv"
    path.write_text(csv_text(dict(reversed(FEED_HEADERS.items())), readings))
    matrix = build_feature_matrix(spark, str(path), str(tmp_path / "features")).read(
        "matrix"
    )
    assert_rows(matrix.select("seq", "vehicle_count"), [(13, 1), (14, 2)])


def test_rejects_feed_column_as_extra_column(spark, tmp_path):
    with pytest.raises(ValueError, match="road_id"):
        counter_files_to_features(
            spark, *[str(tmp_path)] * 3, extra_columns=["road_id"]
        )
