"""Tests for resampling readings to half-hour slots and forecasting future slots."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from roadflow.functions.levels import level_name
from roadflow.functions.times import half_hour, time_literal
from roadflow.models.outlook import forecast_traffic
from roadflow.operators.cleaning import process_readings
from roadflow.operators.timelines import resample_readings
from roadflow.plans import preparation, training
from roadflow.queries import inputs, models
from tests.builders import at, raw_reading, table, write_table
from tests.compare import assert_rows, collect_rows

DAY, WEEK = 48, 336


def make_processed_df(spark, readings):
    return process_readings(table(spark, "raw_readings", readings))


def test_resampling_aggregates_slots_and_interpolates_short_gaps(spark):
    readings = [
        raw_reading(0.1, vehicle_count=10, congestion_level="High"),
        raw_reading(0.9, vehicle_count=30),
        raw_reading(4, vehicle_count=100, average_speed=10.0),
        raw_reading(9),
        raw_reading(10, road_id="B"),
    ]
    expected = [
        ("A", at(0), 2, 20.0, 50.0, 2),
        ("A", at(1), 0, 40.0, 40.0, None),
        ("A", at(2), 0, 60.0, 30.0, None),
        ("A", at(3), 0, 80.0, 20.0, None),
        ("A", at(4), 1, 100.0, 10.0, 0),
        ("A", at(9), 1, 100.0, 50.0, 0),
        ("B", at(10), 1, 100.0, 50.0, 0),
    ]
    assert_rows(resample_readings(make_processed_df(spark, readings)), expected)


@pytest.mark.parametrize(("max_gap_slots", "rows"), [(0, 2), (3, 2), (4, 6)])
def test_max_gap_is_configurable_in_wall_clock_slots(
    spark, tmp_path, max_gap_slots, rows
):
    dst_readings = [
        raw_reading(0, ts=f"2025-03-09 {time}") for time in ("01:00", "03:30")
    ]
    input_dir = str(tmp_path / "readings")
    output_dir = str(tmp_path / "out")
    make_processed_df(spark, dst_readings).write.parquet(input_dir)
    slots_df = preparation.resample_readings(
        spark, input_dir, output_dir, max_gap_slots
    ).read("slots")
    assert slots_df.select("slot_start").distinct().count() == rows


def commuter_reading(number):
    """Build a reading for a road that is congested from 08:00 to 09:00 on weekdays."""
    is_rush_hour = number % WEEK < 5 * DAY and number % DAY in (16, 17)
    count, level = (900, "High") if is_rush_hour else (100, "Low")
    return raw_reading(number, vehicle_count=count, congestion_level=level)


def test_forecast_captures_rush_hours_and_holidays_without_data_leakage(spark):
    history = [
        *map(commuter_reading, range(2 * WEEK)),
        raw_reading(3, road_id="seen once"),
    ]
    future = [
        raw_reading(2 * WEEK, road_id=road, vehicle_count=4095) for road in ("A", "new")
    ]
    holidays = table(spark, "holidays", [{"holiday_date": date(2025, 1, 22)}] * 2)
    expected = collect_rows(
        forecast_traffic(make_processed_df(spark, history), holidays, at(2 * WEEK))
    )
    assert len(expected) == 2 * WEEK
    congested_rows = [row for row in expected if row[0] == "A" and row[3] == "High"]
    rush_slots = [
        datetime(2025, 1, day, 8, minute)
        for day in (20, 21, 23, 24)
        for minute in (0, 30)
    ]
    assert sorted(row[1] for row in congested_rows) == rush_slots
    assert [row[2] for row in congested_rows] == pytest.approx(
        [900] * len(rush_slots), rel=0.1
    )
    assert (
        sorted(row[1] for row in expected if row[0] != "A" and row[2] > 500)
        == rush_slots
    )
    assert_rows(
        forecast_traffic(
            make_processed_df(spark, history + future), holidays, at(2 * WEEK)
        ),
        expected,
    )


def test_forecast_overwrites_previous_output_and_handles_zero_traffic(spark, tmp_path):
    input_dir = str(tmp_path / "readings")
    output_dir = str(tmp_path / "out")
    make_processed_df(spark, [raw_reading(0, vehicle_count=0)]).write.parquet(input_dir)
    holidays = write_table(tmp_path, "holidays", [])
    for start, expected_slots in [(1, range(1, DAY + 1)), (0, [])]:
        training.week_ahead_outlook(
            spark, input_dir, holidays, output_dir, at(start), days=1
        )
        actual_df = spark.read.parquet(f"{output_dir}/outlook").select(
            "slot_start", "predicted_count"
        )
        assert_rows(actual_df, [(at(slot), 0.0) for slot in expected_slots])


@pytest.mark.parametrize(("start", "days"), [(at(0.5), 7), (at(0), 0)])
def test_forecast_rejects_unaligned_start_or_empty_horizon(spark, start, days):
    with pytest.raises(ValueError, match="an outlook must"):
        forecast_traffic(
            make_processed_df(spark, []), table(spark, "holidays", []), start, days
        )


def test_forecast_meets_accuracy_thresholds_on_holdout_week(spark, data_dir):
    tables_dir = str(Path(data_dir).with_name("sf0.01"))
    readings = inputs.materialize_processed_readings(spark, tables_dir)
    history_df = readings.where(col("ts") < time_literal(models.OUTLOOK_START))
    means_df = history_df.groupBy("road_id").agg(avg("vehicle_count").alias("mean"))
    slots_df = readings.withColumn("slot_start", half_hour(col("ts"))).join(
        means_df, "road_id"
    )
    matched_df = slots_df.join(
        models.week_ahead_outlook(spark, tables_dir), ["road_id", "slot_start"]
    )
    matched_count, accuracy, mae, baseline_mae = matched_df.agg(
        F.count("*"),
        avg(
            (level_name(col("congestion_level")) == col("predicted_level")).cast("int")
        ),
        *[
            avg(F.abs(col("vehicle_count") - col(name)))
            for name in ("predicted_count", "mean")
        ],
    ).first()
    assert matched_count >= 1_000
    assert accuracy >= 0.75
    assert mae <= baseline_mae / 2
