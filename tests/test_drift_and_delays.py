"""Tests for feature drift and arrival delays, with hand-computed expected values."""

import math
from datetime import datetime, timedelta

from roadflow.operators.drift import feature_drift
from roadflow.plans import reports
from roadflow.sources.tables import create_literal_df
from tests.builders import make_store, record
from tests.compare import assert_rows


def make_load_df(spark, *values):
    return create_literal_df(
        spark, [(float(value),) for value in values], "load double"
    )


def test_drift_keeps_duplicate_bin_edges_and_compares_with_tolerance(
    spark, tiny_blocks
):
    train_df = make_load_df(spark, 1, 1, 1, 1, 2, 3, 4, 5)
    requests_df = make_load_df(spark, 1 + 1e-10, 1.5, 9, 9)
    bin_fractions = [(0.45, 1.5 / 6), (0.05, 0.5 / 6), (0.25, 1.5 / 6), (0.25, 2.5 / 6)]
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for baseline, current in bin_fractions
    )
    drift_df = feature_drift(train_df, requests_df, ["load"], bins=4)
    assert_rows(drift_df, [("load", 8, 4, [4, 0, 2, 2], [1, 0, 1, 2], psi)])


def test_drift_is_zero_for_identical_inputs_and_null_for_empty_input(spark):
    nonempty_df = make_load_df(spark, 1, 2)
    empty_df = make_load_df(spark)
    for train_df, requests_df, expected in [
        (nonempty_df, nonempty_df, (2, 2, [1, 1], [1, 1], 0.0)),
        (empty_df, nonempty_df, (0, 2, [0, 0], [2, 0], None)),
        (nonempty_df, empty_df, (2, 0, [1, 1], [0, 0], None)),
    ]:
        assert_rows(
            feature_drift(train_df, requests_df, ["load"], bins=2),
            [("load", *expected)],
        )


def test_delays_use_wall_clock_seconds_across_dst_for_either_time_column(
    spark, tmp_path
):
    event_time = datetime(2025, 3, 9, 1, 45)
    ingestion_times = [
        event_time + timedelta(seconds=delay) for delay in (-0.5, 1800, 1800.5, 7200)
    ]
    rows = [
        record(n, ts=event_time, created_at=ts)
        for n, ts in enumerate([*ingestion_times, None])
    ]
    dirs = make_store(spark, tmp_path, traffic_records=rows), str(tmp_path / "report")
    by_event_time = reports.arrival_delays(spark, *dirs, time_column="ts").read(
        "arrival_delays"
    )
    assert_rows(
        by_event_time, [(6, "Sunday", 1, 4, 2, 1800.25, 1800.5 + 0.97 * 5399.5, 7200.0)]
    )
    by_ingestion_time = reports.arrival_delays(spark, *dirs).read("arrival_delays")
    counts_df = by_ingestion_time.select("hour_of_day", "record_count", "late_records")
    assert_rows(counts_df, [(1, 1, 0), (2, 2, 1), (3, 1, 1)])
