"""Tests that streaming jobs process records exactly once across failures and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from roadflow.sources.csv_files import write_feed
from roadflow.sources.datasets import read_dataset
from roadflow.streaming import readings
from roadflow.streaming.runner import MAX_BATCH_BYTES_SETTING
from tests.builders import at, make_store, raw_reading, record, table, write_table
from tests.compare import assert_rows, collect_rows, started_queries, wait_until
from tests.faults import (
    stop_after_batch,
    stop_after_commit,
    stop_before_batch,
    stop_before_commit,
)

INPUT_BATCHES = [
    [record(1, ts=at(1), vehicle_count=10)],
    [record(2, ts=at(0), vehicle_count=20), record(3, ts=at(1), vehicle_count=30)],
    [record(4, ts=at(1.5), vehicle_count=45)],
]


def fail_then_restart(run, faults=(stop_before_batch, stop_after_batch)):
    for fault in faults:
        with fault(), pytest.raises(StreamingQueryException, match="Stopped"):
            run()
    return run()


def run_with_failures(spark, base_dir, job):
    """Stream three files, failing the second micro-batch before and after its output is visible."""
    run = partial(job, spark, str(base_dir / "inbox"), str(base_dir / "output"))
    for batch_index, rows in enumerate(INPUT_BATCHES):
        write_table(
            base_dir / "inbox", "traffic_records", rows, f"delivery-{batch_index}"
        )
        output = fail_then_restart(run) if batch_index == 1 else run()
    return output


def test_history_stream_recovers_from_failures(spark, tmp_path):
    histories_df = run_with_failures(spark, tmp_path, readings.stream_history).read(
        "histories"
    )
    assert_rows(
        histories_df.select("id", "is_late", "recent_counts"),
        [(1, False, []), (2, True, None), (3, False, [10]), (4, False, [10, 30])],
    )


def test_hourly_profile_stream_recovers_from_failures(spark, tmp_path):
    output = run_with_failures(spark, tmp_path, readings.stream_hourly_profile)
    assert_rows(output.read("hourly_profile"), [("A", 0, 4, 0, 26.3, 50.0)])


def test_road_state_stream_recovers_from_failures(spark, tmp_path):
    output = run_with_failures(spark, tmp_path, readings.stream_road_state)
    assert_rows(
        output.read("road_state").select("id", "recent_counts"), [(4, [20, 10, 30, 45])]
    )


def test_polling_job_ingests_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    with started_queries() as queries, ThreadPoolExecutor() as pool:
        future = pool.submit(
            readings.stream_road_state,
            spark,
            str(input_dir),
            str(output_dir),
            "1 second",
        )
        try:
            for batch_index, rows in enumerate(INPUT_BATCHES[:2]):
                staged_path = write_table(tmp_path, "traffic_records", rows)
                os.rename(staged_path, input_dir / f"{batch_index}.parquet")
                wait_until((output_dir / f"road_state/batch={batch_index}").exists)
        finally:
            queries[0].stop()
    assert_rows(
        future.result().read("road_state").select("recent_counts"), [([20, 10, 30],)]
    )


def test_late_backlog_records_merge_in_event_time_order_across_batches(
    spark, tmp_path, setting
):
    setting(MAX_BATCH_BYTES_SETTING, 1)
    for batch_index, rows in enumerate(reversed(INPUT_BATCHES)):
        write_table(
            tmp_path / "inbox", "traffic_records", rows, f"delivery-{batch_index}"
        )
    output = readings.stream_road_state(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output")
    )
    assert len(list(tmp_path.glob("output/road_state/batch=*"))) == len(INPUT_BATCHES)
    assert_rows(
        output.read("road_state").select("id", "recent_counts"), [(4, [20, 10, 30, 45])]
    )


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    paths = str(tmp_path / "inbox"), str(tmp_path / "output")
    for batch_index, rows in enumerate(INPUT_BATCHES):
        path = write_table(
            tmp_path / "inbox", "traffic_records", rows, f"delivery-{batch_index}"
        )
        if batch_index:
            os.utime(path, (10**9, 10**9))
        output = readings.stream_hourly_profile(spark, *paths)
    assert_rows(output.read("hourly_profile"), [("A", 0, 4, 0, 26.3, 50.0)])


def test_multi_file_delivery_is_not_split_and_out_of_order_ids_fail(
    spark, tmp_path, setting
):
    setting(MAX_BATCH_BYTES_SETTING, 1)
    input_dir = tmp_path / "inbox"
    run = partial(
        readings.stream_history, spark, str(input_dir), str(tmp_path / "output")
    )
    for name, ids in {"odd": (1, 3), "even": (2, 4)}.items():
        write_table(
            input_dir,
            "traffic_records",
            [record(n, vehicle_count=n) for n in ids],
            name,
        )
    histories_df = run().read("histories").select("id", "recent_counts")
    assert_rows(histories_df, [(n, list(range(1, n))) for n in range(1, 5)])
    write_table(input_dir, "traffic_records", [record(0)], "overdue")
    with pytest.raises(StreamingQueryException, match="in id order"):
        run()


def test_duplicate_reading_in_later_batch_is_dropped_and_audited(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    processed_dir = str(tmp_path / "processed")
    duplicate = raw_reading(0, ts="2025-01-06T00:00")
    for rows in ([raw_reading(0)], [duplicate, raw_reading(1), raw_reading(2, ts="?")]):
        write_feed(table(spark, "raw_readings", rows), feed_dir)
        output = fail_then_restart(
            partial(readings.stream_prepare_readings, spark, feed_dir, processed_dir)
        )
    assert_rows(output.read("readings").select("ts"), [(at(0),), (at(1),)])
    assert_rows(output.read("audit"), [(1, 0, 0, 0, 0, 0, 1), (3, 1, 0, 1, 0, 0, 1)])
    assert_rows(
        read_dataset(spark, processed_dir, "readings"),
        collect_rows(output.read("readings")),
    )


def test_out_of_order_edit_is_recorded_as_rejected(spark, tmp_path):
    store_dir = make_store(spark, tmp_path, traffic_records=[record(1)])
    input_dir = tmp_path / "inbox"
    update = {
        "record_id": 1,
        "op": "update",
        "set_fields": ["vehicle_count"],
        "edited_at": at(9),
    }
    for edit_id in (5, 4):
        edit = {**update, "edit_id": edit_id, "vehicle_count": edit_id}
        write_table(input_dir, "record_edits", [edit], f"delivery-{edit_id}")
        run = partial(readings.stream_record_edits, spark, str(input_dir), store_dir)
        store = fail_then_restart(run, faults=(stop_before_commit, stop_after_commit))
    assert_rows(store.read("traffic_records").select("vehicle_count"), [(5,)])
    rejected_df = store.read("refused_record_edits").select("edit_id", "reason")
    assert_rows(rejected_df, [(4, "out_of_order")])
