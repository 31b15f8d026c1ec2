"""Tests that store maintenance jobs are atomic and idempotent."""

from datetime import datetime

import pytest

from roadflow.cli import JOBS, build_parser, main
from roadflow.operators import conformance
from roadflow.plans import maintenance
from roadflow.schemas import PREDICTIONS, ROADS
from roadflow.sources.store import Store
from roadflow.sources.tables import create_literal_df
from tests.builders import at, make_store, make_prediction, record, road, write_table
from tests.compare import assert_rows
from tests.faults import Stopped, stop_before_commit

NOW = datetime(2025, 3, 18)


def make_upload(upload_id, batch_id, **columns):
    return {
        **record(0),
        "ts": str(at(0)),
        "upload_id": upload_id,
        "batch_id": batch_id,
        **columns,
    }


def make_edit(edit_id, op, **columns):
    return {"edit_id": edit_id, "op": op, "edited_at": NOW, **columns}


def test_initialize_store_is_idempotent(spark, tmp_path):
    starters_path = write_table(
        tmp_path, "road_edits", [make_edit(1, "insert", **road(" A "))]
    )
    for _ in range(2):
        store = maintenance.initialize_store(
            spark, str(tmp_path / "store"), starters_path=starters_path
        )
    assert_rows(store.read("roads"), [("A", "Road  A", "Urban", 700, NOW)])
    expected_counts = [("roads", 1), ("traffic_records", 0), ("predictions", 0)]
    assert_rows(store.read("row_counts"), expected_counts)


@pytest.mark.parametrize(
    ("roads", "complaint"),
    [
        ([road("A"), road("A")], "more than once"),
        ([road("A", road_name=None)], "have a null"),
    ],
)
def test_invalid_seed_creates_no_tables(spark, tmp_path, roads, complaint):
    make_store(spark, tmp_path, roads=roads)
    with pytest.raises(ValueError, match=complaint):
        maintenance.initialize_store(
            spark, str(tmp_path / "new"), str(tmp_path / "seed")
        )
    assert Store(spark, str(tmp_path / "new")).names() == []


def test_conformance_adds_defaults_and_rejection_reasons_per_schema(spark):
    input_df = create_literal_df(
        spark, [("A", None, "x")], "road_id string, road_name string, ts string"
    )
    roads_df = conformance.conform_to_schema(
        conformance.with_rejection_reason(input_df, ROADS), ROADS
    )
    assert_rows(
        roads_df.select("road_type", "capacity", "reason"),
        [("Urban", 700, "missing_name")],
    )
    assert (
        conformance.with_rejection_reason(input_df, PREDICTIONS).first().reason
        == "bad_time"
    )


def test_bulk_load_retry_loads_each_valid_batch_exactly_once(spark, tmp_path):
    store_dir = make_store(
        spark, tmp_path, roads=[road("A")], traffic_records=[record(40)]
    )
    rows = [
        make_upload(3, 1),
        make_upload(1, 1),
        make_upload(2, 2),
        make_upload(4, 2, road_id="B"),
    ]
    uploads_path = write_table(tmp_path, "record_uploads", rows)
    with stop_before_commit(), pytest.raises(Stopped):
        maintenance.bulk_load_records(spark, uploads_path, store_dir, NOW)
    assert Store(spark, store_dir).read("traffic_records").count() == 1

    assert (
        maintenance.bulk_load_records(spark, uploads_path, store_dir, NOW).marks[
            "rows_loaded"
        ]
        == 2
    )
    store = maintenance.bulk_load_records(spark, uploads_path, store_dir, NOW)
    assert store.marks["rows_loaded"] == 0
    assert_rows(store.read("traffic_records").select("id"), [(40,), (41,), (42,)])
    rejected_df = store.read("rejected_uploads").select("upload_id", "reason")
    assert_rows(rejected_df, [(2, None), (4, "unknown_road")])


def test_record_is_updated_then_deleted_without_reusing_its_id(spark, tmp_path):
    store_dir = make_store(
        spark, tmp_path, roads=[road("A")], traffic_records=[record(7)]
    )
    edits = [
        make_edit(
            1, "update", record_id=7, set_fields=["vehicle_count"], vehicle_count=560
        ),
        make_edit(2, "update", record_id=7, set_fields=["average_speed"]),
    ]
    edits_path = write_table(tmp_path, "record_edits", edits)
    records_df = maintenance.apply_record_edits(spark, edits_path, store_dir).read(
        "traffic_records"
    )
    assert_rows(records_df.select("vehicle_count", "average_speed"), [(560, 50.0)])

    extended_path = write_table(
        tmp_path,
        "record_edits",
        [*edits, make_edit(3, "delete", record_id=7)],
        "longer",
    )
    maintenance.apply_record_edits(spark, extended_path, store_dir)
    uploads_path = write_table(tmp_path, "record_uploads", [make_upload(1, 1)])
    store = maintenance.bulk_load_records(spark, uploads_path, store_dir, NOW)
    assert_rows(store.read("traffic_records").select("id"), [(8,)])
    assert_rows(
        store.read("refused_record_edits").select("edit_id", "reason"), [(2, "refused")]
    )


def test_late_arriving_edits_are_applied_or_rejected_as_out_of_order(spark, tmp_path):
    seed_tables = {"roads": map(road, "AB"), "traffic_records": map(record, (1, 2))}
    store_dir = make_store(spark, tmp_path, **seed_tables)
    count_update = {"set_fields": ["vehicle_count"]}
    record_logs = [
        [make_edit(5, "update", record_id=1, vehicle_count=5, **count_update)],
        [
            make_edit(3, "update", record_id=1, vehicle_count=3, **count_update),
            make_edit(4, "delete", record_id=2),
        ],
    ]
    road_logs = [
        [make_edit(5, "update", road_id="A", capacity=5)],
        [
            make_edit(3, "update", road_id="A", capacity=3),
            make_edit(4, "delete", road_id="B"),
        ],
    ]
    for log_index in (0, 1, 1):
        path = write_table(tmp_path, "record_edits", record_logs[log_index])
        maintenance.apply_record_edits(spark, path, store_dir)
        path = write_table(tmp_path, "road_edits", road_logs[log_index])
        store = maintenance.apply_road_edits(spark, path, store_dir)
    assert_rows(store.read("traffic_records").select("id", "vehicle_count"), [(1, 5)])
    assert_rows(store.read("roads").select("road_id", "capacity"), [("A", 5)])
    for table_name in ("refused_record_edits", "refused_road_edits"):
        assert_rows(
            store.read(table_name).select("edit_id", "reason"), [(3, "out_of_order")]
        )


def test_road_edits_are_idempotent_and_keep_referenced_roads(spark, tmp_path):
    store_dir = make_store(
        spark, tmp_path, roads=[road("A")], predictions=[make_prediction(1)]
    )
    edits = [
        make_edit(1, "update", road_id="B", capacity=1),
        make_edit(2, "insert", **road("B")),
        make_edit(3, "delete", road_id="A"),
    ]
    edits_path = write_table(tmp_path, "road_edits", edits)
    for _ in range(2):
        store = maintenance.apply_road_edits(spark, edits_path, store_dir)
    assert_rows(
        store.read("roads").select("road_id", "capacity"), [("A", None), ("B", 700)]
    )
    rejected_df = store.read("refused_road_edits").select("edit_id", "reason")
    assert_rows(rejected_df, [(1, "not_found"), (3, "in_use")])


def test_ledger_compaction_limits_folders_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "_MAX_LEDGER_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    for edit_id in range(7):
        maintenance.add_to_ledger(
            store, "seen", create_literal_df(spark, [(edit_id,)], "edit_id long")
        )
        assert len(store.commit().folders("seen")) <= 3
    assert_rows(store.read("seen"), [(edit_id,) for edit_id in range(7)])


def test_only_unused_roads_are_retired(spark, tmp_path):
    store_dir = make_store(
        spark, tmp_path, roads=map(road, "ABC"), traffic_records=[record(1)]
    )
    deletes = [
        make_edit(edit_id, "delete", road_id=road_id)
        for edit_id, road_id in enumerate("ABZ")
    ]
    store = maintenance.retire_roads(
        spark, write_table(tmp_path, "road_edits", deletes), store_dir
    )
    assert_rows(store.read("roads").select("road_id"), [("A",), ("C",)])


def test_quarantined_uploads_keep_raw_values(spark, tmp_path):
    store_dir = make_store(spark, tmp_path, roads=[road("A")])
    uploads_path = write_table(
        tmp_path, "record_uploads", [make_upload(1, 1), make_upload(2, 1, ts="soon")]
    )
    output = maintenance.validate_uploads(
        spark, uploads_path, store_dir, str(tmp_path / "checked")
    )
    assert_rows(
        output.read("storable").select("ts", "weather_condition"), [(at(0), "Clear")]
    )
    quarantined_df = output.read("quarantine").select(
        "ts", "weather_condition", "reason"
    )
    assert_rows(quarantined_df, [("soon", None, "bad_time")])


def test_each_requested_deletion_is_reported(spark, tmp_path):
    store_dir = make_store(
        spark, tmp_path, predictions=[make_prediction(1), make_prediction(2)]
    )
    requests = [
        {"prediction_id": prediction_id, "requested_at": NOW}
        for prediction_id in (2, 2, 5, None)
    ]
    deletes_path = write_table(tmp_path, "prediction_deletes", requests)
    report_df = maintenance.delete_predictions(spark, deletes_path, store_dir).read(
        "prediction_deletions"
    )
    assert_rows(report_df, [(2, "deleted"), (5, "not_found"), (None, "not_found")])
    store = maintenance.delete_predictions(spark, deletes_path, store_dir)
    assert_rows(store.read("predictions").select("id"), [(1,)])


def test_cli_purge_keeps_row_at_retention_cutoff(spark, tmp_path, capsys):
    timestamps = [datetime(2025, 3, 10, 23, 59, 59), datetime(2025, 3, 11), None]
    predictions = [make_prediction(i, created_at=ts) for i, ts in enumerate(timestamps)]
    store_dir = make_store(spark, tmp_path, predictions=predictions)
    for expected_purged in (1, 0):
        main(
            [
                "purge_predictions",
                "--store-dir",
                store_dir,
                "--run-time",
                str(NOW),
                "--days",
                "7",
            ]
        )
        assert Store(spark, store_dir).marks["rows_purged"] == expected_purged
    current_path = Store(spark, store_dir).path("predictions")
    assert_rows(spark.read.parquet(current_path).select("id"), [(1,), (2,)])
    assert f"predictions\t{current_path}\n" in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_cli_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__, "--help"])
    assert "-dir" in capsys.readouterr().out
