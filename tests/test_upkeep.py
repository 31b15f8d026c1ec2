"""Tests for single-commit store maintenance and the storage it makes reclaimable."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadflow.plans import maintenance, upkeep
from roadflow.sources.store import Store
from tests.builders import at, make_store, make_prediction, record, road, write_table
from tests.compare import assert_rows, collect_rows
from tests.faults import Stopped, stop_after_commit, stop_before_commit
from tests.test_maintenance import NOW, make_edit, make_upload

PENDING_CHANGES = {
    "road_edits": [
        make_edit(1, "insert", **road("N")),
        make_edit(2, "delete", road_id="B"),
    ],
    "record_uploads": [make_upload(1, 1, road_id="N"), make_upload(2, 2, road_id="B")],
    "record_edits": [
        make_edit(1, "delete", record_id=2),
        make_edit(
            2, "update", record_id=3, set_fields=["vehicle_count"], vehicle_count=7
        ),
        make_edit(3, "delete", record_id=99),
    ],
    "prediction_deletes": [{"prediction_id": 1, "requested_at": NOW}],
}


def collect_store_rows(store):
    return {
        name: sorted(collect_rows(df))
        for name, df in maintenance.stored_tables(store).items()
    }


@pytest.fixture
def store_dir(spark, tmp_path):
    old_predictions = [
        make_prediction(n, created_at=at(0), suggested_action="doomed") for n in (1, 2)
    ]
    records = [record(1, congestion_level="High"), record(2, special_events="doomed")]
    seed_tables = {"roads": map(road, "AB"), "traffic_records": records}
    make_store(
        spark,
        tmp_path,
        predictions=[*old_predictions, make_prediction(3)],
        **seed_tables,
    )
    return maintenance.initialize_store(
        spark, f"{tmp_path}/own", f"{tmp_path}/seed"
    ).root


@pytest.fixture
def changes_dir(tmp_path):
    for name, rows in PENDING_CHANGES.items():
        write_table(tmp_path / "pending", name, rows)
    return str(tmp_path / "pending")


def test_maintenance_applies_steps_in_order_and_makes_deleted_data_reclaimable(
    spark, tmp_path, store_dir, changes_dir
):
    rows_before = collect_store_rows(Store(spark, store_dir))
    with stop_before_commit(), pytest.raises(Stopped):
        upkeep.maintain_store(spark, store_dir, changes_dir, NOW)
    assert collect_store_rows(Store(spark, store_dir)) == rows_before

    store = upkeep.maintain_store(spark, store_dir, changes_dir, NOW)
    assert_rows(
        store.read("upkeep_report"),
        [
            ("A", True, True, 0, 1, 1, 1, 100.0, 1, 1, 1),
            ("B", True, False, 0, 0, 0, 0, None, 0, 0, 0),
            ("N", False, True, 1, 0, 1, 0, 7.0, 0, 0, 0),
        ],
    )
    assert_rows(store.read("rejected_uploads").select("reason"), [("unknown_road",)])
    assert_rows(store.read("refused_record_edits").select("reason"), [("not_found",)])

    ignore_superseded = shutil.ignore_patterns(
        *[Path(folder).name for folder in store.marks["superseded"]]
    )
    vacuumed_dir = shutil.copytree(
        tmp_path / "own", tmp_path / "slim", ignore=ignore_superseded
    )
    assert collect_store_rows(Store(spark, str(vacuumed_dir))) == collect_store_rows(
        store
    )
    remaining_rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in vacuumed_dir.rglob("*.parquet")
    ]
    assert remaining_rows and "doomed" not in str(remaining_rows)


def test_retry_after_post_commit_failure_is_idempotent(spark, store_dir, changes_dir):
    with stop_after_commit(), pytest.raises(Stopped):
        upkeep.maintain_store(spark, store_dir, changes_dir, NOW)
    committed_store = Store(spark, store_dir)
    retried_store = upkeep.maintain_store(spark, store_dir, changes_dir, NOW)
    assert collect_store_rows(retried_store) == collect_store_rows(committed_store)
    assert retried_store.read("refused_record_edits").count() == 1


def test_reorganize_compacts_loads_without_changing_records(spark, tmp_path, store_dir):
    uploads_path = write_table(tmp_path, "record_uploads", [make_upload(1, 1)])
    loaded_store = maintenance.bulk_load_records(spark, uploads_path, store_dir, NOW)
    store = upkeep.reorganize_records(spark, store_dir)
    assert collect_store_rows(store) == collect_store_rows(loaded_store)
    assert len(store.folders("traffic_records")) == 1
    assert sorted(store.marks["superseded"]) == sorted(
        loaded_store.folders("traffic_records")
    )
