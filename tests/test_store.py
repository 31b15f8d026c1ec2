"""Tests that store commits are atomic, reads have no side effects, and no data is lost."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from roadflow.sources import files
from roadflow.sources.store import Store
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows, collect_rows
from tests.faults import Stopped


def make_notes_df(spark, *texts):
    return create_literal_df(
        spark, [(text,) for text in texts], "note string"
    ).coalesce(1)


def read_notes_from_disk(*folders):
    paths = [
        file
        for folder in folders
        for file in Path(urlparse(str(folder)).path).rglob("*.parquet")
    ]
    return sorted(
        note for file in paths for note in pq.read_table(file)["note"].to_pylist()
    )


def stage_table_pair(spark, store_dir, text):
    store = Store(spark, str(store_dir))
    store.replace_all(
        {"left": make_notes_df(spark, text), "right": make_notes_df(spark, text)}
    )
    return store


def read_table_pair(spark, store_dir):
    store = Store(spark, str(store_dir))
    return [
        note for name in ("left", "right") for (note,) in collect_rows(store.read(name))
    ]


def test_changes_are_invisible_until_committed(spark, tmp_path):
    store_dir = str(tmp_path / "a folder é")
    store = Store(spark, store_dir)
    store.replace("notes", make_notes_df(spark, "old"))
    store.commit()
    store.append("notes", make_notes_df(spark, "new"))
    store.replace("other", make_notes_df(spark))
    assert Store(spark, store_dir).names() == ["notes"]
    assert_rows(Store(spark, store_dir).read("notes"), [("old",)])
    store.commit()
    assert_rows(Store(spark, store_dir).read("notes"), [("old",), ("new",)])


def test_second_concurrent_writer_fails(spark, tmp_path):
    first = stage_table_pair(spark, tmp_path, "first")
    second = stage_table_pair(spark, tmp_path, "second")
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert read_table_pair(spark, tmp_path) == ["first"] * 2


def test_existing_query_reads_old_snapshot_after_table_is_replaced(spark, tmp_path):
    store = stage_table_pair(spark, tmp_path, "old").commit()
    snapshot_df = store.read("left")
    store.replace("left", make_notes_df(spark, "new"))
    store.commit()
    assert_rows(snapshot_df, [("old",)])


def test_read_during_commit_sees_consistent_snapshot_without_side_effects(
    spark, tmp_path, monkeypatch
):
    stage_table_pair(spark, tmp_path, "old").publish()
    store = stage_table_pair(spark, tmp_path, "new")
    rename = files.publish
    snapshots = []

    def read_then_rename(*args):
        paths_before = set(tmp_path.rglob("*"))
        snapshots.append(read_table_pair(spark, tmp_path))
        assert set(tmp_path.rglob("*")) == paths_before
        rename(*args)

    monkeypatch.setattr(files, "publish", read_then_rename)
    store.publish()
    assert snapshots == [["old"] * 2] + [["new"] * 2] * 4
    assert read_notes_from_disk(tmp_path / "left", tmp_path / "right") == ["new"] * 2


@pytest.mark.parametrize("renames", range(5))
def test_failure_at_any_rename_keeps_store_consistent_and_rerun_repairs_published_folders(
    spark, tmp_path, monkeypatch, renames
):
    stage_table_pair(spark, tmp_path, "old").publish()
    store = stage_table_pair(spark, tmp_path, "new")
    rename = files.publish
    remaining = iter(range(renames))

    def rename_or_fail(*args):
        if next(remaining, None) is None:
            raise Stopped
        rename(*args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "publish", rename_or_fail)
        store.publish()
    assert read_table_pair(spark, tmp_path) == ["new" if renames else "old"] * 2
    stage_table_pair(spark, tmp_path, "again").publish()
    assert read_notes_from_disk(tmp_path / "left", tmp_path / "right") == ["again"] * 2


def test_writer_deletes_own_superseded_versions_and_reports_others(spark, tmp_path):
    store = Store(spark, stage_table_pair(spark, tmp_path, "a").commit().root)
    for text in "wxyz":
        store.replace("left", make_notes_df(spark, text))
        store.commit()
    assert read_notes_from_disk(tmp_path) == ["a", "a", "y", "z"]
    assert read_notes_from_disk(*store.superseded()) == ["a"]
    superseded = Store(spark, store.root).superseded()
    assert read_notes_from_disk(*superseded) == ["a", "y"]
    assert min(superseded.values()) > 0
    assert len({path.stat().st_size for path in tmp_path.glob("_commits/*.json")}) == 1


def test_attached_files_are_never_modified_or_listed_as_superseded(spark, tmp_path):
    df = create_literal_df(spark, [(1, "a"), (2, "b")], "id long, note string")
    external_dir = str(tmp_path / "outside")
    store = Store(spark, str(tmp_path / "store"))
    df.write.partitionBy("note").parquet(external_dir)
    store.attach("notes", external_dir, df.schema)
    store.append("notes", create_literal_df(spark, [(3, "c")], df.schema))
    store.commit().replace("notes", store.read("notes").where("id > 1"))
    assert_rows(store.publish().read("notes"), [(2, "b"), (3, "c")])
    assert_rows(spark.read.parquet(external_dir), [(1, "a"), (2, "b")])
    assert not any(
        "outside" in folder for folder in Store(spark, store.root).superseded()
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="matrix not found"):
        Store(spark, str(tmp_path)).read("matrix")
