"""Tests for CSV files, counter files, the store and the shared scratch directory."""

import csv
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from roadflow.queries.preparation import read_feed_files
from roadflow.schemas import DOUBLE, LONG, RAW_READINGS, STRING
from roadflow.sources import scratch
from roadflow.sources.counter_files import read_counter_files
from roadflow.sources.csv_files import FEED_HEADERS, read_csv, read_feed, write_csv
from roadflow.sources.tables import create_literal_df
from tests.builders import write_table
from tests.compare import assert_rows

# Synthetic files that are deliberately malformed.
MALFORMED_FILES = {
    "plain.csv": "timestamp,road_id,vehicle_count\n2025-01-06 08:00,A,412.0\n\nx,B\ny,C,1,2\n",
    "_hidden+one.csv": '\r\n"road_id",extra,average_speed,road_id\r\n" A,""1"" ",9,-1.5,B\r\n',
    "../up 100%.gz": 'special_events,day_of_week\nNone,"NA"\n"",3000000000\nn/a,1.5\n , 2',
    "resent.csv": "road_id,holiday_flag\nA,1\nA,1\nroad_id,holiday_flag\nlone\rreturn,0\n",
    "large.csv": "vehicle_count,road_id\n"
    + "".join(f"{n},Grésil\n" for n in range(3_000)),
    "quotes.csv": 'special_events\n"""Derby"""\n"""NA"""\n"""a"" and ""b"""\n',
    "header-only.csv": "timestamp,road_id\n",
    "empty.csv": "",
}


def typed_cell(cell, kind):
    if cell in (
        None,
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "<NA>",
        "NULL",
        "null",
        "NaN",
        "nan",
    ):
        return None
    if kind == STRING:
        return cell
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
        return None
    number = Decimal(cell)
    bound = 2**63 if kind == LONG else 2**31
    if kind == DOUBLE:
        return float(number)
    return int(number) if number == int(number) and -bound <= number < bound else None


def read_with_csv_module(file_contents):
    for name, text in file_contents.items():
        lines = [line.replace("\r", "\0") for line in re.split(r"\r?\n", text) if line]
        rows = [[cell.replace("\0", "\r") for cell in row] for row in csv.reader(lines)]
        for row in rows[1:]:
            if len(row) <= len(rows[0]):
                cells = dict(reversed(list(zip(rows[0], row, strict=False))))
                feed_values = [cells.get(header) for header in FEED_HEADERS.values()]
                yield name, *map(
                    typed_cell, feed_values, [field.dataType for field in RAW_READINGS]
                )


def test_sample_counter_files_match_csv_module_output(spark, data_dir):
    feed_files = pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()
    file_contents = {entry["file_name"]: entry["csv_text"] for entry in feed_files}
    assert_rows(read_feed_files(spark, data_dir), read_with_csv_module(file_contents))


def test_malformed_counter_files_match_csv_module_output_when_split(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 8_000)
    feed_files = [
        {"file_name": name, "csv_text": text} for name, text in MALFORMED_FILES.items()
    ]
    write_table(tmp_path, "feed_files", feed_files)
    assert_rows(
        read_feed_files(spark, str(tmp_path)), read_with_csv_module(MALFORMED_FILES)
    )


def test_lines_with_extra_fields_are_rejected_with_file_name(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(MALFORMED_FILES["plain.csv"])
    rejected_df = read_counter_files(spark, str(tmp_path)).rejected
    assert_rows(rejected_df, [("a b.csv", "y,C,1,2", "too_many_cells")])


@pytest.mark.parametrize("read", [read_feed, read_counter_files])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "None",
        "#a",
        " a, b ",
        "\\",
        '\\"',
        "a\r\nb\rc\n",
        "é🚦",
    ]
    numbers = [None, float("nan"), float("inf"), 1e-300, 0.1 + 0.2, -5.0]
    timestamps = [None, datetime(2025, 3, 9, 2, 30), datetime(2025, 1, 1, 0, 0, 0, 1)]
    rows = [(text, numbers[n % 6], timestamps[n % 3]) for n, text in enumerate(texts)]
    source_df = create_literal_df(
        spark, rows, "text string, number double, ts timestamp_ntz"
    )
    write_csv(source_df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), source_df.schema), rows)


def make_id_note_df(spark, *rows):
    return create_literal_df(spark, rows, "id long, note string").coalesce(1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        (uri,) = scratch.materialize(
            make_id_note_df(spark, (1, "a")), "notes"
        ).inputFiles()
        scratch_path = Path(uri.removeprefix("file://"))
        assert scratch_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_path.exists()
    assert not scratch_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
