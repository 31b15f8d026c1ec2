"""Tests that a single large CSV file is read in parallel, with or without multiline fields."""

import csv
import random

import pytest

from roadflow.sources.csv_files import read_csv_as_strings
from roadflow.sources.csv_records import read_multiline_records
from roadflow.sources.datasets import read_dataset
from roadflow.sources.store import Store
from tests.compare import assert_rows, get_executed_plan, collect_rows

# Synthetic field fragments that make record boundaries hard to detect.
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    '\n7,"x",1.5\n',
    "\n\n",
    "\\",
]


@pytest.fixture(autouse=True)
def small_splits(setting):
    setting("spark.sql.files.maxPartitionBytes", 2_000)
    setting("spark.sql.files.openCostInBytes", 0)


def write_file(path, rows, line_end="\n", header=("number", "note", "load")):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([header, *rows])
    return str(path)


def test_csv_with_single_line_records_is_split_without_shuffle(spark, tmp_path):
    rows = [(number, f'a "{number}", b', number / 4) for number in range(1_000)]
    result_df = read_dataset(
        spark, write_file(tmp_path / "large.csv", rows), "notes", once=True
    )
    assert result_df.rdd.getNumPartitions() > 10
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_rows(result_df) == rows


def test_single_file_table_is_read_into_multiple_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace_as("numbers", spark.range(5_000, numPartitions=1), "csv")
    result_df = store.publish().read("numbers")
    assert (len(result_df.inputFiles()), result_df.count()) == (1, 5_000)
    assert result_df.rdd.getNumPartitions() > 10


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_splits(
    spark, tmp_path, tiny_blocks, line_end
):
    rng = random.Random(0)
    notes = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(600)
    ]
    notes[300] = "longer than several splits\n" * 300
    rows = [(number, note, number / 4) for number, note in enumerate(notes)]
    path = write_file(tmp_path / "large.csv", rows, line_end)
    assert (
        read_multiline_records(spark, path).select("place.split").distinct().count() > 5
    )
    result_df = read_dataset(spark, path, "notes", once=True)
    assert result_df.dtypes == [
        ("number", "int"),
        ("note", "string"),
        ("load", "double"),
    ]
    assert collect_rows(result_df) == rows


def test_header_is_dropped_and_validated_for_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nx,y\n1,"a\nb"\n\n')
    (tmp_path / "b.csv").write_text('x,y\n2,""\n3,')
    result_df = read_csv_as_strings(spark, str(tmp_path), "notes", multiline=True)
    assert_rows(result_df, [("1", "a\nb"), ("2", ""), ("3", None)])
    (tmp_path / "c.csv").write_text("y,x\n4,5\n")
    with pytest.raises(ValueError, match="header"):
        read_csv_as_strings(spark, str(tmp_path), "notes", multiline=True)


def test_quotes_in_unquoted_fields_are_read_literally(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n5",plain\n6","a\nb"\n7,8"\n')
    result_df = read_csv_as_strings(spark, str(tmp_path), "notes", multiline=True)
    assert_rows(result_df, [('5"', "plain"), ('6"', "a\nb"), ("7", '8"')])
