"""Block-wise windows must match a sequential scan of each sorted group for any block boundaries."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from roadflow.operators.ordered import MIN_BLOCK_ROWS_SETTING, OrderedRows
from roadflow.operators.ranking import latest_n_per_group
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows

SCHEMA = "key string, position long, value long"


def make_skewed_rows(num_rows, non_null_fraction=1.0):
    rng = Random(num_rows)
    return [
        (
            rng.choice(["hot", "hot", "warm", f"cold{position % 40}"]),
            position,
            rng.randrange(-50, 50) if rng.random() < non_null_fraction else None,
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]


def compute_expected_rows(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        preceding = []
        for row_number, row in enumerate(group, start=1):
            yield *row, preceding[-12:], row_number, sum(preceding), max(
                preceding, default=None
            )
            if row[2] is not None:
                preceding.append(row[2])


@pytest.mark.parametrize("place", [1, 137, 400])
def test_at_returns_row_by_global_row_number(spark, tiny_blocks, place):
    rows = make_skewed_rows(400)
    ordered = OrderedRows.of(
        create_literal_df(spark, rows, SCHEMA), ["key", "position"]
    )
    assert_rows(ordered.at(place), [sorted(rows)[place - 1]])


def test_hot_key_with_tied_timestamps_is_split_across_blocks(spark, setting):
    setting(MIN_BLOCK_ROWS_SETTING, 1_000)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(90_000).withColumns({"key": key, "ts": lit(0)})
    windowed = OrderedRows.of(df, ["ts", "id"], key="key").look_back(
        1, lambda window: {"place_in_window": F.row_number().over(window)}
    )
    row_count, max_window_size = windowed.rows.agg(
        count("*"), F.max("place_in_window")
    ).first()
    assert row_count == 90_000
    assert max_window_size < 6_000


def test_latest_n_per_group_is_unchanged_above_group_limit_threshold(
    spark, setting, tiny_blocks
):
    df = create_literal_df(spark, make_skewed_rows(300), SCHEMA)
    expected = latest_n_per_group(df, "key", ["position"], 20).collect()
    setting("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    assert_rows(latest_n_per_group(df, "key", ["position"], 20), expected)
