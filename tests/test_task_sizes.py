"""Tests that cleaning scales by adding tasks rather than growing them, with unchanged results."""

import re

import pytest

from roadflow.operators.partitions import TASK_ROWS_SETTING
from roadflow.queries import inputs, preparation, preparation_sql
from roadflow.sources.tables import load
from tests.compare import assert_matches_sql, get_executed_plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (preparation.cleaning_audit, preparation_sql.CLEANING_AUDIT),
        (inputs.processed, preparation_sql.PREPARE_READINGS),
    ],
    ids=["audit", "processed"],
)
def test_readings_are_repartitioned_before_aggregation(
    spark, odd_dir, setting, query, sql
):
    setting(TASK_ROWS_SETTING, load(spark, odd_dir, "raw_readings").count() // 11)
    result_df = query(spark, odd_dir)
    _, _, pre_shuffle_plan = get_executed_plan(result_df).rpartition("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", pre_shuffle_plan)[1]) >= 11
    assert_matches_sql(result_df, sql, odd_dir)
