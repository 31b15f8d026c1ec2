"""Helpers for order-insensitive result comparison and running SQL over Parquet tables."""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(row: Sequence[object]) -> tuple[str, str]:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    )


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence[object]]
) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"[{format_type(dtype.value_type)}]"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in schema]


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema), (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by file scans in an adaptive query's last execution."""

    def sum_scan_rows(node: JavaObject) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def started_queries() -> Iterator[list[StreamingQuery]]:
    """Capture the streaming queries started inside this context, in start order."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture(writer: DataStreamWriter) -> StreamingQuery:
        queries.append(original_start(writer))
        return queries[-1]

    with patch.object(DataStreamWriter, "start", start_and_capture):
        yield queries


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 180) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get there in time"
        time.sleep(0.1)
