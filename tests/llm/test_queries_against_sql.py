"""Test that corpus queries with a SQL equivalent exactly match its result in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from roadflow.llm import queries, queries_sql
from tests.compare import assert_rows, collect_rows


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows(result, collect_rows(expected))
