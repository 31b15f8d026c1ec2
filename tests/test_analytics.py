"""Tests for analytics metrics, approximate aggregates, record filters, exports and reports."""

from collections import defaultdict
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from roadflow.operators import browsing, profiles, statistics
from roadflow.operators.cleaning import decode_level
from roadflow.plans import reports
from roadflow.queries import analytics, exploration, exploration_sql
from roadflow.queries.inputs import processed
from roadflow.sources.store import Store
from roadflow.sources.tables import load, create_literal_df
from tests.builders import at, make_store, record, table
from tests.compare import assert_matches_sql, assert_rows


def test_correlation_skips_nulls_pairwise_and_is_null_for_constant_column(spark):
    values = [(1, 9, 0.1), (2, 7, 0.1), (3, 5, 0.1), (50, None, 0.1)]
    df = create_literal_df(spark, values, "a long, b long, flat double")
    matrix_df = statistics.correlation_matrix(df, ["a", "b", "flat", "absent"])
    expected = [("a", "a", 1.0), ("a", "b", -1.0), ("a", "flat", None)]
    assert_rows(matrix_df.where("column_a = 'a'"), expected)


def test_approx_quartiles_have_rank_error_within_one_percent(spark, data_dir, odd_dir):
    for input_dir in (data_dir, odd_dir):
        groups = defaultdict(list)
        for reading in processed(spark, input_dir).collect():
            for name in ("vehicle_count", "average_speed"):
                groups["road", reading.road_id, name].append(reading[name])
                groups["all", "*", name].append(reading[name])
        estimates = exploration.approx_road_quartiles(spark, input_dir).collect()
        sizes = [(*group, len(values)) for group, values in groups.items()]
        assert sorted(row[:4] for row in estimates) == sorted(sizes)
        for row in estimates:
            values = groups[row[:3]]
            for name, quantile in statistics.QUARTILES.items():
                assert row[name] in values
                assert (
                    sum(v < row[name] for v in values)
                    <= (quantile + 0.01) * len(values) + 1
                )
                assert (
                    sum(v <= row[name] for v in values)
                    >= (quantile - 0.01) * len(values) - 1
                )


def test_approx_road_count_is_exact_at_low_cardinality(spark, odd_dir):
    groups = defaultdict(list)
    for row in load(spark, odd_dir, "traffic_records").collect():
        for level in {"Any"} | ({row.congestion_level} & {"Low", "Medium", "High"}):
            groups[row.ts.date(), level].append(row.road_id)
    expected = [(*key, len(roads), len(set(roads))) for key, roads in groups.items()]
    assert_rows(analytics.approx_roads_per_level(spark, odd_dir), expected)


def test_approx_road_count_is_within_five_percent_and_ignores_duplicates(spark):
    df = spark.range(300_000).select(
        (col("id") % 100_000).cast("string").alias("road_id"),
        lit("2025-01-06 08:00").cast("timestamp_ntz").alias("ts"),
        when(col("id") % 4 == 0, "High").otherwise("stray").alias("congestion_level"),
    )
    estimates = profiles.approx_roads_per_level(df).collect()
    road_counts = {row.level_name: row.road_count for row in estimates}
    assert road_counts == pytest.approx({"Any": 100_000, "High": 25_000}, rel=0.05)
    with_duplicates = profiles.approx_roads_per_level(
        df.union(df).repartition(3)
    ).collect()
    assert {row.level_name: row.road_count for row in with_duplicates} == road_counts


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"road_id": "", "start": "", "end": None, "level": ""}, [0, 47, 48, 49]),
        ({"end": "2025-01-07"}, [0, 47]),
        ({"end": date(2025, 1, 7)}, [0, 47]),
        ({"end": "2025-01-07 00:00:00"}, [0, 47, 48]),
        ({"start": at(48)}, [48, 49]),
        ({"road_id": "a"}, []),
    ],
)
def test_filter_bounds(spark, arguments, expected):
    records_df = table(spark, "traffic_records", [record(n) for n in (0, 47, 48, 49)])
    filtered_rows = browsing.filter_records(records_df, **arguments).collect()
    assert sorted(row.id for row in filtered_rows) == expected


def test_export_writes_single_file_with_latest_record_first(spark, tmp_path):
    store = make_store(
        spark, tmp_path, traffic_records=[record(n) for n in (2, 9, 4, 7)]
    )
    reports.export_records(spark, store, str(tmp_path / "export"))
    export = reports.export_records(
        spark, store, str(tmp_path / "export"), end=str(at(7)), limit=2
    )
    export_dir = export.path("records")
    (path,) = Path(export_dir.removeprefix("file:")).glob("*.csv")
    assert [line.split(",")[0] for line in path.read_text().splitlines()] == [
        "id",
        "7",
        "4",
    ]


def test_exploration_report_accepts_decoded_level_names(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path / "processed"))
    store.replace_as("readings", decode_level(processed(spark, odd_dir)), "csv")
    report = reports.exploration_report(
        spark, store.commit().root, str(tmp_path / "report")
    )
    reference_queries = {
        "summary_statistics": exploration_sql.DESCRIBE_READINGS,
        "correlations": exploration_sql.CORRELATION_MATRIX,
        "road_hour_means": exploration_sql.ROAD_HOUR_MEANS,
        "speed_volume_density": exploration_sql.SPEED_VOLUME_DENSITY,
    }
    for name, sql in reference_queries.items():
        assert_matches_sql(report.read(name), sql, odd_dir)
