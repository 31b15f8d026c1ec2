"""Jobs that publish user-facing tables: reports, the dashboard, extracts and CSV exports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from roadflow.operators import (
    browsing,
    drift,
    exploration,
    monitoring,
    profiles,
    statistics,
)
from roadflow.operators.categories import STANDARD_VOCABULARY
from roadflow.operators.cleaning import encode_level
from roadflow.operators.features import full_feature_list
from roadflow.operators.ranking import RECORD_ORDER
from roadflow.operators.requests import request_features, scorable_requests
from roadflow.plans.maintenance import stored_tables
from roadflow.plans.training import read_road_codes, read_split
from roadflow.schemas import RECORDS
from roadflow.session import run_concurrently
from roadflow.sources import layout
from roadflow.sources.datasets import read_dataset
from roadflow.sources.store import Store
from roadflow.sources.tables import read_parquet, create_literal_df

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_READ_COSTS_SCHEMA = (
    "read_kind string, files_opened long, rows_scanned long, rows_returned long, "
    "table_files long, table_rows long"
)


def _shape(readings: DataFrame) -> DataFrame:
    return readings.agg(
        count("*").alias("rows"), lit(len(readings.columns)).alias("columns")
    )


_EXPLORATION_TABLES: dict[str, Transform] = {
    "shape": _shape,
    "hourly_mean": exploration.network_hourly_mean,
    "level_count": exploration.level_distribution,
    "weekday_level": exploration.weekday_level_counts,
    "summary_statistics": statistics.describe,
    "correlations": exploration.correlations,
    "road_hour_means": exploration.road_hour_means,
    "speed_volume_density": exploration.speed_volume_density,
}


def exploration_report(
    spark: SparkSession, processed_dir: str, report_dir: str
) -> Store:
    """Publish the shape and summary statistics of the processed readings, and one table per chart.

    The input may also be plain CSV or Parquet files. Congestion levels may be codes or names.
    """
    readings = encode_level(read_dataset(spark, processed_dir, "readings"))
    output = Store(spark, report_dir)

    def write_table(name: str, transform: Transform) -> None:
        output.replace(name, transform(readings))

    run_concurrently(
        spark, *[partial(write_table, *entry) for entry in _EXPLORATION_TABLES.items()]
    )
    return output.publish()


def dashboard_refresh(spark: SparkSession, store_dir: str, dashboard_dir: str) -> Store:
    """Rebuild the dashboard tables and publish them atomically.

    Publishes ``totals``, ``congestion_summary`` and ``hourly_profile``, plus ``road_levels`` and
    ``heatmap``, which are derived from the summary and profile to avoid rescanning the records.
    """
    tables = stored_tables(Store(spark, store_dir))
    output = Store(spark, dashboard_dir)
    output.replace_all(
        {
            "totals": browsing.table_counts(tables),
            "congestion_summary": profiles.congestion_summary(tables[RECORDS.name]),
            "hourly_profile": profiles.hourly_profile(tables[RECORDS.name]),
        }
    )
    output.replace_all(
        {
            "road_levels": profiles.congestion_pivot(output.read("congestion_summary")),
            "heatmap": profiles.hourly_heatmap(output.read("hourly_profile")),
        }
    )
    return output.publish()


def export_records(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    road_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    level: str | None = None,
    limit: int = 500,
) -> Store:
    """Export the latest matching readings as ``records``, a single UTF-8 CSV file, newest first."""
    records = layout.scan(Store(spark, store_dir), RECORDS)
    filtered_df = browsing.filter_records(records, road_id, start, end, level)
    latest_df = filtered_df.orderBy([desc(name) for name in RECORD_ORDER]).limit(limit)
    output = Store(spark, export_dir)
    output.replace_as("records", latest_df, "csv")
    log.info("exported to %s", output.publish().path("records"))
    return output


def measure_read_costs(table: DataFrame, queries: Mapping[str, DataFrame]) -> DataFrame:
    """Return the file and row scan metrics of each named query, alongside the table totals."""
    spark = table.sparkSession
    costs = run_concurrently(
        spark, *[partial(layout.read_cost, df) for df in queries.values()]
    )
    table_totals = len(table.inputFiles()), table.count()
    rows = [
        (name, *cost, *table_totals) for name, cost in zip(queries, costs, strict=True)
    ]
    for row in rows:
        log.info(
            "read %s opened %d files and scanned %d rows for %d, of %d and %d", *row
        )
    return create_literal_df(spark, rows, _READ_COSTS_SCHEMA)


def read_records(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    road_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    level: str | None = None,
    ids: Sequence[int] = (),
) -> Store:
    """Extract stored readings, optionally filtered by road, time range, level or ids.

    Publishes the matching ``records`` and ``read_cost`` (how much of the table was scanned).
    """
    records = layout.scan(Store(spark, store_dir), RECORDS)
    filtered_df = browsing.filter_records(records, road_id, start, end, level, ids)
    output = Store(spark, output_dir)
    extract = {"records": filtered_df}
    output.replace_all(extract | {"read_cost": measure_read_costs(records, extract)})
    return output.publish()


def arrival_delays(
    spark: SparkSession,
    store_dir: str,
    report_dir: str,
    time_column: str = "created_at",
) -> Store:
    """Publish ``arrival_delays``: the ingestion latency of readings by weekday and hour.

    ``time_column`` selects the time to group by: ingestion (``created_at``) or event (``ts``).
    """
    records = Store(spark, store_dir).read(RECORDS.name)
    output = Store(spark, report_dir)
    output.replace("arrival_delays", monitoring.arrival_delays(records, time_column))
    return output.publish()


def feature_drift(
    spark: SparkSession, features_dir: str, requests_path: str, report_dir: str
) -> Store:
    """Publish ``feature_drift``: the drift between pending scoring requests and the training set.

    The report has one row per standard feature and can reveal a stale model before labels arrive.
    """
    split = read_split(spark, features_dir)
    pending_df = scorable_requests(
        read_parquet(spark, requests_path, "scoring_requests")
    )
    features_df = request_features(
        pending_df, read_road_codes(spark, features_dir, split.matrix)
    )
    feature_cols = full_feature_list(STANDARD_VOCABULARY)
    output = Store(spark, report_dir)
    output.replace(
        "feature_drift", drift.feature_drift(split.train, features_df, feature_cols)
    )
    return output.publish()
