"""Dashboard and lookup queries over the stored tables and detour routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.operators import browsing, detours, profiles, timelines
from roadflow.plans import reports
from roadflow.queries.inputs import create_partitioned_records, shallow_clone_store
from roadflow.schemas import DAY_COLUMN, RECORDS, STORED_TABLES
from roadflow.sources.scratch import new_path
from roadflow.sources.tables import load


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "traffic_records")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard and join each road's record counts per level to its heatmap row."""
    store_dir = shallow_clone_store(spark, data_dir, *STORED_TABLES)
    dashboard = reports.dashboard_refresh(
        spark, store_dir, new_path(spark, "dashboard")
    )
    return dashboard.read("road_levels").join(dashboard.read("heatmap"), "road_id")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three stored tables."""
    return browsing.table_counts(
        {t.name: load(spark, data_dir, t.name) for t in STORED_TABLES}
    )


def congestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored readings by road and congestion level."""
    return profiles.congestion_summary(_records(spark, data_dir))


def congestion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading counts per road, pivoted by congestion level."""
    return profiles.congestion_pivot(congestion_summary(spark, data_dir))


def hourly_profile(
    spark: SparkSession, data_dir: str, road_id: str | None = None
) -> DataFrame:
    """Return traffic volume and speed by road and hour of day."""
    return profiles.hourly_profile(_records(spark, data_dir), road_id)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vehicle count per road, pivoted by hour."""
    return profiles.hourly_heatmap(hourly_profile(spark, data_dir))


def day_part_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each road's traffic into four day parts, split by weekday and weekend."""
    return profiles.day_part_profile(_records(spark, data_dir))


def approx_roads_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting roads per day, overall and per level."""
    return profiles.approx_roads_per_level(_records(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and severity of each run of consecutive High readings on a road."""
    return timelines.find_congestion_episodes(_records(spark, data_dir))


def filter_records(
    spark: SparkSession,
    data_dir: str,
    road_id: str | None = "KD7",
    start: browsing.TimeBound = "2025-01-06 00:00:00",
    end: browsing.TimeBound = "2025-02-03",
    level: str | None = "High",
) -> DataFrame:
    """Filter readings by road, time range and level (default: High readings on the trunk road)."""
    return browsing.filter_records(
        create_partitioned_records(spark, data_dir), road_id, start, end, level
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 latest stored readings."""
    return browsing.latest_readings(_records(spark, data_dir))


def export_records(
    spark: SparkSession, data_dir: str, level: str | None = "High", limit: int = 500
) -> DataFrame:
    """Export the latest stored readings at a congestion level to CSV and read them back."""
    store_dir = shallow_clone_store(spark, data_dir, RECORDS)
    export_dir = new_path(spark, "export")
    exported = reports.export_records(
        spark, store_dir, export_dir, level=level, limit=limit
    )
    return browsing.latest_readings(exported.read("records"), limit)


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored readings referenced by pending edits, enriched with road details."""
    keys = load(spark, data_dir, "record_edits").select(col("record_id").alias("id"))
    matched_df = browsing.lookup_by_key(
        create_partitioned_records(spark, data_dir).drop(DAY_COLUMN), keys
    )
    return browsing.with_road_details(matched_df, load(spark, data_dir, "roads"))


def list_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roads, numbered in id order."""
    return browsing.list_roads(load(spark, data_dir, "roads"))


def orphan_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road ids referenced by the store or its inputs but missing from the roads table."""
    names = (
        "raw_readings",
        "record_uploads",
        "scoring_requests",
        "traffic_records",
        "predictions",
    )
    tables = {name: load(spark, data_dir, name) for name in names}
    return browsing.find_orphan_roads(tables, load(spark, data_dir, "roads"))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently logged predictions."""
    return browsing.latest_predictions(load(spark, data_dir, "predictions"))


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently logged predictions, network-wide and per road."""
    return browsing.prediction_history(load(spark, data_dir, "predictions"))


def predicted_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level distribution of the 50 latest predictions, network-wide and per road."""
    return browsing.predicted_level_share(load(spark, data_dir, "predictions"))


def route_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route advice based on each road's latest level, including a detour if it is High."""
    routes = load(spark, data_dir, "alternate_routes")
    return detours.route_advice(_records(spark, data_dir), routes)


def detour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first currently uncongested road in each road's detour chain."""
    routes = load(spark, data_dir, "alternate_routes")
    return detours.detour_search(routes, _records(spark, data_dir))


def detour_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the endpoint of each road's detour chain and detect cycles."""
    return detours.detour_loops(load(spark, data_dir, "alternate_routes"))
