"""Exploratory data analysis queries on the processed readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad

from roadflow.operators import exploration, statistics, timelines
from roadflow.plans import reports
from roadflow.queries.inputs import processed, create_processed_dir
from roadflow.sources.scratch import new_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exploratory report and return its key metrics, one per row."""
    processed_dir = create_processed_dir(spark, data_dir)
    output_dir = new_path(spark, "exploration")
    report = reports.exploration_report(spark, processed_dir, output_dir)
    section_columns = {
        "shape": (lit("readings"), lit("rows"), "rows"),
        "hourly_mean": (
            lpad("hour_of_day", 2, "0"),
            lit("vehicle_count"),
            "avg_vehicles",
        ),
        "level_count": ("level_name", lit("rows"), "reading_count"),
        "weekday_level": ("day_name", "level_name", "reading_count"),
    }
    sections = [
        report.read(name).select(
            lit(name), row_key, column_key, col(metric).cast("double")
        )
        for name, (row_key, column_key, metric) in section_columns.items()
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section", "row_key", "column_key", "figure"
    )


def network_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vehicle count by hour of day across all roads."""
    return exploration.network_hourly_mean(processed(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by congestion level."""
    return exploration.level_distribution(processed(spark, data_dir))


def weekday_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by day of week and congestion level."""
    return exploration.weekday_level_counts(processed(spark, data_dir))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the timestamp and every numeric column."""
    return statistics.describe(processed(spark, data_dir))


def approx_road_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vehicle count and speed quartiles, per road and network-wide."""
    return statistics.approx_road_quartiles(processed(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of count, speed, congestion level, holiday flag and weekday."""
    return exploration.correlations(processed(spark, data_dir))


def speed_volume_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of speed and vehicle count for each congestion level."""
    return exploration.speed_volume_density(processed(spark, data_dir))


def road_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vehicle count per road, pivoted by hour of day."""
    return exploration.road_hour_means(processed(spark, data_dir))


def weather_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic for each weather and event pair with the baseline for the road and hour."""
    return exploration.weather_event_impact(processed(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each road's half-hourly readings."""
    return timelines.find_reading_gaps(processed(spark, data_dir))
