"""Aggregations for the exploratory charts. All take processed readings with encoded levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    lit,
    pmod,
    try_divide,
    weekday,
    when,
)

from roadflow.functions.levels import HIGH, LEVELS, level_name
from roadflow.functions.times import DAY_NAMES, day_name
from roadflow.operators import statistics
from roadflow.operators.profiles import pivot_by_hour
from roadflow.sources.tables import create_literal_df

CORRELATION_COLUMNS = (
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "holiday_flag",
    "day_of_week",
)


def _level_name() -> Column:
    return level_name(col("congestion_level")).alias("level_name")


def _reading_count() -> Column:
    return count("*").alias("reading_count")


def network_hourly_mean(readings: DataFrame) -> DataFrame:
    """Compute the mean vehicle count by hour of day across all roads."""
    by_hour = readings.groupBy(hour("ts").alias("hour_of_day"))
    return by_hour.agg(avg("vehicle_count").alias("avg_vehicles"))


def level_distribution(readings: DataFrame) -> DataFrame:
    """Count readings per level, most frequent first."""
    counts = readings.groupBy(_level_name()).agg(_reading_count())
    return counts.orderBy(desc("reading_count"), "level_name")


def weekday_level_counts(readings: DataFrame) -> DataFrame:
    """Count readings per weekday and level: 0 for a missing level, null for a weekday with no data."""
    grouped = readings.groupBy(day_name(weekday("ts")).alias("day_name"), _level_name())
    combinations = [(day, level) for day in DAY_NAMES for level in LEVELS]
    grid = create_literal_df(
        readings.sparkSession, combinations, "day_name string, level_name string"
    )
    day_has_readings = count("reading_count").over(Window.partitionBy("day_name")) > 0
    return grid.join(grouped.agg(_reading_count()), grid.columns, "left").withColumn(
        "reading_count", when(day_has_readings, coalesce("reading_count", lit(0)))
    )


def road_hour_means(readings: DataFrame) -> DataFrame:
    """Pivot each road's unrounded mean vehicle count by hour. Hours without readings are null."""
    by_hour = readings.groupBy("road_id", hour("ts").alias("hour_of_day"))
    return pivot_by_hour(by_hour.agg(avg("vehicle_count").alias("mean")), "mean")


def correlations(readings: DataFrame) -> DataFrame:
    """Compute the correlation matrix of vehicle count, speed, level, holiday flag and weekday."""
    # There are no nulls; fillna tells the optimizer so, letting all pairs share column aggregates.
    return statistics.correlation_matrix(readings.fillna(0), CORRELATION_COLUMNS)


def speed_volume_density(
    readings: DataFrame, count_step: int = 50, speed_step: int = 5
) -> DataFrame:
    """Compute a 2D histogram of speed against vehicle count for each level."""

    def lower_edge(name: str, bin_width: int) -> Column:
        return (col(name) - pmod(name, bin_width)).cast("long")

    return readings.groupBy(
        _level_name(),
        lower_edge("vehicle_count", count_step).alias("count_from"),
        lower_edge("average_speed", speed_step).alias("speed_from"),
    ).agg(_reading_count())


def weather_event_impact(readings: DataFrame) -> DataFrame:
    """Compare vehicle count and speed for each weather and event with the road's hourly baseline.

    Readings are pre-aggregated, so the baseline window covers only a few rows per road and hour.
    """
    condition_columns = ["weather_condition", "special_events"]
    aggregated_df = readings.groupBy(
        "road_id", hour("ts").alias("hour_of_day"), *condition_columns
    ).agg(
        count("*").alias("readings"),
        count_if(col("congestion_level") == LEVELS.index(HIGH)).alias("high"),
        F.sum(col("vehicle_count").cast("double")).alias("count"),
        F.sum("average_speed").alias("speed"),
    )
    window = Window.partitionBy("road_id", "hour_of_day")
    weight = col("readings") / F.sum("readings").over(window)
    baselines = {
        f"usual_{name}": F.sum(name).over(window) * weight
        for name in ("count", "speed")
    }
    return (
        aggregated_df.withColumns(baselines)
        .groupBy(condition_columns)
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("high") / F.sum("readings")).alias("high_share"),
            try_divide(F.sum("count"), F.sum("usual_count")).alias("count_ratio"),
            try_divide(F.sum("speed"), F.sum("usual_speed")).alias("speed_ratio"),
        )
    )
