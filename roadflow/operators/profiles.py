"""Dashboard aggregates of road traffic by congestion level and time of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from roadflow.functions.levels import HIGH, LEVELS
from roadflow.functions.numbers import round_half_away
from roadflow.functions.times import HOURS_PER_DAY, day_part, weekend_flag
from roadflow.operators.browsing import filter_records


def _is_high() -> Column:
    return col("congestion_level") == HIGH


def congestion_summary(records: DataFrame) -> DataFrame:
    """Count records per road and level. Non-standard spellings count as separate levels."""
    return records.groupBy("road_id", "congestion_level").agg(
        count("*").alias("record_count")
    )


def congestion_pivot(summary: DataFrame) -> DataFrame:
    """Pivot :func:`congestion_summary` to one row per road.

    Unrecognised levels are counted in ``other_records``.
    """
    level = col("congestion_level")
    conditions = {name.lower(): level == name for name in LEVELS} | {
        "other": ~level.isin(*LEVELS)
    }
    return summary.groupBy("road_id").agg(
        *[
            F.sum(when(condition, col("record_count")).otherwise(0)).alias(
                f"{name}_records"
            )
            for name, condition in conditions.items()
        ]
    )


def hourly_totals(records: DataFrame) -> DataFrame:
    """Compute counts and means (to one decimal) per road and hour of day. Supports streaming."""
    return records.groupBy("road_id", F.hour("ts").alias("hour_of_day")).agg(
        count("*").alias("record_count"),
        count_if(_is_high()).alias("high_records"),
        round_half_away(avg("vehicle_count"), 1).alias("avg_vehicles"),
        round_half_away(avg("average_speed"), 1).alias("avg_speed"),
    )


def hourly_profile(records: DataFrame, road_id: str | None = None) -> DataFrame:
    """Compute mean vehicle count and speed by hour of day, for one road or every road."""
    return hourly_totals(filter_records(records, road_id)).drop(
        "record_count", "high_records"
    )


def pivot_by_hour(hourly: DataFrame, value: str) -> DataFrame:
    """Pivot ``value`` into columns ``h00`` to ``h23``, one row per road; missing hours are null."""
    hours = list(range(HOURS_PER_DAY))
    pivoted = hourly.groupBy("road_id").pivot("hour_of_day", hours).max(value)
    return pivoted.toDF("road_id", *[f"h{hour:02d}" for hour in hours])


def hourly_heatmap(profile: DataFrame) -> DataFrame:
    """Pivot the mean counts of :func:`hourly_profile` by hour, filling empty cells with 0."""
    return pivot_by_hour(profile, "avg_vehicles").fillna(0.0)


def day_part_profile(records: DataFrame) -> DataFrame:
    """Aggregate each road's traffic by the four day parts, split into weekdays and weekends."""
    ts = col("ts")
    group_by = [
        "road_id",
        weekend_flag(ts).alias("weekend_flag"),
        day_part(ts).alias("day_part"),
    ]
    return records.groupBy(group_by).agg(
        count("*").alias("record_count"),
        avg("vehicle_count").alias("avg_vehicles"),
        avg("average_speed").alias("avg_speed"),
        avg(_is_high().cast("int")).alias("high_share"),
    )


def approx_roads_per_level(records: DataFrame, lg_sketch_size: int = 14) -> DataFrame:
    """Estimate the daily distinct road count, overall (``Any``) and per congestion level.

    Each record is added to one theta sketch, and a day's sketches are merged for ``Any``. A merged
    sketch keeps the smallest hashes, so duplicates and row order do not affect its estimate. At the
    default size it is exact up to 16,384 roads, and beyond that has a standard error below 1%.
    """
    level = col("congestion_level")
    sketches = records.groupBy(
        col("ts").cast("date").alias("traffic_date"),
        when(level.isin(*LEVELS), level).alias("congestion_level"),
    ).agg(
        count("*").alias("records"),
        # Hash the id because sketches ignore empty strings.
        theta_sketch_agg(xxhash64("road_id"), lg_sketch_size).alias("roads"),
    )
    level_name = explode(array_compact(array(lit("Any"), level)))
    return (
        sketches.withColumn("level_name", level_name)
        .groupBy("traffic_date", "level_name")
        .agg(
            F.sum("records").alias("record_count"),
            theta_sketch_estimate(theta_union_agg("roads", lg_sketch_size)).alias(
                "road_count"
            ),
        )
    )
