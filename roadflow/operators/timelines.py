"""Per-road time series operations: gap detection, resampling and congestion episodes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from roadflow.functions.levels import HIGH, LEVELS
from roadflow.functions.times import (
    READING_INTERVAL_SECONDS,
    half_hour,
    seconds_between,
    add_slots,
)
from roadflow.operators.ordered import OrderedRows
from roadflow.operators.ranking import RECORD_ORDER


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find consecutive readings of a road that are more than half an hour apart.

    No gap fits inside a half-hour slot, so readings are first aggregated to each slot's first and
    last timestamp. That leaves at most 48 rows per road per day, regardless of reading frequency.
    """
    slot_bounds = readings.groupBy("road_id", half_hour(col("ts"))).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    window = Window.partitionBy("road_id").orderBy("first_ts")
    intervals = slot_bounds.select(
        "road_id",
        lag("last_ts").over(window).alias("gap_start"),
        col("first_ts").alias("gap_end"),
    )
    seconds = seconds_between(col("gap_start"), col("gap_end"))
    return intervals.where(seconds > READING_INTERVAL_SECONDS).withColumns(
        {
            "gap_seconds": seconds.cast("long"),
            "missed_readings": ceil(seconds.cast("double") / READING_INTERVAL_SECONDS)
            - 1,
        }
    )


def resample_readings(readings: DataFrame, max_gap_slots: int = 3) -> DataFrame:
    """Resample processed readings to half-hour slots, with one row per road and ``slot_start``.

    Each slot has the mean count and speed of its readings and their most frequent level, the
    highest on ties. Up to ``max_gap_slots`` consecutive empty slots are filled by linear
    interpolation, with a ``reading_count`` of 0 and a null level. Longer gaps produce no rows. The
    window runs over slots, so it sees at most 48 rows per road per day, regardless of reading
    frequency.
    """
    if max_gap_slots < 0:
        raise ValueError("the longest gap to bridge cannot be negative")
    measures = ("vehicle_count", "average_speed")
    level = col("congestion_level")
    level_counts = [
        struct(count_if(level == code).alias("votes"), lit(code).alias("code"))
        for code in range(len(LEVELS))
    ]
    slots = readings.groupBy("road_id", half_hour(col("ts")).alias("slot_start")).agg(
        count("*").alias("reading_count"),
        *[avg(name).alias(name) for name in measures],
        greatest(*level_counts)["code"].alias("congestion_level"),
    )
    start = col("slot_start")
    step = col("step")
    span = col("span")
    window = Window.partitionBy("road_id").orderBy(start)
    slots_to_next = (
        seconds_between(start, col("next.slot_start")) / READING_INTERVAL_SECONDS
    )
    fill_span = when(slots_to_next <= max_gap_slots + 1, slots_to_next).otherwise(1)
    grid = (
        slots.withColumn("next", lead(struct(start, *measures)).over(window))
        .withColumn("span", fill_span.cast("int"))
        .withColumn("step", explode(sequence(lit(0), span - 1)))
    )

    def interpolate(name: str) -> Column:
        delta = (col("next")[name] - col(name)) * (step / span)
        return when(step == 0, col(name)).otherwise(col(name) + delta).alias(name)

    return grid.select(
        "road_id",
        add_slots(start, step).alias("slot_start"),
        when(step == 0, col("reading_count")).otherwise(0).alias("reading_count"),
        *map(interpolate, measures),
        when(step == 0, level).alias("congestion_level"),
    )


def find_congestion_episodes(
    records: DataFrame, max_gap_seconds: int = READING_INTERVAL_SECONDS
) -> DataFrame:
    """Group each road's consecutive High records into episodes.

    An episode ends at a different level or a gap longer than ``max_gap_seconds``.
    """
    is_high = col("is_high")

    def mark_episode_start(window: WindowSpec) -> dict[str, Column]:
        gap = seconds_between(lag("ts").over(window), col("ts"))
        continues_episode = lag(is_high, 1, False).over(window) & (
            gap <= max_gap_seconds
        )
        return {"start": when(~continues_episode, struct(*RECORD_ORDER))}

    timeline = records.select(
        "id",
        "road_id",
        "ts",
        "vehicle_count",
        "average_speed",
        (col("congestion_level") == HIGH).alias("is_high"),
    )
    congested = (
        OrderedRows.of(timeline, RECORD_ORDER, key="road_id")
        .look_back(1, mark_episode_start)
        .where(is_high)
        .max_before("earlier_start", col("start"))
        .rows
    )
    first_id = coalesce("start.id", "earlier_start.id").alias("first_id")
    return congested.groupBy(first_id, "road_id").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("record_count"),
        F.max("vehicle_count").alias("peak_vehicles"),
        F.min("average_speed").alias("lowest_speed"),
    )
