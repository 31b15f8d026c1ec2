"""Traffic forecasts from each road's time-of-day profile, with no need for recent readings.

A *period* is a half-hour of either a working day or a non-working day (weekend or holiday). One
aggregation reduces the history to at most 96 periods per road, so later stages are not skewed by
busy roads. A road with only a few hours of readings has mostly empty periods; these fall back to
the network-wide daily profile, scaled to the road.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    hour,
    lit,
    map_from_entries,
    minute,
    sequence,
    struct,
    try_element_at,
)

from roadflow.functions.levels import LEVELS, PROBABILITY_COLUMNS, level_name
from roadflow.functions.numbers import ratio_or_zero
from roadflow.functions.times import (
    SLOTS_PER_DAY,
    add_slots,
    time_literal,
    weekend_flag,
)
from roadflow.models.classifiers import prediction_columns
from roadflow.operators.features import LABEL, with_holiday_flag
from roadflow.sources.scratch import materialize

_NUM_PERIODS = 2 * SLOTS_PER_DAY

# Weight of the prior, in pseudo-readings added to a road's observed readings.
_COUNT_PRIOR_WEIGHT = 10
_LEVEL_PRIOR_WEIGHT = 2

# Periods pool their level counts if their loads differ by at most this percentage of the mean load.
_SIMILAR_LOAD = 8


def _with_period(df: DataFrame, holidays: DataFrame) -> DataFrame:
    ts = col("ts")
    is_non_working = greatest(weekend_flag(ts), col("holiday_flag"))
    period = (
        is_non_working * SLOTS_PER_DAY + hour(ts) * 2 + (minute(ts) >= 30).cast("int")
    )
    return with_holiday_flag(df, holidays).withColumn("period", period)


def _period_totals(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Aggregate ``readings``, ``vehicles`` and level counts for all 96 periods of each road."""
    aggs = {
        "readings": F.count("*"),
        "vehicles": F.sum(col("vehicle_count").cast("double")),
        **{level: count_if(col(LABEL) == code) for code, level in enumerate(LEVELS)},
    }
    by_period = _with_period(history, holidays).groupBy("road_id", "period")
    observed_df = by_period.agg(
        struct([agg.alias(n) for n, agg in aggs.items()]).alias("totals")
    )
    roads_df = observed_df.groupBy("road_id").agg(
        map_from_entries(collect_list(struct("period", "totals"))).alias("seen"),
        (F.sum("totals.vehicles") / F.sum("totals.readings")).alias("road_mean"),
    )
    periods_df = roads_df.withColumn(
        "period", explode(sequence(lit(0), lit(_NUM_PERIODS - 1)))
    )
    totals_df = periods_df.withColumn("totals", try_element_at("seen", "period"))
    return totals_df.select("road_id", "period", "road_mean", "totals.*").fillna(
        0, list(aggs)
    )


def _smoothed_mean(
    total: Column, count: Column, prior: Column | float, weight: int
) -> Column:
    """Return the mean shrunk towards ``prior``, which counts as ``weight`` observations."""
    return (total + weight * prior) / (count + weight)


def _build_network_profile(totals_df: DataFrame) -> DataFrame:
    """Compute each period's ``load`` relative to the road means, and its level ``shares``."""
    count = F.sum("readings")
    load = ratio_or_zero(F.sum("vehicles"), F.sum(col("readings") * col("road_mean")))
    shares = [
        _smoothed_mean(F.sum(level), count, 1 / len(LEVELS), 1) for level in LEVELS
    ]
    return totals_df.groupBy("period").agg(
        _smoothed_mean(load * count, count, 1.0, 1).alias("load"),
        array(shares).alias("shares"),
    )


def build_traffic_profile(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Estimate ``predicted_count`` and level probabilities (``chances``) per road and ``period``.

    Roads become congested at different counts, so the probabilities come from the road's own
    readings in periods of similar load.
    """
    totals_df = materialize(_period_totals(history, holidays), "period-totals")
    road_window = Window.partitionBy("road_id")
    load = col("load")
    by_load = road_window.orderBy(F.round(100 * load).cast("long"))
    load_window = by_load.rangeBetween(-_SIMILAR_LOAD, _SIMILAR_LOAD)
    scale = F.sum("vehicles").over(road_window) / F.sum(col("readings") * load).over(
        road_window
    )
    count = _smoothed_mean(
        col("vehicles"), col("readings"), scale * load, _COUNT_PRIOR_WEIGHT
    )
    pooled_count = F.sum("readings").over(load_window)
    probs = [
        _smoothed_mean(
            F.sum(level).over(load_window),
            pooled_count,
            col("shares")[code],
            _LEVEL_PRIOR_WEIGHT,
        )
        for code, level in enumerate(LEVELS)
    ]
    return totals_df.join(
        broadcast(_build_network_profile(totals_df)), "period"
    ).select(
        "road_id",
        "period",
        count.alias("predicted_count"),
        array(probs).alias("chances"),
    )


def forecast_traffic(
    readings: DataFrame, holidays: DataFrame, start: datetime, days: int = 7
) -> DataFrame:
    """Forecast each road's half-hourly count and level for ``days`` days from ``start``.

    Only processed readings before ``start`` are used; roads without any are omitted.
    """
    if start.minute % 30 or start.second or start.microsecond:
        raise ValueError("an outlook must start on the hour or the half-hour")
    if not 1 <= days <= 366:
        raise ValueError("an outlook must cover between 1 and 366 days")
    profile_df = build_traffic_profile(
        readings.where(col("ts") < time_literal(start)), holidays
    )
    offsets_df = readings.sparkSession.range(days * SLOTS_PER_DAY, numPartitions=1)
    slots_df = offsets_df.select(add_slots(time_literal(start), col("id")).alias("ts"))
    forecast_df = profile_df.join(broadcast(_with_period(slots_df, holidays)), "period")
    return forecast_df.select("*", *prediction_columns(col("chances"))).select(
        "road_id",
        col("ts").alias("slot_start"),
        "predicted_count",
        level_name(col("predicted_class")).alias("predicted_level"),
        *PROBABILITY_COLUMNS,
    )
