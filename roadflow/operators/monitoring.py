"""Model and input monitoring: baselines, training-serving skew and arrival delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from roadflow.functions.levels import code_by_rule
from roadflow.functions.numbers import TOLERANCE
from roadflow.functions.times import (
    HOURS_PER_DAY,
    READING_INTERVAL_SECONDS,
    day_name,
    seconds_between,
)
from roadflow.functions.traffic import Formulas
from roadflow.operators import evaluation, features
from roadflow.operators.ordered import OrderedRows
from roadflow.operators.requests import with_history_features
from roadflow.operators.statistics import exact_quantile
from roadflow.sources.scratch import materialize

# The column of the feature matrix to which each baseline applies the count thresholds.
BASELINE_INPUTS = {
    "current_count": "vehicle_count",
    "previous_count": features.lag_name(1),
    "recent_mean": "rolling_avg_3",
}

_SKEWED_FEATURES = (
    *[f"rolling_std_{length}" for length in features.WINDOWS],
    "traffic_growth_rate",
    "speed_drop_rate",
)


def baseline_comparison(test_df: DataFrame) -> DataFrame:
    """Evaluate baseline classifiers that apply the count thresholds to three simple inputs."""
    rules = {
        model: code_by_rule(col(column)) for model, column in BASELINE_INPUTS.items()
    }
    confusion_counts = evaluation.tally_models(test_df, col(features.LABEL), rules)
    return evaluation.classification_metrics(confusion_counts, count_as="test_rows")


def count_forecast_errors(readings: DataFrame) -> DataFrame:
    """Compute error metrics for previous-value and rolling-mean forecasts of the vehicle count."""
    matrix = features.summarise_history(
        features.with_full_history(readings, numbered=False)
    )
    forecasts = [
        features.lag_name(1),
        *[f"rolling_avg_{length}" for length in features.WINDOWS],
    ]
    return evaluation.regression_metrics(matrix, "vehicle_count", forecasts)


def training_serving_skew(readings: DataFrame) -> DataFrame:
    """Measure how much feature values differ between the training and serving code.

    Both run on the same processed readings, using each one's actual history as the request history.
    """

    def build_skew_metrics(name: str) -> dict[str, Column]:
        difference = F.abs(col(name) - col(f"trained.{name}"))
        gap = when(difference > TOLERANCE, difference).otherwise(0.0)
        return {
            "feature_name": lit(name),
            "row_count": count("*"),
            "differing_rows": count_if(gap > 0),
            "mean_gap": avg(gap),
            "max_gap": F.max(gap),
        }

    lagged = features.with_full_history(readings, numbered=False)
    lags_oldest_first = [
        features.lag_name(n) for n in range(features.HISTORY_LENGTH, 0, -1)
    ]
    with_history = lagged.withColumn("recent_counts", array(lags_oldest_first))
    training = features.with_ratios(features.summarise_history(with_history)).select(
        "vehicle_count",
        "average_speed",
        "recent_counts",
        struct(*_SKEWED_FEATURES).alias("trained"),
    )
    serving = features.with_ratios(with_history_features(training), Formulas.SERVING)
    return evaluation.aggregate_to_rows(
        serving, [build_skew_metrics(name) for name in _SKEWED_FEATURES]
    )


def arrival_delays(records: DataFrame, time_column: str = "created_at") -> DataFrame:
    """Summarise the seconds from reading to insertion, by weekday and hour of ``time_column``.

    A record is late if its delay exceeds one reading interval. Records missing either timestamp are
    excluded. Percentiles are exact and computed from a distributed histogram.
    """
    value = col("value")
    frequency = col("frequency")
    delays = features.with_calendar(records, time_column).select(
        (col("day_of_week") * HOURS_PER_DAY + col("hour_of_day")).alias("hour_of_week"),
        "day_of_week",
        "hour_of_day",
        seconds_between(col("ts"), col("created_at")).cast("double").alias("value"),
    )
    delay_counts = (
        delays.dropna().groupBy(delays.columns).agg(count("*").alias("frequency"))
    )
    histogram = materialize(delay_counts, "delays")
    group_sizes = histogram.groupBy("hour_of_week").agg(
        F.sum(frequency).alias("value_count")
    )
    ranked = OrderedRows.of(histogram, ["value"], key="hour_of_week").sum_before(
        "below", frequency
    )
    return (
        ranked.rows.join(broadcast(group_sizes), "hour_of_week")
        .groupBy(
            "day_of_week", day_name(col("day_of_week")).alias("day_name"), "hour_of_day"
        )
        .agg(
            F.sum(frequency).alias("record_count"),
            F.sum(frequency * (value > READING_INTERVAL_SECONDS).cast("int")).alias(
                "late_records"
            ),
            exact_quantile(0.5).alias("median_delay"),
            exact_quantile(0.99).alias("p99_delay"),
            F.max(value).alias("max_delay"),
        )
    )
