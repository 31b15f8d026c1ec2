"""Summary statistics, quartiles and correlations of numeric columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    covar_pop,
    floor,
    grouping,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from roadflow.functions.times import epoch_seconds
from roadflow.operators.browsing import ALL_ROADS
from roadflow.operators.ordered import OrderedRows
from roadflow.schemas import TIMESTAMP_NTZ
from roadflow.sources.scratch import materialize
from roadflow.sources.tables import create_literal_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _histogram(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each non-null ``value`` per column; timestamps use epoch seconds."""
    counts = rows.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("frequency")
    )
    numeric_exprs = {
        name: (
            epoch_seconds(col(name))
            if rows.schema[name].dataType == TIMESTAMP_NTZ
            else col(name).cast("double")
        )
        for name in columns
    }
    return (
        counts.withColumns(numeric_exprs)
        .unpivot("frequency", columns, "column_name", "value")
        .dropna()
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate a histogram to the value at a 0-based rank, using its ``below`` cumulative counts."""
    contains_rank = (col("below") <= rank) & (rank < col("below") + col("frequency"))
    return F.max(when(contains_rank, col("value")))


def exact_quantile(probability: float) -> Column:
    """Aggregate a histogram of ``value_count`` values to a linearly interpolated quantile."""
    position = probability * (col("value_count") - 1)
    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def describe(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric or time column.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. Here they
    stay distributed, as a histogram with running totals. The stddev is null for timestamps.
    """
    time_cols = [field.name for field in rows.schema if field.dataType == TIMESTAMP_NTZ]
    columns = time_cols + [
        f.name for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    histogram = materialize(_histogram(rows, columns), "histogram")
    value = col("value")
    frequency = col("frequency")
    means = histogram.groupBy("column_name").agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
    )
    ranked = OrderedRows.of(histogram, ["value"], key="column_name").sum_before(
        "below", frequency
    )
    sum_of_squares = F.sum(frequency * F.pow(value - col("mean_value"), 2))
    stddev = sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1))
    stats = (
        ranked.rows.join(broadcast(means), "column_name")
        .groupBy("column_name", "value_count", "mean_value")
        .agg(
            when(~col("column_name").isin(time_cols), stddev).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                exact_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    columns_df = create_literal_df(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(stats, "column_name", "left").fillna({"value_count": 0})


def _pearson(left: str, right: str) -> Column:
    """Compute Pearson correlation over rows with both values; null if either column is constant."""
    a = when(col(right).isNotNull(), col(left).cast("double"))
    b = when(col(left).isNotNull(), col(right).cast("double"))
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    if left == right:
        return when(both_vary, 1.0)
    return when(both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each ordered column pair's ``correlation`` in one pass, skipping missing columns."""
    existing_cols = sorted(name for name in columns if name in rows.columns)
    pairs = combinations_with_replacement(existing_cols, 2)
    coefficients = rows.agg(*[_pearson(a, b).alias(f"{a} {b}") for a, b in pairs])
    cells = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(f"{min(a, b)} {max(a, b)}").alias("correlation"),
        )
        for a in existing_cols
        for b in existing_cols
    ]
    return coefficients.select(inline(array(cells)))


def approx_road_quartiles(
    readings: DataFrame,
    columns: Sequence[str] = ("vehicle_count", "average_speed"),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quartiles per road and for the whole network using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = list(QUARTILES.values())
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "quartiles"
            ),
        )
        for name in columns
    ]
    is_network = col("level") == 1
    return (
        readings.rollup("road_id")
        .agg(grouping("road_id").alias("level"), array(summaries).alias("summaries"))
        .select("level", "road_id", inline("summaries"))
        .select(
            when(is_network, "all").otherwise("road").alias("scope"),
            when(is_network, ALL_ROADS).otherwise(col("road_id")).alias("road_id"),
            "column_name",
            "value_count",
            *[
                col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
        )
    )
