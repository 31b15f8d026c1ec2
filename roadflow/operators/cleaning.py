"""Cleaning of raw counter readings, with audit counts for all dropped rows.

Each step is idempotent and skips checks on columns that are missing from the input.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnan,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from roadflow.functions.levels import LEVELS, code_by_rule, level_code, level_name
from roadflow.functions.numbers import is_finite
from roadflow.functions.times import parse_time
from roadflow.operators.partitions import repartition_by_keys
from roadflow.schemas import STRING

LEVEL_COLUMN = "congestion_level"
_NON_NEGATIVE_COLUMNS = ("vehicle_count", "average_speed")


def _all(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _is_text(readings: DataFrame, name: str) -> bool:
    return name in readings.columns and readings.schema[name].dataType == STRING


def _is_populated(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == STRING:
        return value.isNotNull() & (value != "")
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNotNull() & is_finite(value)
    return value.isNotNull()


def _has_timestamp(readings: DataFrame) -> Column:
    return col("ts").isNotNull() if "ts" in readings.columns else lit(True)


def _is_complete(readings: DataFrame) -> Column:
    return _all([_is_populated(field) for field in readings.schema])


def _is_non_negative(readings: DataFrame) -> Column:
    values = [col(name) for name in _NON_NEGATIVE_COLUMNS if name in readings.columns]
    return _all([(value >= 0) & ~isnan(value) for value in values])


def _has_known_level(readings: DataFrame) -> Column:
    if LEVEL_COLUMN not in readings.columns:
        return lit(True)
    return col(LEVEL_COLUMN).isin(
        *(LEVELS if _is_text(readings, LEVEL_COLUMN) else range(len(LEVELS)))
    )


def _with_parsed_time(readings: DataFrame, extra_formats: Sequence[str]) -> DataFrame:
    if not _is_text(readings, "ts"):
        return readings
    # explode() blocks predicate pushdown, so later filters don't parse each timestamp again.
    return readings.withColumn(
        "ts", explode(array(parse_time(col("ts"), extra_formats)))
    )


def parse_timestamps(
    readings: DataFrame, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``ts`` and drop rows where parsing fails."""
    return _with_parsed_time(readings, extra_formats).where(_has_timestamp(readings))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN, infinity or empty string in any column."""
    return readings.where(_is_complete(readings))


def deduplicate_readings(readings: DataFrame, row_count: int = 0) -> DataFrame:
    """Remove duplicate rows.

    Stored readings are compared without ``id`` and ``created_at``, and the lowest id is kept.
    If given, ``row_count`` sizes the partitions, as in :func:`deduplicate_with_counts`.
    """
    if "id" not in readings.columns:
        return repartition_by_keys(readings, readings.columns, row_count).distinct()
    dedup_keys = [name for name in readings.columns if name not in ("id", "created_at")]
    metadata_aggs = [
        min_by(name, "id").alias(name)
        for name in readings.columns
        if name not in dedup_keys
    ]
    repartitioned_df = repartition_by_keys(readings, dedup_keys, row_count)
    return (
        repartitioned_df.groupBy(dedup_keys)
        .agg(*metadata_aggs)
        .select(readings.columns)
    )


def drop_negative(readings: DataFrame) -> DataFrame:
    """Drop rows with a negative count or speed. Zero is valid, and there is no upper limit."""
    return readings.where(_is_non_negative(readings))


def clean_readings(
    readings: DataFrame, extra_formats: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Apply all four cleaning steps. Rows that share only a road and timestamp are all kept."""
    valid_df = drop_negative(drop_incomplete(parse_timestamps(readings, extra_formats)))
    return deduplicate_readings(valid_df, row_count)


def encode_level(readings: DataFrame) -> DataFrame:
    """Replace level names with their codes and drop unknown levels. Valid codes pass through."""
    valid_df = readings.where(_has_known_level(readings))
    return (
        valid_df.withColumn(LEVEL_COLUMN, level_code(col(LEVEL_COLUMN)))
        if _is_text(valid_df, LEVEL_COLUMN)
        else valid_df
    )


def decode_level(readings: DataFrame) -> DataFrame:
    """Replace level codes with their names. Strings pass through and unknown codes become null."""
    if _is_text(readings, LEVEL_COLUMN):
        return readings
    return readings.withColumn(LEVEL_COLUMN, level_name(col(LEVEL_COLUMN)))


def process_readings(
    raw_df: DataFrame, extra_formats: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Encode the congestion level and clean the raw readings."""
    return clean_readings(encode_level(raw_df), extra_formats, row_count)


def deduplicate_with_counts(
    raw_df: DataFrame, extra_formats: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Parse timestamps and deduplicate readings, recording each occurrence count in ``copies``.

    The audit and the processed readings both derive from this result, so they share one shuffle.
    Nearly all readings are distinct, so each task holds all of its input rows. Passing
    ``row_count``, even as an estimate, bounds the number of rows per task.
    """
    parsed_df = _with_parsed_time(raw_df, extra_formats)
    repartitioned_df = repartition_by_keys(parsed_df, parsed_df.columns, row_count)
    return repartitioned_df.groupBy(parsed_df.columns).agg(F.count("*").alias("copies"))


def audit_metrics(deduped_df: DataFrame) -> list[Column]:
    """Build input, per-step drop and output count aggregates for :func:`deduplicate_with_counts`."""
    copies = col("copies")
    has_timestamp = _has_timestamp(deduped_df)
    is_complete = _is_complete(deduped_df)
    is_non_negative = _is_non_negative(deduped_df)
    has_known_level = _has_known_level(deduped_df)
    metrics = {
        "rows_in": copies,
        "bad_time": when(~has_timestamp, copies),
        "missing_value": when(has_timestamp & ~is_complete, copies),
        "repeated": when(is_complete, copies - 1),
        "negative_value": when(is_complete & ~is_non_negative, 1),
        "unknown_level": when(is_complete & is_non_negative & ~has_known_level, 1),
        "rows_out": when(is_complete & is_non_negative & has_known_level, 1),
    }
    return [coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()]


def filter_processed(deduped_df: DataFrame) -> DataFrame:
    """Return the processed readings from the output of :func:`deduplicate_with_counts`."""
    return encode_level(drop_negative(drop_incomplete(deduped_df.drop("copies"))))


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Return a single row of audit counts that accounts for every raw reading."""
    deduped_df = deduplicate_with_counts(raw_df, row_count=raw_df.count())
    return deduped_df.agg(*audit_metrics(deduped_df))


def label_by_rule(
    readings: DataFrame, medium_threshold: int = 300, high_threshold: int = 500
) -> DataFrame:
    """Derive missing or invalid levels from the vehicle count, and add ``label_source``."""
    count = col("vehicle_count")
    has_known_level = col(LEVEL_COLUMN).isin(*LEVELS)
    derived_level = level_name(code_by_rule(count, medium_threshold, high_threshold))
    return readings.withColumns(
        {
            LEVEL_COLUMN: when(has_known_level, col(LEVEL_COLUMN)).when(
                count >= 0, derived_level
            ),
            "label_source": when(has_known_level, "given")
            .when(count >= 0, "rule")
            .otherwise("none"),
        }
    )
