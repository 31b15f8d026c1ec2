"""Schema enforcement and validation for incoming rows, with rejection reasons for invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructField

from roadflow.functions.numbers import nan_to_null
from roadflow.functions.times import parse_time
from roadflow.operators.joins import join_by_road
from roadflow.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, TableSpec

_MISSING_REASONS = {
    "road_id": "missing_road",
    "road_name": "missing_name",
    "ts": "bad_time",
    "vehicle_count": "missing_count",
    "average_speed": "missing_speed",
    "congestion_level": "missing_level",
    "predicted_level": "missing_level",
}


def _cast_to_stored_type(df: DataFrame, field: StructField) -> Column:
    """Cast a column to its stored type, returning null if it is missing, unparseable or NaN."""
    if field.name not in df.columns:
        return lit(None).cast(field.dataType)
    column = col(field.name)
    if field.dataType == TIMESTAMP_NTZ and df.schema[field.name].dataType == STRING:
        return parse_time(column)
    value = column.try_cast(field.dataType)
    return nan_to_null(value) if field.dataType == DOUBLE else value


def _input_fields(spec: TableSpec) -> list[StructField]:
    return [field for field in spec.schema if field.name not in ("id", "created_at")]


def with_rejection_reason(
    df: DataFrame, spec: TableSpec, roads: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column with each row's first failed check, leaving input values unchanged.

    The reason is null if all required columns are populated and the road is in ``roads``, if given.
    """
    reasons = [
        when(
            _cast_to_stored_type(df, spec.schema[name]).isNull(), _MISSING_REASONS[name]
        )
        for name in spec.required
    ]
    checked_df = df
    if roads is not None:
        known_roads = roads.select("road_id", lit(True).alias("_listed"))
        checked_df = join_by_road(df, known_roads)
        reasons.append(when(col("_listed").isNull(), "unknown_road"))
    return checked_df.select(*df.columns, coalesce(*reasons).alias("reason"))


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the table's types. Missing columns get their defaults; existing nulls are preserved."""
    cast_columns = {
        field.name: _cast_to_stored_type(df, field) for field in _input_fields(spec)
    }
    defaults = {
        name: value for name, value in spec.defaults.items() if name not in df.columns
    }
    return df.withColumns(cast_columns).fillna(defaults)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply :func:`cast_to_schema`, then fill nulls with the column defaults."""
    return cast_to_schema(df, spec).fillna(dict(spec.defaults))


def validate_table(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ValueError`` on duplicate keys, or on nulls in the key or a required column."""
    required_columns = sorted({spec.key, *spec.required})
    is_incomplete = array_contains(
        array([col(name).isNull() for name in required_columns]), True
    )
    key_counts = df.groupBy(spec.key).agg(
        count("*").alias("rows"), count_if(is_incomplete).alias("incomplete")
    )
    duplicates, incomplete = key_counts.agg(
        count_if(col("rows") > 1), F.sum("incomplete")
    ).first()
    if duplicates:
        raise ValueError(
            f"{spec.name}: {duplicates} values of {spec.key} occur more than once"
        )
    if incomplete:
        raise ValueError(
            f"{spec.name}: {incomplete} rows have a null in one of {required_columns}"
        )
