"""Filtering, key lookups and referential integrity checks for the stored tables."""

import operator
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from roadflow.functions.times import time_literal
from roadflow.operators.joins import join_by_road
from roadflow.operators.ordered import OrderedRows
from roadflow.operators.ranking import RECORD_ORDER, latest_n, latest_n_per_group
from roadflow.schemas import DATE, DAY_COLUMN, LONG, STRING

TimeBound = str | date | datetime | None

# The prediction log is ordered by write time, not by the time each prediction is for.
LOG_ORDER = ("created_at", "id")

# Placeholder road id for report rows that cover the whole network.
ALL_ROADS = "*"

_MAX_PUSHED_KEYS = 1_000
_MAX_PUSHED_RANGES = 32


def _parse_bound(bound: str | date | datetime) -> tuple[datetime, bool]:
    """Return the bound as a datetime, and whether it included a time component."""
    if isinstance(bound, str):
        is_date = len(bound) <= len("yyyy-mm-dd")
        bound = date.fromisoformat(bound) if is_date else datetime.fromisoformat(bound)
    if isinstance(bound, datetime):
        return bound, True
    return datetime.combine(bound, time()), False


def filter_records(
    records: DataFrame,
    road_id: str | None = None,
    start: TimeBound = None,
    end: TimeBound = None,
    level: str | None = None,
    ids: Sequence[int] = (),
) -> DataFrame:
    """Return the records that match all given filters, ignoring omitted or empty ones.

    Both bounds are inclusive, except that a date-only ``end`` excludes that whole day. If the
    ``day`` partition column is present, it is used for partition pruning and then dropped.
    """
    ts = col("ts")
    has_day = (DAY_COLUMN, "date") in records.dtypes
    day = col(DAY_COLUMN) if has_day else ts.cast("date")
    if road_id:
        records = records.where(col("road_id") == road_id)
    if level:
        records = records.where(col("congestion_level") == level)
    if ids:
        records = records.where(col("id").isin(*ids))
    if start:
        bound_ts, _ = _parse_bound(start)
        records = records.where(
            (ts >= time_literal(bound_ts)) & (day >= bound_ts.date())
        )
    if end:
        bound_ts, inclusive = _parse_bound(end)
        is_before = operator.le if inclusive else operator.lt
        records = records.where(
            is_before(ts, time_literal(bound_ts)) & is_before(day, bound_ts.date())
        )
    return records.drop(DAY_COLUMN) if has_day else records


def latest_readings(records: DataFrame, limit: int = 500) -> DataFrame:
    """Return the latest records across all roads."""
    return latest_n(records, RECORD_ORDER, limit)


def latest_predictions(
    log_df: DataFrame, road_id: str | None = None, limit: int = 200
) -> DataFrame:
    """Return the most recently logged predictions, optionally filtered to one road."""
    return latest_n(filter_records(log_df, road_id), LOG_ORDER, limit)


def prediction_history(log_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest logged predictions overall (scope ``all``) and per road (scope ``road``)."""
    overall = latest_predictions(log_df, limit=limit).withColumn("scope", lit("all"))
    per_road = latest_n_per_group(log_df, "road_id", LOG_ORDER, limit).withColumn(
        "scope", lit("road")
    )
    return overall.unionByName(per_road).select("scope", "row_no", *log_df.columns)


def predicted_level_share(log_df: DataFrame, limit: int = 50) -> DataFrame:
    """Compute each predicted level's share of :func:`prediction_history`, per scope and road."""
    road = when(col("scope") == "all", ALL_ROADS).otherwise(col("road_id"))
    counts = (
        prediction_history(log_df, limit)
        .groupBy("scope", road.alias("road_id"), "predicted_level")
        .agg(count("*").alias("prediction_count"))
    )
    total = F.sum("prediction_count").over(Window.partitionBy("scope", "road_id"))
    return counts.withColumn("share_pct", 100.0 * col("prediction_count") / total)


def list_roads(roads: DataFrame) -> DataFrame:
    """Return all roads with a ``row_no``, numbered by ``road_id`` in code point order."""
    return OrderedRows.of(roads, ["road_id"]).numbered("row_no").rows


def covering_ranges(
    keys: DataFrame, column: str, max_ranges: int
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` sorted, inclusive ranges that cover an integer column's values.

    Splitting at the widest gaps minimizes the total span, and a distant outlier uses up one range.
    Only the range boundaries are collected to the driver.
    """
    key, previous = col("key"), col("previous")
    values = keys.select(col(column).alias("key")).dropna()
    row_count, min_key, max_key = values.agg(count("*"), F.min(key), F.max(key)).first()
    if not row_count:
        return []
    lagged = OrderedRows.of(values.distinct(), ["key"], row_count=row_count).max_before(
        "previous", key
    )
    gaps = lagged.rows.select(
        previous, key, (key.cast("decimal(20)") - previous).alias("width")
    )
    widest = sorted(
        gaps.where(col("width") > 1).orderBy(desc("width"), key).take(max_ranges - 1)
    )
    starts = [gap["key"] for gap in widest]
    ends = [gap["previous"] for gap in widest]
    return list(zip([min_key, *starts], [*ends, max_key], strict=True))


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to a superset of the rows that match ``keys`` on its columns, ahead of a join.

    Small key sets are pushed down to the scan, where Parquet statistics and Bloom filters skip row
    groups with no matches. Large id sets are pushed down as covering ranges. Ids are assigned in
    ingestion order, so a batch of any size that spans a few days reads only those days.
    """
    key_rows = keys.dropna().distinct().take(_MAX_PUSHED_KEYS + 1)
    for field in keys.schema:
        column = col(field.name)
        if len(key_rows) <= _MAX_PUSHED_KEYS and field.dataType in (LONG, STRING, DATE):
            df = df.where(column.isin([key[field.name] for key in key_rows]))
        elif field.dataType == LONG:
            ranges = covering_ranges(keys, field.name, _MAX_PUSHED_RANGES)
            df = df.where(
                reduce(operator.or_, [column.between(*bounds) for bounds in ranges])
            )
    return df


def lookup_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on its columns. Duplicate keys do not duplicate rows."""
    matched_df = prefilter_by_keys(df, keys).join(
        keys.distinct(), keys.columns, "left_semi"
    )
    return matched_df.select(df.columns)


def exclude_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``existing_df``."""
    # Semi join first so a small batch can be broadcast; a plain anti join shuffles the large table.
    return df.join(
        existing_df.select(key).join(df.select(key), key, "left_semi"), key, "left_anti"
    )


def with_road_details(df: DataFrame, roads: DataFrame) -> DataFrame:
    details = roads.drop("created_at")
    detail_columns = details.drop("road_id").columns
    return join_by_road(df, details).select(*df.columns, *detail_columns)


def road_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``source_table`` and non-null ``road_id``."""
    road_refs = [
        df.select(lit(name).alias("source_table"), "road_id")
        for name, df in tables.items()
    ]
    combined_df = reduce(DataFrame.unionByName, road_refs).dropna()
    return combined_df.groupBy("source_table", "road_id").agg(
        count("*").alias("row_count")
    )


def find_orphan_roads(tables: Mapping[str, DataFrame], roads: DataFrame) -> DataFrame:
    """Return referenced road ids that are missing from ``roads``, with row counts per table."""
    orphans = road_usage(tables).join(roads, "road_id", "left_anti")
    return orphans.select(
        "source_table", "road_id", col("row_count").alias("orphan_rows")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, including 0 for empty tables."""
    counts = [
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
