"""Categorical encoding: one-hot encoding for weather and events, label encoding for roads."""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    coalesce,
    col,
    conv,
    count,
    lit,
    md5,
    substring,
    when,
    zeroifnull,
)

from roadflow.operators.joins import join_by_road
from roadflow.operators.ordered import OrderedRows
from roadflow.sources.scratch import materialize
from roadflow.sources.tables import create_literal_df

# Maps each categorical column to the prefix of its indicator columns.
INDICATOR_PREFIXES = {"weather_condition": "weather", "special_events": "event"}

# The expected values of each category.
STANDARD_VALUES = {
    "weather_condition": ("Clear", "Cloudy", "Foggy", "Rainy"),
    "special_events": ("Concert", "Festival", "Match", "None"),
}

FALLBACK_ROAD_CODES = 100

# Spark's CSV reader allows 20,480 columns; leave room for the feature matrix's other columns.
MAX_INDICATOR_COLUMNS = 20_000


def indicator_name(category: str, value: str) -> str:
    """Build a column name. Nonstandard values get a hash so ``Rainy`` and ``rainy`` don't collide."""
    if value in STANDARD_VALUES[category]:
        return f"{INDICATOR_PREFIXES[category]}_{value.lower()}"
    slug = re.sub(r"[^a-z0-9]+", "_", value.lower())[:24].strip("_")
    digest = hashlib.sha256(value.encode()).hexdigest()[:10]
    return f"{INDICATOR_PREFIXES[category]}_{slug}_{digest}"


def value_counts(
    readings: DataFrame, categories: Iterable[str] = INDICATOR_PREFIXES
) -> DataFrame:
    """Count ``rows`` per ``category`` and non-null ``value``, skipping missing columns."""
    present_columns = [name for name in categories if name in readings.columns]
    values = readings.unpivot([], present_columns, "category", "value").dropna()
    return values.groupBy("category", "value").agg(count("*").alias("rows"))


@dataclass(frozen=True)
class Vocabulary:
    """The values of each category that get an indicator column, in code point order.

    They are part of the feature matrix schema. For free text, prefer ``models.sparse``.
    """

    values: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, counts: DataFrame) -> Self:
        """Collect weather and event values from :func:`value_counts`, enforcing the column limit."""
        values_df = counts.where(col("category").isin(*INDICATOR_PREFIXES)).select(
            "category", "value"
        )
        rows = values_df.take(MAX_INDICATOR_COLUMNS + 1)
        if len(rows) > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"over {MAX_INDICATOR_COLUMNS} weather and event values cannot each have a column; "
                "train_sparse_classifier takes any number"
            )
        return cls(
            {
                name: sorted(r.value for r in rows if r.category == name)
                for name in INDICATOR_PREFIXES
            }
        )

    def indicators(self) -> dict[str, Column]:
        """Return one 0/1 column per value. Null and unknown values encode as all zeros."""
        return {
            indicator_name(category, value): col(category).eqNullSafe(value).cast("int")
            for category, values in self.values.items()
            for value in values
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (category, position, value, indicator_name(category, value))
            for category, values in self.values.items()
            for position, value in enumerate(values)
        ]
        return create_literal_df(
            spark,
            rows,
            "category string, position long, value string, feature_name string",
        )


STANDARD_VOCABULARY = Vocabulary(STANDARD_VALUES)


def rank_category_values(
    readings: DataFrame, categories: Iterable[str] = INDICATOR_PREFIXES
) -> DataFrame:
    """Assign each distinct ``value`` a zero-based ``position`` within its ``category``."""
    values = materialize(
        value_counts(readings, categories).drop("rows"), "category-values"
    )
    ranked = OrderedRows.of(values, ["value"], key="category").numbered("position").rows
    return ranked.withColumn("position", col("position") - 1)


def with_flag_arrays(readings: DataFrame, ranked_values: DataFrame) -> DataFrame:
    """Add ``weather_flags`` and ``event_flags`` as one-hot arrays, with no cardinality limit."""
    cardinalities = dict(ranked_values.groupBy("category").count().collect())
    for category, prefix in INDICATOR_PREFIXES.items():
        positions = ranked_values.where(col("category") == category).select(
            col("value").alias(category), col("position").cast("int").alias("_position")
        )
        size = cardinalities.get(category, 0)
        position = col("_position")
        one_hot = array_insert(array_repeat(lit(0), size - 1), position + 1, lit(1))
        flags = when(position.isNull(), array_repeat(lit(0), size)).otherwise(one_hot)
        readings = readings.join(positions, category, "left").select(
            *readings.columns, flags.alias(f"{prefix}_flags")
        )
    return readings


def learn_road_codes(readings: DataFrame) -> DataFrame:
    """Map each ``road_id`` to ``road_id_enc``, its zero-based rank in code point order."""
    return _assign_road_codes(
        materialize(readings.select("road_id").dropna().distinct(), "road-ids")
    )


def _assign_road_codes(roads: DataFrame, road_count: int | None = None) -> DataFrame:
    ranked = (
        OrderedRows.of(roads, ["road_id"], row_count=road_count)
        .numbered("road_id_enc")
        .rows
    )
    return ranked.withColumn("road_id_enc", col("road_id_enc") - 1)


class Encodings(NamedTuple):
    """The fitted encodings and row count needed to build a feature matrix."""

    vocabulary: Vocabulary
    road_codes: DataFrame
    row_count: int


def learn_encodings(readings: DataFrame) -> Encodings:
    """Compute the vocabulary, road codes and row count in a single scan of processed readings."""
    counts = materialize(
        value_counts(readings, ["road_id", *INDICATOR_PREFIXES]), "value-counts"
    )
    roads = counts.where(col("category") == "road_id").withColumnRenamed(
        "value", "road_id"
    )
    road_count, row_count = roads.agg(count("*"), zeroifnull(F.sum("rows"))).first()
    road_codes = _assign_road_codes(roads.select("road_id"), road_count)
    return Encodings(Vocabulary.of(counts), road_codes, row_count)


def with_road_codes(df: DataFrame, road_codes: DataFrame) -> DataFrame:
    """Add ``is_known`` and ``road_id_enc``.

    Roads not seen in training get a code from the MD5 hash of their id, which is deterministic
    across runs and processes. A null road id gets -1.
    """
    return join_by_road(df, road_codes).select(
        *df.columns,
        col("road_id_enc").isNotNull().alias("is_known"),
        code_or_fallback().alias("road_id_enc"),
    )


def code_or_fallback() -> Column:
    """Return the :func:`with_road_codes` encoding for rows already joined to the road codes."""
    digest = conv(substring(md5("road_id"), 1, 8), 16, 10).cast("long")
    return coalesce("road_id_enc", digest % FALLBACK_ROAD_CODES, lit(-1))
