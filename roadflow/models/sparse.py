"""One-hot encoding of high-cardinality categorical columns into sparse vectors.

The feature matrix has a column per value, which suits a few dozen values. Here the values stay in
a vocabulary table that rows join to get their vector indices. Neither the values nor their feature
names are collected to the driver, and row size does not grow with cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from roadflow.operators.categories import rank_category_values
from roadflow.sources.scratch import materialize


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib vector from ascending ``indices`` and their ``values`` within the JVM.

    Spark cannot cast to the vector type, but ``from_json`` can build it from its four fields.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct([value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema, {"mode": "FAILFAST"})["vector"]


@dataclass(frozen=True)
class SparseIndicators:
    """One-hot encoder with a (category, value, position) vocabulary and per-category sizes."""

    vocabulary: DataFrame
    sizes: dict[str, int]

    @classmethod
    def learn(cls, df: DataFrame, categorical_cols: Sequence[str]) -> Self:
        """Fit a vocabulary of every non-null value in the given string columns, however rare."""
        return cls.of(
            materialize(rank_category_values(df, categorical_cols), "vocabulary")
        )

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        return cls(
            vocabulary, dict(sorted(vocabulary.groupBy("category").count().collect()))
        )

    def with_vectors(self, df: DataFrame, numeric_cols: Sequence[Column]) -> DataFrame:
        """Add ``features``: the numeric columns, then each category's indicators in name order.

        Nulls, unseen values and missing columns set no indicator. The joins have no hint: Spark
        broadcasts a small vocabulary and otherwise splits skewed partitions.
        """
        input_cols = df.columns
        size = len(numeric_cols)
        index_cols = [lit(i) for i in range(len(numeric_cols))]
        for category, cardinality in self.sizes.items():
            if category in input_cols:
                index_col = f"_place_{size}"
                lookup_df = self.vocabulary.where(col("category") == category).select(
                    col("value").alias(category),
                    (col("position") + size).alias(index_col),
                )
                df = df.join(lookup_df, category, "left")
                index_cols.append(col(index_col).cast("int"))
            size += cardinality
        indices = array_compact(array(index_cols))
        ones = array_repeat(lit(1.0), F.size(indices) - len(numeric_cols))
        values = concat(array(*numeric_cols), ones)
        return df.select(
            *input_cols, sparse_vector(size, indices, values).alias("features")
        )
