"""Exact, unshuffled splits of the feature matrix into training and test rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from roadflow.operators.joins import join_by_road
from roadflow.operators.ordered import OrderedRows
from roadflow.sources.scratch import materialize

TEST_SHARE = 0.2

# Splitting by road holds out the last roads; splitting by time holds out the last days of all roads.
SplitOrder = Literal["road", "time"]
_ORDERS: dict[SplitOrder, Sequence[str]] = {
    "road": ("road_id", "seq"),
    "time": ("ts", "road_id", "seq"),
}


@dataclass(frozen=True)
class Split:
    """A feature matrix and its test-set predicate. Selecting either subset needs no shuffle."""

    matrix: DataFrame
    is_test: Column
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.matrix.where(~self.is_test)

    @property
    def test(self) -> DataFrame:
        return self.matrix.where(self.is_test)

    @property
    def labelled(self) -> DataFrame:
        """All rows, with a ``split`` column set to ``train`` or ``test``."""
        return self.matrix.withColumn("split", _split_label(self.is_test))


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _test_size(row_count: int, test_share: float) -> int:
    """Return the test row count, rounded up in exact arithmetic: 0.07 of 100 rows is 7, not 8."""
    if not 0 <= test_share <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    return math.ceil(row_count * Fraction(str(test_share)))


def train_test_split(
    matrix: DataFrame, by: SplitOrder = "road", test_share: float = TEST_SHARE
) -> Split:
    """Hold out the last ``test_share`` of a feature matrix, ordered by road or by time."""
    return split_by_order(matrix, _ORDERS[by], test_share)


def split_by_order(
    matrix: DataFrame, order_cols: Sequence[str], test_share: float
) -> Split:
    """Hold out the last ``test_share`` of the rows. The sort key must be unique and non-null.

    The first test row is found without a full sort.
    """
    keys = matrix.select(*order_cols)
    total = keys.count()
    test_rows = _test_size(total, test_share)
    if test_rows == 0:
        return Split(matrix, lit(False), total, 0)
    boundary = OrderedRows.of(keys, order_cols, row_count=total).at(
        total - test_rows + 1
    )
    (key_strings,) = boundary.select(
        [col(name).cast("string") for name in order_cols]
    ).collect()
    first_test_key = [
        lit(key_strings[f.name]).cast(f.dataType).alias(f.name) for f in keys.schema
    ]
    return Split(
        matrix,
        struct(*order_cols) >= struct(first_test_key),
        total - test_rows,
        test_rows,
    )


def numbered_split(matrix: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Split by road and add a global row number as ``row_no``.

    ``seq`` already numbers the rows within a road, so only the list of roads has to be sorted.
    """
    return _with_row_number_and_split(matrix, *_road_offsets(matrix, test_share))


def numbered_train_test(
    matrix: DataFrame, test_share: float = TEST_SHARE
) -> dict[str, DataFrame]:
    """Return the train and test sets of :func:`numbered_split`; each joins only its own roads."""
    offsets, train_rows = _road_offsets(matrix, test_share)
    offsets, road_id = materialize(offsets, "road-offsets"), col("road_id")
    (boundary,) = (
        offsets.where(col("rows_before") <= train_rows).agg(F.max(road_id)).first()
    )

    def select_split(name: str, road_filter: Column) -> DataFrame:
        numbered = _with_row_number_and_split(
            matrix.where(road_filter), offsets.where(road_filter), train_rows
        )
        return numbered.where(col("split") == name).drop("split")

    is_test_road = lit(True) if boundary is None else road_id >= boundary
    return {
        "train": select_split("train", road_id <= boundary),
        "test": select_split("test", is_test_road),
    }


def _road_offsets(matrix: DataFrame, test_share: float) -> tuple[DataFrame, int]:
    """Return per-road offsets (``first_seq``, ``rows_before``) and the training row count."""
    per_road = matrix.groupBy("road_id").agg(
        count("*").alias("road_rows"), F.min("seq").alias("first_seq")
    )
    roads = materialize(per_road, "road-sizes")
    road_count, total = roads.agg(
        count("*"), coalesce(F.sum("road_rows"), lit(0))
    ).first()
    ordered_roads = OrderedRows.of(roads, ["road_id"], row_count=road_count)
    offsets = ordered_roads.sum_before("rows_before", col("road_rows")).rows
    return offsets, total - _test_size(total, test_share)


def _with_row_number_and_split(
    matrix: DataFrame, offsets: DataFrame, train_rows: int
) -> DataFrame:
    row_no = col("rows_before") + col("seq") - col("first_seq") + 1
    return join_by_road(matrix, offsets, "inner").select(
        *matrix.columns,
        row_no.alias("row_no"),
        _split_label(row_no > train_rows).alias("split"),
    )


def with_folds(split: Split, num_folds: int) -> DataFrame:
    """Assign the training rows of a split by road to equal, contiguous folds (1-based ``fold``)."""
    row_count = max(split.train_rows, 1)
    fold = expr(f"({num_folds} * row_no + {row_count - 1}) div {row_count}").cast("int")
    return numbered_split(split.train).select(*split.matrix.columns, fold.alias("fold"))
