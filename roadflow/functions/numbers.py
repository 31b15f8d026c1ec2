"""Number parsing, safe division and rounding that does not depend on the order of summation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    rint,
    signum,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

# Absolute tolerance for treating floating-point results as equal.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum columns using a balanced expression tree to avoid deep nesting."""
    mid = len(columns) // 2
    return (
        sum_columns(columns[:mid]) + sum_columns(columns[mid:]) if mid else columns[0]
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, treating values within ``TOLERANCE`` of a midpoint as ties."""
    return F.round(value + signum(value) * TOLERANCE, digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even, treating values within ``TOLERANCE`` of a midpoint as ties."""
    scale = 10.0**digits
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    within_tolerance = F.abs(scaled - nearest_half) <= TOLERANCE * scale
    return rint(when(within_tolerance, nearest_half).otherwise(scaled)) / scale


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse integers like ``412`` or ``412.0``. Fractions, overflow and invalid text yield null."""
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(r"\A-?[0-9]+(\.0+)?\z"), integer_part.try_cast(data_type))


def parse_decimal_number(text: Column) -> Column:
    """Parse plain decimal notation such as ``-12.5``. Any other format yields null."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
