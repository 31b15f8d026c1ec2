"""Ratios that measure road utilization and its rate of change."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when

from roadflow.functions.numbers import ratio_or_zero
from roadflow.schemas import STANDARD_CAPACITY

FREE_FLOW_SPEED = 100.0


class Formulas(Enum):
    """Feature formulas for training or serving. The skew report measures their three differences.

    Training uses the sample standard deviation, zero growth when the previous count is 0, and zero
    speed drop when the current count is 0. Serving uses the population standard deviation, clamps
    the growth denominator to at least 1, and computes the speed drop regardless of count.
    """

    TRAINING = "training"
    SERVING = "serving"


def growth_rate(
    count: Column, previous: Column, formulas: Formulas = Formulas.TRAINING
) -> Column:
    """Return the relative change from the previous count."""
    change = count.cast("double") - previous
    if formulas is Formulas.SERVING:
        return change / greatest(previous, lit(1))
    return ratio_or_zero(change, previous)


def speed_drop_rate(
    speed: Column, count: Column, formulas: Formulas = Formulas.TRAINING
) -> Column:
    """Return the relative drop from free-flow speed, which is negative for higher speeds."""
    drop = (FREE_FLOW_SPEED - speed) / FREE_FLOW_SPEED
    if formulas is Formulas.SERVING:
        return drop
    return when(count > 0, drop).otherwise(0.0)


def volume_capacity_ratio(
    count: Column, capacity: Column | int = STANDARD_CAPACITY
) -> Column:
    """Return the ratio of vehicle count to capacity. The result is not capped at 1."""
    return count / capacity
