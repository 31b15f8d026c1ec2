"""Codes, rule-based classification and travel advice for the three congestion levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# A level's code is its index in LEVELS. The icons are green, yellow and red circles.
LEVELS = ("Low", "Medium", "High")
ICONS = ("🟢", "🟡", "🔴")
PROBABILITY_COLUMNS = ("prob_low", "prob_medium", "prob_high")
LOW, MEDIUM, HIGH = LEVELS

# Advice messages shown to road users.
DETOUR_ADVICE = "Use alternate route via "
FALLBACK_DETOUR = "available side roads"
DELAY_ADVICE = "Expect moderate delays — consider travelling 30 min earlier/later."
CLEAR_ADVICE = "Road is clear — no action required."


def _map_values(
    value: Column, keys: Sequence[object], results: Sequence[object]
) -> Column:
    mapped = when(value == keys[0], results[0])
    for key, result in zip(keys[1:], results[1:], strict=True):
        mapped = mapped.when(value == key, result)
    return mapped


def level_code(name: Column) -> Column:
    """Map Low, Medium and High to 0, 1 and 2. Return null unless the name matches exactly."""
    return _map_values(name, LEVELS, range(len(LEVELS)))


def level_name(code: Column) -> Column:
    """Return the name for a level code, or null if the code is unknown."""
    return _map_values(code, range(len(LEVELS)), LEVELS)


def level_icon(code: Column) -> Column:
    return _map_values(code, range(len(ICONS)), ICONS)


def code_by_rule(
    count: Column, medium_above: int = 300, high_above: int = 500
) -> Column:
    """Return the level code based on vehicle count thresholds, or null if the count is null."""
    return (
        when(count > high_above, 2)
        .when(count > medium_above, 1)
        .when(count.isNotNull(), 0)
    )


def suggested_action(level: Column, alt_road_id: Column, via_name: Column) -> Column:
    """Return advice for a level name. High suggests a detour, falling back to side roads."""
    detour = coalesce(concat(alt_road_id, lit(" via "), via_name), lit(FALLBACK_DETOUR))
    return (
        when(level == HIGH, concat(lit(DETOUR_ADVICE), detour))
        .when(level == MEDIUM, DELAY_ADVICE)
        .otherwise(CLEAR_ADVICE)
    )
