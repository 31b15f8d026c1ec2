"""Column expressions for timezone-naive (wall-clock) timestamps.

Readings have no time zone. This module avoids ``date_format``, ``date_trunc`` and
``unix_timestamp`` because they use the session time zone and would shift timestamps in a DST gap.
"""

import math
from collections.abc import Callable, Sequence
from datetime import MAXYEAR, MINYEAR, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    extract,
    from_csv,
    lit,
    make_dt_interval,
    minute,
    month,
    substring_index,
    weekofyear,
    when,
    year,
)

from roadflow.schemas import TIMESTAMP_NTZ

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_PER_DAY = 24

# Traffic counters are expected to report every 30 minutes.
READING_INTERVAL_SECONDS = 1800
SLOTS_PER_DAY = 2 * HOURS_PER_DAY

_EPOCH = datetime(1970, 1, 1)

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?\z"


def time_literal(dt: datetime) -> Column:
    return lit(dt.isoformat()).cast(TIMESTAMP_NTZ)


def _parse_pattern(text: Column, pattern: str) -> Column:
    options = {"timestampNTZFormat": pattern, "sep": "\x1f", "quote": ""}
    parsed = from_csv(text, "ts timestamp_ntz", options)["ts"]
    # The CSV parser stops at a line break, and datetime patterns accept year 0 and signed years.
    return when(
        ~text.rlike(r"\p{Cntrl}") & year(parsed).between(MINYEAR, MAXYEAR), parsed
    )


def parse_time(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]`` with a space or ``T`` separator. Invalid text yields null.

    ``fallback_formats`` are Spark datetime patterns tried in order if ISO parsing fails.
    """
    iso = when(text.rlike(_ISO_TIME), text.try_cast(TIMESTAMP_NTZ))
    return coalesce(
        iso, *[_parse_pattern(text, pattern) for pattern in fallback_formats]
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    return seconds_between(time_literal(_EPOCH), ts).cast("double")


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to exact epoch microseconds. Inverse of :func:`from_epoch_micros`."""
    return (seconds_between(time_literal(_EPOCH), ts) * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    return time_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def whole_minute(ts: Column) -> Column:
    return ts - make_dt_interval(secs=extract(lit("SECOND"), ts))


def minute_text(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring_index(ts.cast("string"), ":", 2)


def half_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its 30-minute slot."""
    minutes = minute(ts) - minute(ts) % 30
    return ts.cast("date").cast(TIMESTAMP_NTZ) + make_dt_interval(
        hours=F.hour(ts), mins=minutes
    )


def add_slots(ts: Column, slots: Column) -> Column:
    """Add the given number of 30-minute slots to a wall-clock timestamp."""
    return ts + make_dt_interval(mins=lit(30)) * slots


def day_name(weekday: Column) -> Column:
    """Return the English name for a weekday number (Monday is 0)."""
    return lit(list(DAY_NAMES))[weekday]


def weekend_flag(ts: Column) -> Column:
    return (F.weekday(ts) >= DAY_NAMES.index("Saturday")).cast("int")


def day_part(ts: Column) -> Column:
    hour = F.hour(ts)
    return (
        when(hour.between(7, 9) | hour.between(17, 19), "peak")
        .when(hour.between(10, 16), "midday")
        .when(hour.between(20, 23), "evening")
        .when(hour.between(0, 6), "night")
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Extract calendar features from a timestamp, using ISO weeks with Monday as day 0."""
    return {
        "day_of_week": F.weekday(ts),
        "hour_of_day": F.hour(ts),
        "minute_of_hour": minute(ts),
        "day_of_month": dayofmonth(ts),
        "month": month(ts),
        "week_of_year": weekofyear(ts),
        "weekend_flag": weekend_flag(ts),
    }


def _cyclical_encode(
    index: Column, period: int, trig_fn: Callable[[float], float]
) -> Column:
    # Rounding removes floating-point error around 0, and adding 0.0 normalizes -0.0 to 0.0.
    values = [round(trig_fn(math.tau * i / period), 12) + 0.0 for i in range(period)]
    return lit(values)[index]


def cyclical_columns(ts: Column) -> dict[str, Column]:
    """Encode hour and weekday as sine/cosine features, so 23:00 is adjacent to midnight."""
    return {
        "hour_sin": _cyclical_encode(F.hour(ts), HOURS_PER_DAY, math.sin),
        "hour_cos": _cyclical_encode(F.hour(ts), HOURS_PER_DAY, math.cos),
        "dow_sin": _cyclical_encode(F.weekday(ts), len(DAY_NAMES), math.sin),
        "dow_cos": _cyclical_encode(F.weekday(ts), len(DAY_NAMES), math.cos),
    }
