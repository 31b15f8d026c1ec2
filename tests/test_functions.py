"""Edge-case tests for column expressions, with hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from roadflow.functions import levels, numbers, times, traffic
from roadflow.schemas import INT
from roadflow.sources.tables import create_literal_df

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 47, 31, 250000)


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type, values):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_round_half_away_tolerates_floating_point_error(apply):
    values = [0.25, -0.25, 12.35 - 1e-12, 12.35 - 1e-6, None]
    rounded = apply(lambda value: numbers.round_half_away(value, 1), "double", values)
    assert rounded == [0.3, -0.3, 12.4, 12.3, None]


def test_round_half_even_tolerates_floating_point_error(apply):
    values = [0.125, 0.135, 0.125 + 1e-12, 0.135 - 1e-12, 0.125 + 1e-6]
    rounded = apply(lambda value: numbers.round_half_even(value, 2), "double", values)
    assert rounded == [0.12, 0.14, 0.12, 0.14, 0.13]


def test_parse_integer_accepts_zero_fraction_and_rejects_overflow(apply):
    values = ["412", "412.00", "-7", "412.5", " 4", "1e3", "2147483648", "4\n", ""]
    parsed = apply(lambda value: numbers.parse_integer(value, INT), "string", values)
    assert parsed == [412, 412, -7] + [None] * 6


def test_parse_time_falls_back_from_iso_to_custom_formats(apply):
    values = [
        "2025-03-09T02:30",
        "09/03/2025 02:30",
        "31/02/2025 10:00",
        "09/03/2025 02:30 x",
    ]
    parsed = apply(
        lambda value: times.parse_time(value, ["dd/MM/yyyy HH:mm"]), "string", values
    )
    assert parsed == [datetime(2025, 3, 9, 2, 30)] * 2 + [None] * 2


def test_parse_time_requires_exact_format_match(apply):
    wrapped = [
        template.format("09/03/2025 02:30")
        for template in ('"{}"', " {}", "{} ", "{}\n", "{}:00")
    ]
    malformed = [
        "9/3/2025 02:30",
        "09/03/25 02:30",
        "09/03/0000 02:30",
        "09/03/+12025 02:30",
    ]
    values = [*wrapped, *malformed, "09/03/2025 24:00", "2025-03-09", ""]
    parsed = apply(
        lambda value: times.parse_time(value, ["dd/MM/yyyy HH:mm"]), "string", values
    )
    assert parsed == [None] * len(values)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.whole_minute, datetime(2025, 3, 9, 2, 47)),
        (times.half_hour, datetime(2025, 3, 9, 2, 30)),
        (times.minute_text, "2025-03-09 02:47"),
        (
            times.epoch_seconds,
            (DST_GAP_TIMESTAMP - datetime(1970, 1, 1)).total_seconds(),
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(apply, function, expected):
    assert apply(function, "timestamp_ntz", [DST_GAP_TIMESTAMP]) == [expected]


def test_last_monday_of_2024_starts_iso_week_one(apply):
    def extract_calendar_fields(ts):
        return array(*times.calendar_columns(ts).values())

    actual = apply(
        extract_calendar_fields, "timestamp_ntz", [datetime(2024, 12, 30, 23, 59)]
    )
    assert actual == [[0, 23, 59, 30, 12, 1, 0]]


def test_day_part_end_hours_are_inclusive(apply):
    timestamps = [
        datetime(2025, 1, 6, hour, 59) for hour in (6, 7, 9, 10, 16, 17, 19, 20, 23)
    ]
    expected = "night peak peak midday midday peak peak evening evening".split()
    assert apply(times.day_part, "timestamp_ntz", timestamps) == expected


def test_rule_thresholds_are_exclusive(apply):
    assert apply(levels.code_by_rule, "long", [300, 301, 500, 501, None]) == [
        0,
        1,
        1,
        2,
        None,
    ]


def test_only_scoring_formula_reports_speed_drop_at_zero_vehicle_count(apply):
    def compute_drop_rates(count):
        return array(
            [traffic.speed_drop_rate(lit(40.0), count, f) for f in traffic.Formulas]
        )

    assert apply(compute_drop_rates, "long", [0, 10]) == [[0.0, 0.6], [0.6, 0.6]]
