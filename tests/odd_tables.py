"""A small synthetic test dataset dominated by edge cases.

The data is skewed, with over a third of the rows on one road. Timestamps include ties and values in
a daylight-saving gap. Strings contain quotes, line breaks, leading and trailing spaces, and
characters whose UTF-16 sort order differs from code point order.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from roadflow.schemas import MEASUREMENT_FIELDS
from tests.builders import write_table

NAN, INFINITY = float("nan"), float("inf")

LISTED_ROADS = [
    "KD7",
    "AV99",
    "AV100",
    "av99",
    " AV99",
    "Ａ",
    "\U0001d538",
    'a,"b"',
    "*",
]
UNUSED_ROADS = [f"U{i}" for i in range(6)]
_ROADS = ["KD7"] * 5 + LISTED_ROADS
_LEVELS = ["Low", "Medium", "High", "High"] * 5 + ["low", "High ", ""]
_WEATHER = ["Clear", "Rainy", "Cloudy"] * 5 + [
    "rainy",
    " Clear",
    "NA",
    "é",
    "é",
    "",
    None,
]
_EVENTS = ["None", "Match"] * 8 + [
    '"Open", air',
    "two\nlines",
    "cr\r\nlf\r",
    "\\",
    " ",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00",
    "0000-01-01 10:00",
    "2025-03-01 24:00",
    "2025-03-01 10:00:60",
    "2025-03-01",
    "2025-03-01 10:00\n",
    " 2025-03-01 10:00",
    "2025-3-1 10:00",
    "2025-03-01 10:00:00.5",
    "2025-03-01T10:00:00Z",
]
_DAYS = [datetime(2024, 12, 30), datetime(2025, 2, 2, 21), datetime(2025, 3, 9)]
_CREATED_AT_VALUES = [
    None,
    datetime(2025, 2, 15),
    datetime(2025, 2, 16),
    datetime(2025, 2, 28),
] * 6 + [
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30, 0, 123456),
]


def _random_timestamp(rng: Random, fractions: bool = True) -> datetime:
    seconds = rng.choice([0, 0, 0, 1, 900, 1799] + [0.000001, 1799.999999] * fractions)
    return rng.choice(_DAYS) + timedelta(
        minutes=30 * rng.randrange(12), seconds=seconds
    )


def _random_timestamp_string(rng: Random, invalid_rate: float) -> str | None:
    if rng.random() < invalid_rate:
        return rng.choice(_INVALID_TIMESTAMPS)
    format_args = rng.choice(" T"), rng.choice(["minutes", "seconds"])
    return _random_timestamp(rng, fractions=False).isoformat(*format_args)


def _random_measurements(rng: Random, missing_rate: float = 0.0) -> dict[str, object]:
    values = {
        "vehicle_count": rng.choice(
            [0, 0, -1, 300, 301, 500, 501, 4095, *range(7, 900, 61)]
        ),
        "average_speed": rng.choice(
            [0.0, -9.9, 255.0, 4.95, 5.0, 12.25, 12.35, 61.7, 120.5]
        ),
        "congestion_level": rng.choice(_LEVELS),
        "weather_condition": rng.choice(_WEATHER),
        "holiday_flag": rng.choice([0] * 12 + [1, 2, None]),
        "special_events": rng.choice(_EVENTS),
    }
    if rng.random() < missing_rate:
        missing_values = [(name, None) for name in values] + [
            ("average_speed", NAN)
        ] * 2
        values.update([rng.choice(missing_values)])
    return values


def _make_raw_readings(rng: Random) -> list[dict]:
    rows = [
        {
            "ts": _random_timestamp_string(rng, 0.05),
            "road_id": rng.choice(_ROADS * 3 + [None, "", "rare"]),
            "day_of_week": rng.randrange(7),
            **_random_measurements(rng, 0.05),
        }
        for _ in range(1200)
    ]
    return rows + rng.choices(rows, k=100) + [{**rows[0], "average_speed": INFINITY}]


def _make_requests(rng: Random) -> list[dict]:
    def make_request(index: int) -> dict:
        values = _random_measurements(rng, 0.3)
        history = [
            rng.choice([None, 0, -3, 250, 611]) for _ in range(rng.choice([0, 2, 30]))
        ]
        return {
            **values,
            "request_id": 2**40 - 7 * index,
            "road_id": rng.choice([*_ROADS, None, "", "nowhere", "U1"]),
            "ts": rng.choice([_random_timestamp(rng)] * 9 + [None]),
            "average_speed": rng.choice([values["average_speed"]] * 9 + [-INFINITY]),
            "weather": rng.choice([values["weather_condition"], "Foggy"]),
            "special_event": values["special_events"],
            "recent_counts": rng.choice([history, history, None]),
            "received_at": _random_timestamp(rng),
        }

    rows = [make_request(i) for i in range(150)]
    return rows + rng.choices(rows, k=30)


def _make_record_edits(rng: Random, record_ids: list[int]) -> list[dict]:
    target_ids = [*record_ids[:60], *record_ids[:1] * 30, -5, 1]
    field_names = [*MEASUREMENT_FIELDS, "road_id", "Vehicle_Count", None]
    return [
        {
            "edit_id": 3 * i - 20,
            "record_id": rng.choice(target_ids),
            "op": rng.choice(["update"] * 12 + ["delete", "Delete"]),
            "set_fields": rng.choice(
                [rng.choices(field_names, k=n) for n in (0, 1, 2, 4)] + [None]
            ),
            "edited_at": _random_timestamp(rng),
            **_random_measurements(rng, 0.4),
        }
        for i in rng.sample(range(300), 300)
    ]


def _make_road_edits(rng: Random) -> list[dict]:
    target_ids = [
        *UNUSED_ROADS,
        *["U0"] * 8,
        "KD7",
        " AV99",
        "new",
        " new ",
        "New",
        "\tx",
        " ",
        None,
    ]
    return [
        {
            "edit_id": 5 * i,
            "road_id": rng.choice(target_ids),
            "op": rng.choice(["insert", "update", "update", "delete"] * 4 + ["INSERT"]),
            "road_name": rng.choice([f" Name {i} "] * 4 + [None, None, "  "]),
            "road_type": rng.choice([None, None, "Ring", ""]),
            "capacity": rng.choice([None, None, 0, i]),
            "edited_at": _random_timestamp(rng),
        }
        for i in rng.sample(range(250), 250)
    ]


def _make_routes() -> list[dict]:
    chain = [f"C{i}" for i in range(20)]
    edges = [
        *zip(chain, [*chain[1:], "KD7"], strict=True),
        *zip(LISTED_ROADS[:5], [*LISTED_ROADS[1:5], "AV99"], strict=True),
        ("*", "*"),
        ("Ａ", "unlisted"),
    ]
    return [
        {"road_id": src, "alt_road_id": dst, "via_name": f" past {dst} "}
        for src, dst in edges
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    record_ids = rng.sample(range(2**33, 2**33 + 5000), 600)
    tables = {
        "raw_readings": _make_raw_readings(rng),
        "roads": [
            {
                "road_id": name,
                "road_name": name,
                "capacity": rng.choice([None, 0, -1, 950]),
            }
            for name in LISTED_ROADS + UNUSED_ROADS
        ],
        "traffic_records": [
            {
                "id": record_id,
                "road_id": rng.choice([*_ROADS * 3, "unlisted", ""]),
                "ts": _random_timestamp(rng),
                "created_at": rng.choice(_CREATED_AT_VALUES),
                **_random_measurements(rng),
            }
            for record_id in record_ids
        ],
        "predictions": [
            {
                "id": 2 * i,
                "road_id": rng.choice([*_ROADS, "U5"]),
                "ts": _random_timestamp(rng),
                "predicted_level": rng.choice(_LEVELS),
                "created_at": rng.choice(_CREATED_AT_VALUES),
            }
            for i in range(250)
        ],
        "scoring_requests": _make_requests(rng),
        "record_uploads": [
            {
                "upload_id": 900 - i,
                "batch_id": rng.randrange(70),
                "road_id": rng.choice(_ROADS * 3 + [None, "kd7"]),
                "ts": _random_timestamp_string(rng, 0.08),
                **_random_measurements(rng, 0.1),
            }
            for i in range(200)
        ],
        "record_edits": _make_record_edits(rng, record_ids),
        "road_edits": _make_road_edits(rng),
        "prediction_deletes": [
            {"prediction_id": pred_id, "requested_at": _DAYS[0]}
            for pred_id in (None, 3, 4, 4, 498)
        ],
        "alternate_routes": _make_routes(),
        "holidays": [{"holiday_date": date(2025, 3, day)} for day in (9, 9, 20)],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return str(output_dir)
