"""DuckDB SQL equivalents of the cleaning queries."""

LEVEL_NAMES = "['Low', 'Medium', 'High']"

PARSED_TIME = r"""
CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
     AND ts NOT LIKE '0000%' THEN try_cast(ts AS TIMESTAMP) END
"""

_IS_COMPLETE = """
ts::VARCHAR <> '' AND road_id <> '' AND vehicle_count IS NOT NULL AND isfinite(average_speed)
AND congestion_level <> '' AND weather_condition <> '' AND day_of_week IS NOT NULL
AND holiday_flag IS NOT NULL AND special_events <> ''
"""

_IS_NON_NEGATIVE = (
    "vehicle_count >= 0 AND average_speed >= 0 AND NOT isnan(average_speed)"
)


def _encode_level_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE ((list_position({LEVEL_NAMES}, congestion_level) - 1)::INT AS congestion_level)
    FROM {relation} WHERE list_contains({LEVEL_NAMES}, congestion_level)
    """


PARSE_TIMESTAMPS = f"""
SELECT * FROM (SELECT * REPLACE ({PARSED_TIME} AS ts) FROM raw_readings) WHERE ts IS NOT NULL
"""

DROP_INCOMPLETE = f"SELECT * FROM raw_readings WHERE {_IS_COMPLETE}"

DROP_NEGATIVE = f"SELECT * FROM raw_readings WHERE {_IS_NON_NEGATIVE}"

DEDUP_READINGS = """
SELECT * FROM traffic_records
SEMI JOIN (SELECT min(id) AS id, * EXCLUDE (id, created_at) FROM traffic_records GROUP BY ALL)
USING (id)
"""

CLEAN_READINGS = f"""
SELECT DISTINCT * FROM ({PARSE_TIMESTAMPS}) WHERE {_IS_COMPLETE} AND {_IS_NON_NEGATIVE}
"""

ENCODE_LEVEL = _encode_level_sql("traffic_records")

PREPARE_READINGS = _encode_level_sql(f"({CLEAN_READINGS})")

DECODE_LEVEL = f"""
SELECT * FROM ({CLEAN_READINGS}) WHERE list_contains({LEVEL_NAMES}, congestion_level)
"""

CLEANING_AUDIT = f"""
WITH complete AS (SELECT * FROM ({PARSE_TIMESTAMPS}) WHERE {_IS_COMPLETE}),
sizes AS (
    SELECT (SELECT count(*) FROM raw_readings) AS offered,
           (SELECT count(*) FROM ({PARSE_TIMESTAMPS})) AS timed,
           (SELECT count(*) FROM complete) AS filled,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS different,
           (SELECT count(*) FROM ({CLEAN_READINGS})) AS clean,
           (SELECT count(*) FROM ({PREPARE_READINGS})) AS kept
)
SELECT offered AS rows_in, offered - timed AS bad_time, timed - filled AS missing_value,
       filled - different AS repeated, different - clean AS negative_value,
       clean - kept AS unknown_level, kept AS rows_out
FROM sizes
"""

LABEL_BY_RULE = """
SELECT ts, road_id, vehicle_count,
       CASE WHEN r.congestion_level IN ('Low', 'Medium', 'High') THEN r.congestion_level
            WHEN vehicle_count > 500 THEN 'High'
            WHEN vehicle_count > 300 THEN 'Medium'
            WHEN vehicle_count >= 0 THEN 'Low' END AS congestion_level,
       CASE WHEN r.congestion_level IN ('Low', 'Medium', 'High') THEN 'given'
            WHEN vehicle_count >= 0 THEN 'rule'
            ELSE 'none' END AS label_source
FROM raw_readings r
"""

RESAMPLE_READINGS = f"""
WITH voted AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start,
           count(*) OVER (PARTITION BY road_id, slot_start, congestion_level) AS votes
    FROM ({PREPARE_READINGS})
),
slots AS MATERIALIZED (
    SELECT road_id, slot_start, count(*) AS reading_count, avg(vehicle_count) AS vehicle_count,
           avg(average_speed) AS average_speed,
           last(congestion_level ORDER BY votes, congestion_level) AS congestion_level
    FROM voted GROUP BY road_id, slot_start
),
bridges AS (
    SELECT a, b, date_diff('minute', a.slot_start, b.slot_start) // 30 AS span,
           unnest(range(1, span)) AS step
    FROM slots a ASOF JOIN slots b ON a.road_id = b.road_id AND a.slot_start < b.slot_start
    WHERE span <= 4
)
SELECT * FROM slots
UNION ALL
SELECT a.road_id, a.slot_start + INTERVAL 30 MINUTE * step, 0,
       a.vehicle_count + (b.vehicle_count - a.vehicle_count) * step / span,
       a.average_speed + (b.average_speed - a.average_speed) * step / span, NULL
FROM bridges
"""
