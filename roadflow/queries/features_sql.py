"""DuckDB reference SQL for the feature queries, using a single window partition per road."""

from roadflow.queries.preparation_sql import PREPARE_READINGS

_LAGS = (1, 2, 3, 6, 12)
_WINDOWS = (3, 6, 12)
_WEATHER = ("Clear", "Cloudy", "Foggy", "Rainy")
_EVENTS = ("Concert", "Festival", "Match", "None")

_CALENDAR = """
hour(ts)::INT AS hour_of_day, minute(ts)::INT AS minute_of_hour, day(ts)::INT AS day_of_month,
month(ts)::INT AS month, week(ts)::INT AS week_of_year, (isodow(ts) > 5)::INT AS weekend_flag,
round(sin(2 * pi() * hour(ts) / 24), 12) + 0.0 AS hour_sin,
round(cos(2 * pi() * hour(ts) / 24), 12) + 0.0 AS hour_cos,
round(sin(2 * pi() * (isodow(ts) - 1) / 7), 12) + 0.0 AS dow_sin,
round(cos(2 * pi() * (isodow(ts) - 1) / 7), 12) + 0.0 AS dow_cos
"""

_HISTORY = ", ".join(
    [f"lag(vehicle_count, {n}) OVER w AS vehicle_count_lag_{n}" for n in _LAGS]
    + [f"""
        avg(vehicle_count) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS rolling_avg_{n},
        coalesce(stddev_samp(vehicle_count) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0)
            AS rolling_std_{n}
        """ for n in _WINDOWS]
    + ["""
        coalesce((vehicle_count - lag(vehicle_count) OVER w)
                 / nullif(lag(vehicle_count) OVER w, 0), 0) AS traffic_growth_rate
        """]
)

_INDICATORS = ", ".join(
    [
        f"(weather_condition = '{value}')::INT AS weather_{value.lower()}"
        for value in _WEATHER
    ]
    + [
        f"(special_events = '{value}')::INT AS event_{value.lower()}"
        for value in _EVENTS
    ]
)

_KNOWN_ROADS = f"""
SELECT road_id, row_number() OVER (ORDER BY road_id) - 1 AS road_id_enc
FROM (SELECT DISTINCT road_id FROM ({PREPARE_READINGS}))
"""

BUILD_FEATURE_MATRIX = f"""
SELECT road_id, row_number() OVER w AS seq, ts, congestion_level, vehicle_count, average_speed,
       (isodow(ts) - 1)::INT AS day_of_week, holiday_flag, {_CALENDAR}, {_HISTORY},
       if(vehicle_count = 0, 0, (100 - average_speed) / 100) AS speed_drop_rate,
       vehicle_count / 700 AS volume_capacity_ratio, {_INDICATORS}, road_id_enc
FROM ({PREPARE_READINGS}) p JOIN ({_KNOWN_ROADS}) USING (road_id)
WINDOW w AS (
    PARTITION BY road_id
    ORDER BY ts, vehicle_count, average_speed, congestion_level, weather_condition, p.day_of_week,
             holiday_flag, special_events
)
QUALIFY seq > 12
"""

CALENDAR_FEATURES = f"""
SELECT id, ts, (isodow(ts) - 1)::INT AS day_of_week, dayname(ts) AS day_name, {_CALENDAR}
FROM traffic_records
"""

LAG_ROLLING_FEATURES = f"""
SELECT id, road_id, ts, vehicle_count, {_HISTORY}
FROM traffic_records WINDOW w AS (PARTITION BY road_id ORDER BY ts, id)
"""

REFRESH_FEATURES = f"""
WITH affected AS (
    SELECT id, if(created_at >= '2025-03-01', 'inserted', 'updated') AS change_type
    FROM traffic_records
    QUALIFY bool_or(created_at >= '2025-03-01')
        OVER (PARTITION BY road_id ORDER BY ts, id ROWS 12 PRECEDING)
)
SELECT * FROM affected JOIN ({LAG_ROLLING_FEATURES}) USING (id)
"""

CAPACITY_RATIOS = """
SELECT id, road_id, vehicle_count / 700 AS volume_capacity_ratio,
       if(capacity > 0, capacity, 700) AS capacity_used,
       vehicle_count / capacity_used AS own_capacity_ratio,
       if(vehicle_count > 0, (100 - average_speed) / 100, 0) AS speed_drop_rate
FROM traffic_records LEFT JOIN roads USING (road_id)
"""

FLAG_HOLIDAYS = """
SELECT id, road_id, ts, listed::INT AS holiday_flag, r.holiday_flag AS stored_flag,
       r.holiday_flag IS DISTINCT FROM listed::INT AS differs
FROM (SELECT *, ts::DATE IN (SELECT holiday_date FROM holidays) AS listed FROM traffic_records) r
"""


def _one_hot_sql(table: str, column: str, value: str) -> str:
    """Return SQL to one-hot encode ``value`` over the distinct ``column`` values in ``table``."""
    vocabulary_sql = f"(SELECT list_sort(list_distinct(list({column}))) FROM {table})"
    return f"[coalesce(known = {value}, false)::INT FOR known IN {vocabulary_sql}]"


ONE_HOT_CATEGORIES = f"""
SELECT id, {_one_hot_sql("traffic_records", "weather_condition", "r.weather_condition")} AS weather_flags,
       {_one_hot_sql("traffic_records", "special_events", "r.special_events")} AS event_flags
FROM traffic_records r
"""

ROAD_CODES = f"""
SELECT road_id, k.road_id_enc IS NOT NULL AS is_known,
       coalesce(k.road_id_enc, ('0x' || md5(road_id)[:8])::BIGINT % 100) AS road_id_enc
FROM ({_KNOWN_ROADS}) k
FULL JOIN (SELECT DISTINCT road_id FROM scoring_requests WHERE road_id IS NOT NULL) USING (road_id)
"""

_REQUEST_INPUTS = """
SELECT *, [coalesce(given[-n], given[1], vehicle_count) FOR n IN range(1, 13)] AS newest_first
FROM (
    SELECT DISTINCT request_id, road_id, ts, coalesce(vehicle_count, 400) AS vehicle_count,
           if(isfinite(average_speed), average_speed, 35) AS average_speed,
           coalesce(weather, 'Clear') AS weather_condition,
           coalesce(holiday_flag, 0) AS holiday_flag,
           coalesce(special_event, 'None') AS special_events,
           [entry FOR entry IN recent_counts IF entry IS NOT NULL] AS given
    FROM scoring_requests WHERE road_id IS NOT NULL AND ts IS NOT NULL
)
"""


def _history_features_sql(stddev_func: str) -> str:
    lags = [f"newest_first[{n}] AS vehicle_count_lag_{n}" for n in _LAGS]
    rolling = [f"""list_avg(newest_first[:{n}]) AS rolling_avg_{n},
            {stddev_func}(newest_first[:{n}]) AS rolling_std_{n}""" for n in _WINDOWS]
    return ", ".join(lags + rolling)


REQUEST_FEATURES = f"""
SELECT request_id, vehicle_count, average_speed, (isodow(ts) - 1)::INT AS day_of_week, holiday_flag,
       {_CALENDAR}, {_history_features_sql("list_stddev_pop")},
       (vehicle_count - newest_first[1]) / greatest(newest_first[1], 1) AS traffic_growth_rate,
       (100 - average_speed) / 100 AS speed_drop_rate,
       vehicle_count / 700 AS volume_capacity_ratio, {_INDICATORS}, road_id_enc
FROM ({_REQUEST_INPUTS}) JOIN ({ROAD_CODES}) USING (road_id)
"""

HISTORY_FEATURES = f"""
SELECT request_id, {_history_features_sql("list_stddev_samp")},
       coalesce((vehicle_count - newest_first[1]) / nullif(newest_first[1], 0), 0)
           AS traffic_growth_rate,
       if(vehicle_count > 0, (100 - average_speed) / 100, 0) AS speed_drop_rate
FROM ({_REQUEST_INPUTS})
"""

ALIGN_REQUEST_FEATURES = f"""
WITH processed AS ({PREPARE_READINGS}),
regular AS (
    SELECT request_id,
           CASE WHEN weather_condition IN {_WEATHER} THEN weather_condition END AS weather,
           CASE WHEN special_events IN {_EVENTS} THEN special_events END AS event
    FROM ({_REQUEST_INPUTS})
),
numbers AS (
    SELECT request_id, road_id_enc,
           [*COLUMNS(lambda name: name !~ '(request|weather|event|road)_.*')]::DOUBLE[] AS front
    FROM ({REQUEST_FEATURES})
)
SELECT request_id,
       front || {_one_hot_sql("processed", "weather_condition", "weather")}::DOUBLE[]
             || {_one_hot_sql("processed", "special_events", "event")}::DOUBLE[]
             || [road_id_enc::DOUBLE] AS features
FROM numbers JOIN regular USING (request_id)
"""

ATTACH_REQUEST_HISTORY = """
SELECT request_id, q.road_id, q.ts,
       coalesce(list_reverse(max_by(r.vehicle_count, (r.ts, r.id), 12) FILTER (r.id IS NOT NULL)),
                []) AS stored_counts,
       max(r.ts) AS newest_ts
FROM (SELECT DISTINCT request_id, road_id, ts FROM scoring_requests) q
LEFT JOIN traffic_records r ON r.road_id = q.road_id AND r.ts < q.ts
WHERE q.road_id IS NOT NULL AND q.ts IS NOT NULL
GROUP BY ALL
"""


def _split_label_sql(order_by: str) -> str:
    train_count = "count(*) OVER () - ceil(count(*) OVER () / 5)"
    return (
        f"if(row_number() OVER (ORDER BY {order_by}) > {train_count}, 'test', 'train')"
    )


ORDERED_SPLIT = f"""
SELECT road_id, seq, ts, congestion_level, row_number() OVER (ORDER BY road_id, seq) AS row_no,
       {_split_label_sql("road_id, seq")} AS split
FROM ({BUILD_FEATURE_MATRIX})
"""

TIME_SPLIT = f"""
SELECT road_id, seq, ts, congestion_level, {_split_label_sql("ts, road_id, seq")} AS split
FROM ({BUILD_FEATURE_MATRIX})
"""

SEQUENCE_WINDOWS = f"""
SELECT road_id, seq, congestion_level,
       list(vector) OVER (
           PARTITION BY road_id ORDER BY seq ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       ) AS time_steps
FROM (
    SELECT road_id, seq, congestion_level,
           [*COLUMNS(* EXCLUDE (road_id, seq, ts, congestion_level))]::DOUBLE[] AS vector
    FROM ({BUILD_FEATURE_MATRIX})
)
QUALIFY seq >= 19
"""
