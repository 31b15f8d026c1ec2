"""DuckDB reference SQL for the exploratory queries."""

from roadflow.queries.preparation_sql import LEVEL_NAMES, PREPARE_READINGS

_PROCESSED_CTE = f"WITH processed AS MATERIALIZED ({PREPARE_READINGS})"
_LEVEL_NAME = f"{LEVEL_NAMES}[congestion_level + 1] AS level_name"
_NUMERIC_COLUMNS = (
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "day_of_week",
    "holiday_flag",
)

NETWORK_HOURLY_MEAN = f"""
{_PROCESSED_CTE}
SELECT hour(ts)::INT AS hour_of_day, avg(vehicle_count) AS avg_vehicles FROM processed GROUP BY ALL
"""

LEVEL_DISTRIBUTION = f"""
{_PROCESSED_CTE} SELECT {_LEVEL_NAME}, count(*) AS reading_count FROM processed GROUP BY ALL
"""

WEEKDAY_LEVEL_COUNTS = f"""
{_PROCESSED_CTE},
named AS (SELECT dayname(ts) AS day_name, {_LEVEL_NAME} FROM processed),
grid AS (
    SELECT dayname(DATE '2024-01-01' + range::INT) AS day_name, unnest({LEVEL_NAMES}) AS level_name
    FROM range(7)
)
SELECT day_name, grid.level_name,
       sum((named.level_name = grid.level_name)::INT)::BIGINT AS reading_count
FROM grid LEFT JOIN named USING (day_name) GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
SELECT 'shape' AS section, 'readings' AS row_key, 'rows' AS column_key, count(*)::DOUBLE AS figure
FROM ({PREPARE_READINGS})
UNION ALL SELECT 'hourly_mean', printf('%02d', hour_of_day), 'vehicle_count', avg_vehicles
FROM ({NETWORK_HOURLY_MEAN})
UNION ALL SELECT 'level_count', level_name, 'rows', reading_count FROM ({LEVEL_DISTRIBUTION})
UNION ALL SELECT 'weekday_level', * FROM ({WEEKDAY_LEVEL_COUNTS})
"""

DESCRIBE_READINGS = _PROCESSED_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
           if('{name}' = 'ts', NULL, stddev_samp(v)) AS std_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
           quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT {value}::DOUBLE AS v FROM processed)
    """
    for name, value in [
        ("ts", "epoch(ts)"),
        *zip(_NUMERIC_COLUMNS, _NUMERIC_COLUMNS, strict=True),
    ]
)

CORRELATION_MATRIX = _PROCESSED_CTE + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END
               AS correlation
    FROM processed
    """ for a in _NUMERIC_COLUMNS for b in _NUMERIC_COLUMNS)

SPEED_VOLUME_DENSITY = f"""
{_PROCESSED_CTE}
SELECT {_LEVEL_NAME}, vehicle_count // 50 * 50 AS count_from,
       floor(average_speed / 5)::BIGINT * 5 AS speed_from, count(*) AS reading_count
FROM processed GROUP BY ALL
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(vehicle_count) FILTER (hour(ts) = {hour}) AS h{hour:02d}"
    for hour in range(24)
)

ROAD_HOUR_MEANS = f"{_PROCESSED_CTE} SELECT road_id, {_HOUR_PIVOT_COLUMNS} FROM processed GROUP BY road_id"

WEATHER_EVENT_IMPACT = f"""
{_PROCESSED_CTE}
SELECT weather_condition, special_events, count(*) AS reading_count,
       avg((congestion_level = 2)::INT) AS high_share,
       sum(vehicle_count) / nullif(sum(usual_count), 0) AS count_ratio,
       sum(average_speed) / nullif(sum(usual_speed), 0) AS speed_ratio
FROM (
    SELECT *, avg(vehicle_count) OVER w AS usual_count, avg(average_speed) OVER w AS usual_speed
    FROM processed WINDOW w AS (PARTITION BY road_id, hour(ts))
)
GROUP BY ALL
"""

READING_GAPS = f"""
{_PROCESSED_CTE}
SELECT *, epoch(gap_end - gap_start)::BIGINT AS gap_seconds,
       ceil(gap_seconds / 1800)::BIGINT - 1 AS missed_readings
FROM (
    SELECT road_id, lag(ts) OVER (PARTITION BY road_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM processed
)
WHERE gap_seconds > 1800
"""
