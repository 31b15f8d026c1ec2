"""DuckDB reference SQL for the dashboard, lookup and detour queries."""


def rounded_mean(column: str) -> str:
    return f"round(avg({column}) + sign(avg({column})) * 1e-9, 1)"


TABLE_COUNTS = """
SELECT 'roads' AS table_name, count(*) AS row_count FROM roads
UNION ALL SELECT 'traffic_records', count(*) FROM traffic_records
UNION ALL SELECT 'predictions', count(*) FROM predictions
"""

CONGESTION_SUMMARY = """
SELECT road_id, congestion_level, count(*) AS record_count FROM traffic_records GROUP BY ALL
"""

CONGESTION_PIVOT = """
SELECT road_id,
       count(*) FILTER (congestion_level = 'Low') AS low_records,
       count(*) FILTER (congestion_level = 'Medium') AS medium_records,
       count(*) FILTER (congestion_level = 'High') AS high_records,
       count(*) FILTER (congestion_level NOT IN ('Low', 'Medium', 'High')) AS other_records
FROM traffic_records GROUP BY ALL
"""

HOURLY_PROFILE = f"""
SELECT road_id, hour(ts)::INT AS hour_of_day, {rounded_mean("vehicle_count")} AS avg_vehicles,
       {rounded_mean("average_speed")} AS avg_speed
FROM traffic_records GROUP BY ALL
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"coalesce(max(avg_vehicles) FILTER (hour_of_day = {hour}), 0) AS h{hour:02d}"
    for hour in range(24)
)

HOURLY_HEATMAP = (
    f"SELECT road_id, {_HOUR_PIVOT_COLUMNS} FROM ({HOURLY_PROFILE}) GROUP BY road_id"
)

DASHBOARD_REFRESH = (
    f"SELECT * FROM ({CONGESTION_PIVOT}) JOIN ({HOURLY_HEATMAP}) USING (road_id)"
)

DAY_PART_PROFILE = """
SELECT road_id, (isodow(ts) > 5)::INT AS weekend_flag,
       CASE WHEN hour(ts) < 7 THEN 'night' WHEN hour(ts) < 10 THEN 'peak'
            WHEN hour(ts) < 17 THEN 'midday' WHEN hour(ts) < 20 THEN 'peak'
            ELSE 'evening' END AS day_part,
       count(*) AS record_count, avg(vehicle_count) AS avg_vehicles,
       avg(average_speed) AS avg_speed, avg((congestion_level = 'High')::INT) AS high_share
FROM traffic_records GROUP BY ALL
"""

CONGESTION_EPISODES = """
WITH marked AS (
    SELECT *, coalesce(congestion_level <> 'High' OR lag(congestion_level) OVER w <> 'High'
                       OR ts > lag(ts) OVER w + INTERVAL 1800 SECOND, true) AS starts
    FROM traffic_records WINDOW w AS (PARTITION BY road_id ORDER BY ts, id)
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY road_id ORDER BY ts, id) AS run FROM marked)
SELECT first(id ORDER BY ts, id) AS first_id, road_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS record_count, max(vehicle_count) AS peak_vehicles,
       min(average_speed) AS lowest_speed
FROM runs WHERE congestion_level = 'High' GROUP BY road_id, run
"""

FILTER_RECORDS = """
SELECT * FROM traffic_records
WHERE road_id = 'KD7' AND ts >= '2025-01-06' AND ts < '2025-02-03' AND congestion_level = 'High'
"""

LATEST_READINGS = """
SELECT *, row_number() OVER (ORDER BY ts DESC, id DESC) AS row_no
FROM traffic_records QUALIFY row_no <= 500
"""

EXPORT_RECORDS = """
SELECT *, row_number() OVER (ORDER BY ts DESC, id DESC) AS row_no
FROM traffic_records WHERE congestion_level = 'High' QUALIFY row_no <= 500
"""

LOOKUP_RECORDS = """
SELECT r.*, road_name, road_type, capacity
FROM traffic_records r LEFT JOIN roads USING (road_id)
WHERE id IN (SELECT record_id FROM record_edits)
"""

LIST_ROADS = "SELECT *, row_number() OVER (ORDER BY road_id) AS row_no FROM roads"

ORPHAN_ROADS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, road_id, count(*) AS orphan_rows
    FROM {table} ANTI JOIN roads USING (road_id) WHERE road_id IS NOT NULL GROUP BY ALL
    """
    for table in (
        "raw_readings",
        "record_uploads",
        "scoring_requests",
        "traffic_records",
        "predictions",
    )
)

_NEWEST_FIRST = "ORDER BY created_at DESC NULLS LAST, id DESC"

LATEST_PREDICTIONS = f"""
SELECT *, row_number() OVER ({_NEWEST_FIRST}) AS row_no FROM predictions QUALIFY row_no <= 200
"""

PREDICTION_HISTORY = f"""
SELECT 'all' AS scope, row_number() OVER ({_NEWEST_FIRST}) AS row_no, *
FROM predictions QUALIFY row_no <= 50
UNION ALL
SELECT 'road', row_number() OVER (PARTITION BY road_id {_NEWEST_FIRST}) AS row_no, *
FROM predictions QUALIFY row_no <= 50
"""

PREDICTED_LEVEL_SHARE = f"""
SELECT *, 100 * prediction_count / sum(prediction_count) OVER (PARTITION BY scope, road_id)
          AS share_pct
FROM (
    SELECT scope, if(scope = 'all', '*', road_id) AS road_id, predicted_level,
           count(*) AS prediction_count
    FROM ({PREDICTION_HISTORY}) GROUP BY ALL
)
"""

_LATEST_RECORDS = """
SELECT road_id, id, ts, congestion_level FROM traffic_records
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY ts DESC, id DESC) = 1
"""

ROUTE_ADVICE = f"""
SELECT latest.*,
       CASE congestion_level
           WHEN 'High' THEN 'Use alternate route via '
               || coalesce(alt_road_id || ' via ' || via_name, 'available side roads')
           WHEN 'Medium' THEN 'Expect moderate delays — consider travelling 30 min earlier/later.'
           ELSE 'Road is clear — no action required.'
       END AS suggested_action
FROM ({_LATEST_RECORDS}) latest LEFT JOIN alternate_routes USING (road_id)
"""

# Traverse the detour graph, one row per hop. ``path`` holds the roads visited before ``reached``.
_WALKS_CTE = """
WITH RECURSIVE walks(road_id, path, reached) AS (
    SELECT road_id, [road_id], alt_road_id FROM alternate_routes
    UNION ALL
    SELECT w.road_id, list_append(path, reached), r.alt_road_id
    FROM walks w JOIN alternate_routes r ON r.road_id = reached
    WHERE NOT list_contains(path, reached)
)
"""

DETOUR_SEARCH = f"""
{_WALKS_CTE}
SELECT road_id, min_by(reached, len(path)) FILTER (succeeds) AS clear_road_id,
       min(len(path)) FILTER (succeeds) AS hops
FROM (
    SELECT *, NOT list_contains(path, reached) AND reached IN (
        SELECT road_id FROM ({_LATEST_RECORDS}) WHERE congestion_level = 'Low'
    ) AS succeeds
    FROM walks
)
GROUP BY road_id
"""

DETOUR_LOOPS = f"""
{_WALKS_CTE}
SELECT road_id, 'dead_end' AS end_kind, reached AS end_road_id, len(path) AS hops,
       0::BIGINT AS loop_length
FROM walks WHERE reached NOT IN (SELECT road_id FROM alternate_routes)
UNION ALL
SELECT road_id, 'loop', list_min(path[entry:]), entry - 1, len(path) - entry + 1
FROM (SELECT *, list_position(path, reached) AS entry FROM walks) WHERE entry IS NOT NULL
"""
