"""DuckDB batch queries that reproduce the final output tables of the streaming jobs."""

from roadflow.queries.analytics_sql import rounded_mean
from roadflow.queries.maintenance_sql import APPLY_RECORD_EDITS
from roadflow.queries.monitoring_sql import PREDICTION_OUTCOMES
from roadflow.queries.preparation_sql import PREPARE_READINGS

STREAM_PREPARE_READINGS = PREPARE_READINGS

STREAM_RECORD_EDITS = APPLY_RECORD_EDITS

STREAM_PREDICTION_OUTCOMES = PREDICTION_OUTCOMES

STREAM_HOURLY_PROFILE = f"""
SELECT road_id, hour(ts)::INT AS hour_of_day, count(*) AS record_count,
       count(*) FILTER (congestion_level = 'High') AS high_records,
       {rounded_mean("vehicle_count")} AS avg_vehicles, {rounded_mean("average_speed")} AS avg_speed
FROM traffic_records GROUP BY ALL
"""

STREAM_ROAD_STATE = """
SELECT road_id, id, ts, vehicle_count, average_speed, congestion_level,
       list(vehicle_count) OVER (w ROWS 11 PRECEDING) AS recent_counts
FROM traffic_records WINDOW w AS (PARTITION BY road_id ORDER BY ts, id)
QUALIFY lead(id) OVER w IS NULL
"""

STREAM_HISTORY = """
SELECT *, CASE WHEN NOT is_late THEN coalesce(list(vehicle_count) OVER earlier, []) END
          AS recent_counts
FROM (
    SELECT id, road_id, ts, vehicle_count,
           ts < max(ts) OVER (PARTITION BY road_id ORDER BY id) AS is_late
    FROM traffic_records
)
WINDOW earlier AS (
    PARTITION BY road_id, is_late ORDER BY id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
)
"""
