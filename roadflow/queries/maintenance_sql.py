"""DuckDB reference SQL for the maintenance queries. Road edits are replayed one at a time."""

from roadflow.queries.preparation_sql import PARSED_TIME

_FIELDS = [
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "weather_condition",
    "holiday_flag",
    "special_events",
]

INITIALIZE_STORE = """
SELECT *, false AS is_new FROM roads
UNION ALL
SELECT trim(road_id, ' ') AS new_id, trim(road_name, ' '), coalesce(road_type, 'Urban'),
       coalesce(capacity, 700), edited_at, true
FROM road_edits
WHERE op = 'insert' AND new_id <> '' AND trim(road_name, ' ') <> ''
    AND new_id NOT IN (SELECT road_id FROM roads)
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY edit_id) = 1
"""

VALIDATE_UPLOADS = f"""
SELECT *, CASE WHEN road_id IS NULL THEN 'missing_road'
               WHEN ts IS NULL THEN 'bad_time'
               WHEN vehicle_count IS NULL THEN 'missing_count'
               WHEN average_speed IS NULL THEN 'missing_speed'
               WHEN congestion_level IS NULL THEN 'missing_level'
               WHEN road_id NOT IN (SELECT road_id FROM roads) THEN 'unknown_road' END AS reason
FROM (
    SELECT * REPLACE (
        {PARSED_TIME} AS ts, if(isnan(average_speed), NULL, average_speed) AS average_speed,
        coalesce(weather_condition, 'Clear') AS weather_condition,
        coalesce(holiday_flag, 0) AS holiday_flag,
        coalesce(special_events, 'None') AS special_events
    )
    FROM record_uploads
)
"""

BULK_LOAD_RECORDS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM traffic_records) + row_number() OVER (ORDER BY upload_id)
           AS id,
       road_id, {PARSED_TIME} AS ts, {", ".join(_FIELDS)},
       TIMESTAMP '2025-03-18' AS created_at, upload_id
FROM record_uploads
WHERE batch_id NOT IN (SELECT batch_id FROM ({VALIDATE_UPLOADS}) WHERE reason IS NOT NULL)
"""

RECORD_EDIT_OUTCOMES = f"""
SELECT edit_id, record_id,
       CASE WHEN op NOT IN ('update', 'delete') THEN 'bad_op'
            WHEN op = 'update' AND list_has_any(set_fields, {_FIELDS}) IS NOT true THEN 'no_fields'
            WHEN record_id NOT IN (SELECT id FROM traffic_records) OR EXISTS (
                SELECT 1 FROM record_edits d
                WHERE d.op = 'delete' AND d.record_id = e.record_id AND d.edit_id < e.edit_id
            ) THEN 'not_found'
            WHEN op = 'delete' THEN 'deleted'
            WHEN (list_contains(set_fields, 'vehicle_count') AND vehicle_count IS NULL)
                OR (list_contains(set_fields, 'average_speed')
                    AND isnan(average_speed) IS NOT false)
                OR (list_contains(set_fields, 'congestion_level') AND congestion_level IS NULL)
                THEN 'refused'
            ELSE 'updated' END AS outcome
FROM record_edits e
"""

_FINAL_VALUES = ", ".join(f"""
    coalesce(last([e.{field}] ORDER BY edit_id)
                 FILTER (outcome = 'updated' AND list_contains(set_fields, '{field}')),
             [first(r.{field})])[1] AS {field}
    """ for field in _FIELDS)

APPLY_RECORD_EDITS = f"""
SELECT id, road_id, ts, {_FINAL_VALUES}, created_at
FROM traffic_records r
LEFT JOIN (SELECT * FROM record_edits JOIN ({RECORD_EDIT_OUTCOMES}) USING (edit_id, record_id)) e
    ON record_id = id
GROUP BY id, road_id, ts, created_at
HAVING count(*) FILTER (outcome = 'deleted') = 0
"""

# The state of each road after each of its edits; ``road`` is null while it does not exist.
_ROAD_STATES = """
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY edit_id) AS step,
           target IN (SELECT road_id FROM traffic_records UNION SELECT road_id FROM predictions)
               AS in_use
    FROM (SELECT *, if(op = 'insert', nullif(trim(road_id, ' '), ''), road_id) AS target
          FROM road_edits)
),
states(target, step, edit_id, outcome, road) AS (
    SELECT coalesce(road_id, target), 0::BIGINT, NULL::BIGINT, NULL::VARCHAR,
           CASE WHEN road_id IS NOT NULL
                THEN struct_pack(road_name, road_type, capacity, created_at) END
    FROM roads FULL JOIN (SELECT DISTINCT target FROM steps) ON target = road_id
    UNION ALL
    SELECT e.target, e.step, e.edit_id,
           CASE WHEN op NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
                WHEN e.target IS NULL THEN 'missing_road'
                WHEN op = 'insert' AND coalesce(trim(road_name, ' '), '') = '' THEN 'missing_name'
                WHEN op = 'insert' THEN if(road IS NULL, 'inserted', 'already_exists')
                WHEN op = 'update' AND coalesce(road_name, road_type, capacity::VARCHAR) IS NULL
                    THEN 'no_fields'
                WHEN road IS NULL THEN 'not_found'
                WHEN op = 'update' THEN 'updated'
                ELSE if(in_use, 'in_use', 'deleted') END AS result,
           CASE result
               WHEN 'inserted' THEN struct_pack(
                   road_name := trim(road_name, ' '), road_type := coalesce(road_type, 'Urban'),
                   capacity := coalesce(capacity, 700), created_at := edited_at)
               WHEN 'updated' THEN struct_pack(
                   road_name := coalesce(road_name, road.road_name),
                   road_type := coalesce(road_type, road.road_type),
                   capacity := coalesce(capacity, road.capacity), created_at := road.created_at)
               WHEN 'deleted' THEN NULL
               ELSE road END
    FROM states s JOIN steps e ON e.target IS NOT DISTINCT FROM s.target AND e.step = s.step + 1
)
"""

APPLY_ROAD_EDITS = f"""
{_ROAD_STATES}
SELECT target AS road_id, road.*
FROM (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY target))
WHERE road IS NOT NULL
"""

ROAD_EDIT_OUTCOMES = f"""
{_ROAD_STATES} SELECT edit_id, road_id, outcome FROM road_edits JOIN states USING (edit_id)
"""

RETIRE_ROADS = """
SELECT road_id,
       CASE WHEN road_id NOT IN (SELECT road_id FROM roads) THEN 'not_found'
            WHEN record_rows + prediction_rows > 0 THEN 'in_use'
            ELSE 'deleted' END AS outcome,
       record_rows, prediction_rows
FROM (
    SELECT DISTINCT road_id,
           (SELECT count(*) FROM traffic_records r WHERE r.road_id = e.road_id) AS record_rows,
           (SELECT count(*) FROM predictions p WHERE p.road_id = e.road_id) AS prediction_rows
    FROM road_edits e WHERE op = 'delete' AND road_id IS NOT NULL
)
"""

DELETE_PREDICTIONS = (
    "SELECT * FROM predictions ANTI JOIN prediction_deletes ON prediction_id = id"
)

PURGE_PREDICTIONS = """
SELECT * FROM predictions WHERE created_at IS NULL OR created_at >= '2025-02-16'
"""

MAINTAIN_STORE = f"""
WITH new_roads AS MATERIALIZED ({APPLY_ROAD_EDITS}),
loaded AS MATERIALIZED (WITH roads AS (FROM new_roads) FROM ({BULK_LOAD_RECORDS})),
offered AS MATERIALIZED (FROM traffic_records UNION ALL SELECT * EXCLUDE (upload_id) FROM loaded),
kept AS MATERIALIZED (WITH traffic_records AS (FROM offered) FROM ({APPLY_RECORD_EDITS})),
facts AS (
    SELECT road_id, 'was_listed' AS fact FROM roads
    UNION ALL SELECT road_id, 'is_listed' FROM new_roads
    UNION ALL SELECT road_id, 'loaded' FROM loaded
    UNION ALL SELECT road_id, 'removed' FROM offered ANTI JOIN kept USING (id)
    UNION ALL
    SELECT road_id, CASE WHEN id IN (SELECT prediction_id FROM prediction_deletes) THEN 'deleted'
                         WHEN created_at < '2025-02-16' THEN 'purged' ELSE 'logged' END
    FROM predictions
    UNION ALL BY NAME SELECT road_id, 'kept' AS fact, vehicle_count, congestion_level FROM kept
)
SELECT road_id, bool_or(fact = 'was_listed') AS was_listed,
       bool_or(fact = 'is_listed') AS is_listed,
       count(*) FILTER (fact = 'loaded') AS records_loaded,
       count(*) FILTER (fact = 'removed') AS records_deleted,
       count(*) FILTER (fact = 'kept') AS records_left,
       count(*) FILTER (congestion_level = 'High') AS high_records,
       avg(vehicle_count) AS avg_vehicles,
       count(*) FILTER (fact = 'deleted') AS predictions_deleted,
       count(*) FILTER (fact = 'purged') AS predictions_purged,
       count(*) FILTER (fact = 'logged') AS predictions_left
FROM facts GROUP BY road_id
"""

REORGANIZE_RECORDS = """
WITH probe AS (
    FROM traffic_records QUALIFY row_number() OVER (ORDER BY id) = ceil(count(*) OVER () / 2)
)
SELECT 'all' AS read_kind, * FROM traffic_records
UNION ALL SELECT 'road', * FROM traffic_records WHERE road_id = (SELECT road_id FROM probe)
UNION ALL SELECT 'day', * FROM traffic_records WHERE ts::DATE = (SELECT ts::DATE FROM probe)
UNION ALL SELECT 'id', * FROM probe
"""
