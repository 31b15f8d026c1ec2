"""DuckDB SQL equivalents of the baseline and monitoring queries."""

from roadflow.queries.features_sql import BUILD_FEATURE_MATRIX, REQUEST_FEATURES
from roadflow.queries.preparation_sql import LEVEL_NAMES

_FEATURE_MATRIX_CTE = f"WITH matrix AS MATERIALIZED ({BUILD_FEATURE_MATRIX})"


def _round_half_even_sql(value: str, digits: int) -> str:
    scale = 10**digits
    return f"round_even(round(({value}) * {scale}, {9 - digits}), 0) / {scale}"


def _per_class_metrics_sql(outcomes_sql: str, group_expr: str) -> str:
    """Build SQL for per-class metrics by group from rows with ``actual`` and ``predicted``.

    A null placeholder row keeps all three levels present on empty input without affecting counts.
    """
    return f"""
    SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT {group_expr} AS tallied, level,
               count(*) FILTER (actual = level AND predicted = level) AS hits,
               count(*) FILTER (predicted = level) AS claimed,
               count(*) FILTER (actual = level) AS support
        FROM (
            SELECT *, unnest({LEVEL_NAMES}) AS level
            FROM (({outcomes_sql}) UNION ALL BY NAME SELECT NULL::VARCHAR AS actual)
        )
        GROUP BY ALL
    )
    """


def _weighted_average_sql(metric: str) -> str:
    return f"coalesce(sum({metric} * support) / nullif(sum(support), 0), 0)"


_ACCURACY = "coalesce(sum(hits) / nullif(sum(support), 0), 0)"

_METRICS = f"""
{_round_half_even_sql(_ACCURACY, 4)} AS accuracy, {_round_half_even_sql(_weighted_average_sql("p"), 4)} AS "precision",
{_round_half_even_sql(_weighted_average_sql("r"), 4)} AS recall, {_round_half_even_sql(_weighted_average_sql("f"), 4)} AS f1_score
"""

PREDICTION_OUTCOMES = """
SELECT p.id AS prediction_id, p.road_id, p.ts, predicted_level, r.id AS record_id,
       congestion_level AS actual_level, predicted_level = congestion_level AS is_right
FROM predictions p
LEFT JOIN traffic_records r ON r.road_id = p.road_id
    AND time_bucket(INTERVAL 30 MINUTE, r.ts) = time_bucket(INTERVAL 30 MINUTE, p.ts)
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.ts DESC, r.id DESC) = 1
"""

_VALID_OUTCOMES = f"""
SELECT ts, actual_level AS actual, predicted_level AS predicted FROM ({PREDICTION_OUTCOMES})
WHERE list_contains({LEVEL_NAMES}, actual) AND list_contains({LEVEL_NAMES}, predicted)
"""

LOGGED_CONFUSION_MATRIX = f"""
SELECT actual_level, predicted_level, count(actual) AS prediction_count
FROM (SELECT *, unnest({LEVEL_NAMES}) AS predicted_level
      FROM (SELECT unnest({LEVEL_NAMES}) AS actual_level))
LEFT JOIN ({_VALID_OUTCOMES}) ON actual = actual_level AND predicted = predicted_level
GROUP BY ALL
"""

LOGGED_CLASS_REPORT = f"""
WITH levels AS ({_per_class_metrics_sql(_VALID_OUTCOMES, "true")})
SELECT level AS report_row, p AS "precision", r AS recall, f AS f1_score, support FROM levels
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM levels
UNION ALL SELECT 'weighted_avg', {_weighted_average_sql("p")}, {_weighted_average_sql("r")}, {_weighted_average_sql("f")},
                 sum(support)::BIGINT FROM levels
UNION ALL SELECT 'accuracy', {_ACCURACY}, {_ACCURACY}, {_ACCURACY}, sum(support)::BIGINT FROM levels
"""

CLASSIFICATION_METRICS = f"""
SELECT sum(support)::BIGINT AS prediction_count, {_METRICS} FROM ({_per_class_metrics_sql(_VALID_OUTCOMES, "true")})
"""

DAILY_PREDICTION_METRICS = f"""
SELECT tallied AS traffic_date, sum(support)::BIGINT AS prediction_count, {_METRICS}
FROM ({_per_class_metrics_sql(_VALID_OUTCOMES, "ts::DATE")}) WHERE tallied IS NOT NULL GROUP BY tallied
"""

_BASELINES = {
    "current_count": "vehicle_count",
    "previous_count": "vehicle_count_lag_1",
    "recent_mean": "(vehicle_count_lag_1 + vehicle_count_lag_2 + vehicle_count_lag_3) / 3",
}


def _baseline_metrics_sql(model_name: str, count_expr: str) -> str:
    outcomes_sql = f"""
    SELECT {LEVEL_NAMES}[congestion_level + 1] AS actual,
           {LEVEL_NAMES}[1 + ({count_expr} > 300)::INT + ({count_expr} > 500)::INT] AS predicted
    FROM matrix
    QUALIFY row_number() OVER (ORDER BY road_id DESC, seq DESC) <= ceil(count(*) OVER () / 5)
    """
    return f"""
    SELECT '{model_name}' AS model, sum(support)::BIGINT AS test_rows, {_METRICS}
    FROM ({_per_class_metrics_sql(outcomes_sql, "true")})
    """


BASELINE_COMPARISON = _FEATURE_MATRIX_CTE + " UNION ALL ".join(
    _baseline_metrics_sql(*baseline) for baseline in _BASELINES.items()
)

COUNT_FORECAST_ERRORS = _FEATURE_MATRIX_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS forecast, count(*) AS row_count, {_round_half_even_sql("avg(miss)", 2)} AS mae,
           {_round_half_even_sql("sqrt(avg(miss * miss))", 2)} AS rmse,
           {_round_half_even_sql("100 * avg(miss / greatest(vehicle_count, 1))", 2)} AS mape
    FROM (SELECT vehicle_count, abs(vehicle_count - {name})::DOUBLE AS miss FROM matrix)
    """
    for name in (
        "vehicle_count_lag_1",
        "rolling_avg_3",
        "rolling_avg_6",
        "rolling_avg_12",
    )
)

_SERVING_FORMULAS = {
    **{
        f"rolling_std_{n}": f"rolling_std_{n} * sqrt({n - 1} / {n})" for n in (3, 6, 12)
    },
    "traffic_growth_rate": (
        "(vehicle_count - vehicle_count_lag_1) / greatest(vehicle_count_lag_1, 1)"
    ),
    "speed_drop_rate": "(100 - average_speed) / 100",
}

TRAINING_SERVING_SKEW = _FEATURE_MATRIX_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature_name, count(*) AS row_count,
           count(*) FILTER (gap > 0) AS differing_rows, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM (SELECT abs({name} - {serving_expr}) AS apart, if(apart > 1e-9, apart, 0) AS gap FROM matrix)
    """ for name, serving_expr in _SERVING_FORMULAS.items())

ARRIVAL_DELAYS = """
SELECT (isodow(created_at) - 1)::INT AS day_of_week, dayname(created_at) AS day_name,
       hour(created_at)::INT AS hour_of_day, count(*) AS record_count,
       count(*) FILTER (delay > 1800) AS late_records, quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT created_at, (epoch_us(created_at) - epoch_us(ts)) / 1e6 AS delay FROM traffic_records)
WHERE created_at IS NOT NULL GROUP BY ALL
"""


def _bin_counts_sql(dataset: str) -> str:
    return ", ".join(
        f"count(*) FILTER (side = '{dataset}' AND bin = {bin_index})"
        for bin_index in range(10)
    )


FEATURE_DRIFT = f"""
{_FEATURE_MATRIX_CTE},
train AS (
    SELECT COLUMNS(* EXCLUDE (road_id, seq, ts, congestion_level))::DOUBLE FROM matrix
    QUALIFY row_number() OVER (ORDER BY road_id DESC, seq DESC) > ceil(count(*) OVER () / 5)
),
cells AS (
    FROM (
        SELECT 'train' AS side, * FROM train
        UNION ALL BY NAME
        SELECT 'request' AS side, COLUMNS(* EXCLUDE (request_id))::DOUBLE FROM ({REQUEST_FEATURES})
        UNION ALL BY NAME SELECT 'neither' AS side
    ) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (side))))
),
edges AS (
    SELECT feature_name, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature_name, list(value ORDER BY value) FILTER (side = 'train') AS known
        FROM cells GROUP BY ALL
    )
),
binned AS (
    SELECT feature_name, count(*) FILTER (side = 'train') AS train_rows,
           count(*) FILTER (side = 'request') AS request_rows,
           [{_bin_counts_sql("train")}] AS train_bins, [{_bin_counts_sql("request")}] AS request_bins
    FROM (
        SELECT *, len([edge FOR edge IN edges IF value - edge > 1e-9]) AS bin
        FROM cells JOIN edges USING (feature_name)
    )
    GROUP BY feature_name
)
SELECT * EXCLUDE (p, q),
       CASE WHEN least(train_rows, request_rows) > 0
            THEN list_sum([(q[b] - p[b]) * ln(q[b] / p[b]) FOR b IN range(1, 11)])
       END AS drift_score
FROM (
    SELECT *, [(n + 0.5) / (train_rows + 5) FOR n IN train_bins] AS p,
           [(n + 0.5) / (request_rows + 5) FOR n IN request_bins] AS q
    FROM binned
)
"""
