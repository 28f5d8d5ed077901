"""DuckDB reference SQL for the forecast queries."""

from hazecast.queries.shared_sql import (
    MODEL_INPUTS,
    LATEST_FETCH_READINGS,
    SCORED_FETCHES,
    STORE,
    category,
    features,
    forest_scores,
    level,
    linear_scores,
)

_LATEST_FORECASTS = linear_scores(features(LATEST_FETCH_READINGS))
_PREDICTION_COLUMNS = f"prediction, {level('prediction')} AS hazard_level"
_CONFIDENCE_BOUNDS = (
    "prediction * 0.85 AS confidence_lower, prediction * 1.15 AS confidence_upper"
)

SCORE_FETCHES = f"SELECT fetch_id, time, city, {_PREDICTION_COLUMNS}, {_CONFIDENCE_BOUNDS} FROM {SCORED_FETCHES}"

SCORE_FEATURE_STORE = f"""
SELECT given.*, {_PREDICTION_COLUMNS}, {category("prediction")} AS category
FROM {STORE} AS given JOIN {linear_scores(MODEL_INPUTS)} USING (city, time)
"""

SCORE_TREE_ENSEMBLE = (
    f"SELECT city, time, {_PREDICTION_COLUMNS} FROM {forest_scores(MODEL_INPUTS)}"
)

FIRST_HAZARD_ALERTS = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY time) AS alert_no, time,
    strftime(time, '%b %d, %H:%M') AS time_label, {_PREDICTION_COLUMNS}, {_CONFIDENCE_BOUNDS}
FROM {_LATEST_FORECASTS} WHERE prediction >= 100 QUALIFY alert_no <= 5
"""

DASHBOARD_CITY_STATUS = f"""
SELECT *, {category("current_aqi")} AS category,
    CASE WHEN current_aqi < 50 THEN '#00e676' WHEN current_aqi < 100 THEN '#ffeb3b'
        WHEN current_aqi < 150 THEN '#ff9800' WHEN current_aqi < 200 THEN '#f44336'
        WHEN current_aqi < 300 THEN '#9c27b0' WHEN current_aqi >= 300 THEN '#7b1fa2' END AS color
FROM (SELECT city, count(time) AS "hours", count(*) FILTER (prediction >= 100) AS alert_hours,
        min(prediction) AS min_aqi, avg(prediction) AS avg_aqi, max(prediction) AS max_aqi,
        arg_max(prediction, time) AS current_aqi,
        strftime(max(time), '%Y-%m-%d %H:%M') AS last_updated
    FROM cities LEFT JOIN {_LATEST_FORECASTS} USING (city) GROUP BY city)
"""

FORECAST_DOCUMENTS = f"""
SELECT city, round(arg_max(prediction, time), 2) AS current_aqi,
    {level("current_aqi")} AS current_hazard_level,
    list({{'timestamp': time, 'predicted_aqi': round(prediction, 2),
        'hazard_level': {level("prediction")}, 'confidence_lower': round(prediction * 0.85, 2),
        'confidence_upper': round(prediction * 1.15, 2)}} ORDER BY time) AS predictions,
    'hourly' AS model_name, (SELECT max(landed_at) FROM readings) AS generated_at
FROM (FROM {_LATEST_FORECASTS} QUALIFY row_number() OVER (PARTITION BY city ORDER BY time) <= 72)
GROUP BY city
"""

EXPORT_PREDICTIONS_CSV = f"""
SELECT city, time, pm2_5, us_aqi, round(prediction, 1) AS predicted_aqi, {_PREDICTION_COLUMNS}
FROM {_LATEST_FORECASTS}
"""
