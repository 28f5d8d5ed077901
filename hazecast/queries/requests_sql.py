"""DuckDB reference SQL for the request queries."""

from hazecast.operators.features import WHAT_IF_FEATURES
from hazecast.queries.shared_sql import (
    DISTINCT_READINGS,
    OBSERVATIONS,
    SCORED_FETCHES,
    csv_records,
    expand_template,
    features,
    level,
    linear_scores,
)

_CHECKED_REQUESTS = """(
SELECT *, len(errors) = 0 AS valid FROM (
    SELECT DISTINCT *, coalesce(forecast_hours, 72) AS effective_hours, list_filter([
        if(kind = 'single' AND city IS NULL, 'city_missing', NULL),
        if(kind = 'batch' AND cities IS NULL, 'cities_missing', NULL),
        if(kind = 'batch' AND len(cities) NOT BETWEEN 1 AND 25, 'city_count', NULL),
        if(kind = 'batch' AND list_count(cities) < len(cities), 'null_city', NULL),
        if(forecast_hours NOT BETWEEN 1 AND 168, 'hours_range', NULL)
    ], lambda code: code IS NOT NULL) AS errors FROM forecast_requests))"""

VALIDATE_FORECAST_REQUESTS = f"""
SELECT request_id, kind, effective_hours, errors, valid FROM {_CHECKED_REQUESTS}
"""

RESOLVE_REQUEST_CITIES = f"""
SELECT city, count(*) AS mentions, min(requested_at) AS first_requested_at,
    latitude IS NOT NULL AS supported, latitude, longitude
FROM (SELECT unnest(if(kind = 'single', [city], cities)) AS city, requested_at
    FROM {_CHECKED_REQUESTS}) LEFT JOIN cities USING (city)
WHERE city IS NOT NULL GROUP BY ALL
"""

READ_REQUEST_UPLOADS = f"""
WITH records AS {csv_records("request_uploads", "regexp_replace(content, '^' || chr(65279), '')")},
judged AS (
    SELECT u.upload_id, list_position(cells, 'city') AS place,
        CASE WHEN NOT coalesce(u.file_name LIKE '%.csv', false) THEN 'not_csv'
            WHEN cells IS NULL THEN 'empty_file'
            WHEN place IS NULL THEN 'no_city_column' END AS error
    FROM request_uploads AS u LEFT JOIN (FROM records WHERE record_no = 0) USING (upload_id))
SELECT upload_id, 0 AS "position", NULL AS city, error FROM judged WHERE error IS NOT NULL
UNION ALL
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY min(record_no)),
    nullif(cells[place], '') AS city, NULL
FROM judged JOIN records USING (upload_id) WHERE error IS NULL AND record_no > 0
GROUP BY upload_id, city
"""

VALIDATE_OBSERVATIONS = f"""
SELECT *, len(missing_fields) + len(out_of_range_fields) = 0 AS valid FROM (
    SELECT observation_id, list_filter(
        [{expand_template('''if("@" IS NULL, '@', NULL)''', ("pm2_5", "pm10", "hour", "day_of_week"))}],
        lambda name: name IS NOT NULL) AS missing_fields,
    list_filter([if(pm2_5 < 0, 'pm2_5', NULL), if(pm10 < 0, 'pm10', NULL),
        if(relative_humidity_2m NOT BETWEEN 0 AND 100, 'relative_humidity_2m', NULL),
        if(wind_speed_10m < 0, 'wind_speed_10m', NULL),
        if("hour" NOT BETWEEN 0 AND 23, 'hour', NULL),
        if(day_of_week NOT BETWEEN 0 AND 6, 'day_of_week', NULL)],
        lambda name: name IS NOT NULL) AS out_of_range_fields
    FROM {OBSERVATIONS})
"""

_EXPANDED_OBSERVATIONS = f"""(
SELECT *, temperature_2m AS temp_roll_6h, relative_humidity_2m AS humidity_roll_6h,
    {expand_template("@ AS @_roll_3h, @ AS @_roll_6h, @ AS @_lag_1h", ("pm2_5", "pm10"))},
    2 * pm2_5 AS us_aqi, 1.5 * pm2_5 AS european_aqi
FROM (SELECT * REPLACE (coalesce(nullif(temperature_2m, 0), 25) AS temperature_2m,
        coalesce(nullif(relative_humidity_2m, 0), 50) AS relative_humidity_2m,
        coalesce(nullif(wind_speed_10m, 0), 5) AS wind_speed_10m)
    FROM {OBSERVATIONS} JOIN ({VALIDATE_OBSERVATIONS}) USING (observation_id)))"""

SCORE_OBSERVATIONS = f"""
SELECT observation_id, valid, if(valid, round(prediction, 2), NULL) AS predicted_aqi,
    if(valid, {level("prediction")}, NULL) AS hazard_level
FROM {linear_scores(_EXPANDED_OBSERVATIONS, "what_if", WHAT_IF_FEATURES)}
"""


def _route_requests(requests_sql: str) -> str:
    """Build SQL matching ``city, asked_at, fault`` rows to their as-of fetch or an error code."""
    return f"""(SELECT * EXCLUDE (newest), if(error IS NULL, newest, NULL) AS fetch_id FROM (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault
            WHEN city IS NULL OR city NOT IN (SELECT city FROM cities) THEN 'unsupported_city'
            WHEN newest IS NULL THEN 'no_data' END AS error
        FROM (SELECT *, (SELECT fetch_id
                FROM (SELECT DISTINCT fetch_id, city, fetched_at FROM readings)
                WHERE city = ask.city AND fetched_at <= ask.asked_at
                ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1) AS newest
            FROM ({requests_sql}) AS ask)))"""


_NUMBERED_HOURS = f"""(SELECT fetch_id AS answering, time, prediction,
    row_number() OVER (PARTITION BY fetch_id ORDER BY time) AS n FROM {SCORED_FETCHES})"""
_SINGLE_REQUESTS = f"""SELECT request_id, city, requested_at AS asked_at, effective_hours,
    if(valid, NULL, 'invalid_request') AS fault FROM {_CHECKED_REQUESTS} WHERE kind = 'single'"""
_BATCH_REQUESTS = f"""SELECT request_id, requested_at AS asked_at, effective_hours,
    unnest(cities) AS city,
    unnest(range(len(cities))) + 1 AS "position", NULL::text AS fault
    FROM {_CHECKED_REQUESTS} WHERE kind = 'batch' AND valid"""
_UPLOAD_REQUESTS = f"""SELECT upload_id, "position", city, uploaded_at AS asked_at, error AS fault
    FROM ({READ_REQUEST_UPLOADS}) JOIN request_uploads USING (upload_id)"""
_READINGS_THROUGH_FETCH_DATE = (
    f"(FROM {DISTINCT_READINGS} WHERE time::date <= fetched_at::date)"
)

FORECAST_CITY_REQUESTS = f"""
SELECT *, {level("current_aqi")} AS current_hazard_level FROM (
    SELECT request_id, coalesce(n, 0) AS hour_no, city, time, round(prediction, 2) AS predicted_aqi,
        round(prediction * 0.85, 2) AS confidence_lower,
        round(prediction * 1.15, 2) AS confidence_upper, {level("prediction")} AS hazard_level,
        round(arg_max(prediction, n) OVER (PARTITION BY request_id), 2) AS current_aqi, error
    FROM {_route_requests(_SINGLE_REQUESTS)}
    LEFT JOIN {_NUMBERED_HOURS} ON fetch_id = answering AND n <= effective_hours)
"""

FORECAST_BATCH_REQUESTS = f"""
SELECT *, {level("current_aqi")} AS current_hazard_level,
    count("hours") OVER (PARTITION BY request_id) AS total_cities
FROM (SELECT request_id, "position", city, error, max(n) AS "hours", max(time) AS last_time,
        round(arg_max(prediction, n), 2) AS current_aqi
    FROM {_route_requests(_BATCH_REQUESTS)}
    LEFT JOIN {_NUMBERED_HOURS} ON fetch_id = answering AND n <= effective_hours GROUP BY ALL)
UNION ALL BY NAME
SELECT request_id, 0 AS "position", 'invalid_request' AS error
FROM {_CHECKED_REQUESTS} WHERE kind = 'batch' AND NOT valid
"""

FORECAST_FROM_UPLOADS = f"""
SELECT upload_id, "position", city, round(last_hour, 2) AS predicted_aqi,
    {level("last_hour")} AS hazard_level,
    coalesce(error, if(last_hour IS NULL, 'no_data', NULL)) AS error
FROM {_route_requests(_UPLOAD_REQUESTS)} LEFT JOIN (
    SELECT fetch_id, arg_max(prediction, time) AS last_hour
    FROM {linear_scores(features(_READINGS_THROUGH_FETCH_DATE))} GROUP BY fetch_id) USING (fetch_id)
"""
