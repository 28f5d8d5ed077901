"""DuckDB reference SQL for the ingestion queries."""

from hazecast.queries.shared_sql import (
    FETCHED_HOURS,
    STORE,
    STORE_COLUMNS,
    SUPPORTED_HOURS,
    csv_records,
    expand_template,
    deduplicated_features,
    payload_hours,
    payload_status,
)
from hazecast.schemas import (
    CALENDAR_FEATURES,
    FEATURE_STORE_SCHEMA,
    MEASURES,
    TARGET,
    TREND_FEATURES,
)

PLAN_FEED_REQUESTS = """
SELECT city, unnest(['air', 'weather']) AS feed, latitude, longitude,
    unnest([['pm10', 'pm2_5', 'european_aqi', 'us_aqi'],
        ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m']]) AS variables,
    2 AS past_days, 4 AS forecast_days
FROM cities
"""

DECODE_AIR_PAYLOADS = (
    f"SELECT * EXCLUDE (fetched_at, landed_at) FROM {payload_hours('air')}"
)

JOIN_AIR_WEATHER = f"SELECT * EXCLUDE (fetched_at, landed_at) FROM {FETCHED_HOURS}"

CLASSIFY_FETCH_FAILURES = f"""
SELECT fetch_id, air.city, latitude IS NOT NULL AS city_known,
    air.status AS air_status, weather.status AS weather_status,
    city_known AND air_status = 'ok' AS succeeded
FROM {payload_status("air")} AS air JOIN {payload_status("weather")} AS weather USING (fetch_id)
LEFT JOIN cities ON cities.city = air.city
"""

INGEST_FEATURE_STORE = f"""
FROM {STORE} UNION ALL BY NAME
FROM {deduplicated_features(SUPPORTED_HOURS)} ANTI JOIN feature_store USING (city, time)
"""

_BACKFILL_HOURS = f"""(FROM {SUPPORTED_HOURS}
    WHERE time::date BETWEEN fetched_at::date - 2 AND fetched_at::date)"""

BACKFILL_FEATURE_STORE = f"""
FROM {deduplicated_features(_BACKFILL_HOURS)} ANTI JOIN feature_store USING (city, time)
"""

INGEST_OUTCOME_REPORT = f"""
WITH brought AS (SELECT landed_at::date AS landed, city, time FROM {SUPPORTED_HOURS}),
attempts AS (
    SELECT run_date, city, EXISTS (FROM brought WHERE landed = run_date AND city = f.city) AS ok
    FROM (SELECT DISTINCT landed_at::date AS run_date, city FROM feed_fetches) AS f)
SELECT run_date, count(*) AS total_cities, count(*) FILTER (ok) AS successful,
    count(*) FILTER (NOT ok) AS failed,
    coalesce(list(city ORDER BY city) FILTER (NOT ok), []) AS failed_cities,
    (SELECT count(*) FROM (SELECT city, time FROM feature_store
        UNION SELECT city, time FROM brought WHERE landed <= run_date)) AS total_rows
FROM attempts GROUP BY run_date
"""

_DOUBLE_COLUMNS = (*MEASURES, *TREND_FEATURES, TARGET)
_NOT_DECIMAL = (
    r"""NOT regexp_full_match("@", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"""
)
_NOT_INTEGER = r"""NOT regexp_full_match("@", '[+-]?\d+')"""
_CELL_BY_HEADER = """nullif(cells[list_position(header, '@')], '') AS "@" """
_FEATURE_RECORDS = rf"""(
SELECT *, CASE WHEN len(cells) <> len(header) THEN 'cell_count' WHEN city IS NULL THEN 'no_city'
    WHEN strftime(try_cast(time AS timestamp), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
        OR time IS NULL THEN 'bad_time'
    WHEN {expand_template(_NOT_DECIMAL, _DOUBLE_COLUMNS, " OR ")} OR {expand_template(_NOT_INTEGER, CALENDAR_FEATURES, " OR ")}
    THEN 'bad_number' END AS problem
FROM (SELECT *, {expand_template(_CELL_BY_HEADER, FEATURE_STORE_SCHEMA.names)}
    FROM (SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header
        FROM {csv_records("feature_files", "content")}))
WHERE record_no > 0)"""

IMPORT_FEATURE_FILES = f"""
SELECT file_id, record_no, time::timestamp AS time, city, {expand_template("@::double AS @", _DOUBLE_COLUMNS)},
    {expand_template('"@"::int AS "@"', CALENDAR_FEATURES)}
FROM {_FEATURE_RECORDS} WHERE problem IS NULL
"""

REJECTED_FEATURE_RECORDS = f"""
SELECT file_id, record_no, record, problem FROM {_FEATURE_RECORDS} WHERE problem IS NOT NULL
"""

APPEND_FEATURE_STORE = f"""
SELECT {STORE_COLUMNS}, file_id
FROM (FROM {STORE} UNION ALL BY NAME FROM ({IMPORT_FEATURE_FILES}))
    LEFT JOIN feature_files USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY city, time ORDER BY written_at NULLS FIRST, file_id, record_no) = 1
"""
