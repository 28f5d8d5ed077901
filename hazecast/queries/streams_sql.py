"""DuckDB batch SQL for the expected output of each stream after all input is processed."""

from hazecast.queries.shared_sql import (
    READINGS,
    SUPPORTED_HOURS,
    features,
    deduplicated_features,
    level,
    linear_scores,
)

_SCORED_HOURS = linear_scores(features(SUPPORTED_HOURS))

STREAM_INGEST = f"FROM {deduplicated_features(SUPPORTED_HOURS)}"

STREAM_ALERTS = f"""
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY time) AS alert_no, city, time,
    prediction, {level("prediction")} AS hazard_level
FROM {_SCORED_HOURS} WHERE prediction >= 100 QUALIFY alert_no <= 5
"""

STREAM_CITY_STATUS = f"""
SELECT city, fetch_id, fetched_at, max(time) AS last_time, arg_max(prediction, time) AS current_aqi,
    {level("current_aqi")} AS hazard_level, max(prediction) AS max_aqi
FROM {_SCORED_HOURS} GROUP BY city, fetch_id, fetched_at
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

STREAM_DEDUP = f"""
FROM {READINGS} WHERE time >= landed_at - INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY landed_at, fetch_id) = 1
"""

STREAM_DAILY_EXCEEDANCE = f"""
SELECT city, time::date AS reading_date, count(*) AS "hours", count(us_aqi) AS known_hours,
    count(*) FILTER (us_aqi >= 100) AS hazard_hours, avg(us_aqi) AS mean_aqi, max(us_aqi) AS max_aqi
FROM ({STREAM_DEDUP}) GROUP BY city, reading_date
"""
