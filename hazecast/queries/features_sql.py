"""DuckDB reference SQL for the feature queries."""

from hazecast.queries.shared_sql import (
    FORWARD_BACKWARD_FILL,
    FILLED_STORE,
    DISTINCT_READINGS,
    EARLIEST_READINGS,
    INTERPOLATED,
    LATEST_FETCH_READINGS,
    STORE_COLUMNS,
    expand_template,
    features,
    add_trend_features,
    window_clause,
)
from hazecast.schemas import (
    AIR_MEASURES,
    FEATURES,
    MEASURES,
    TREND_FEATURES,
    WEATHER_MEASURES,
)

BUILD_FEATURES = f"SELECT fetch_id, {STORE_COLUMNS} FROM {features(DISTINCT_READINGS)}"

DEDUP_FIRST_WINS = f"""
FROM {EARLIEST_READINGS}
JOIN (SELECT city, time, count(*) AS deliveries FROM readings GROUP BY ALL) USING (city, time)
"""

ROLLING_TREND_FEATURES = f"""
SELECT city, time, pm2_5, pm10, {expand_template("@", TREND_FEATURES)} FROM {add_trend_features(EARLIEST_READINGS, "city")}
"""

FILL_SERIES_GAPS = f"""
SELECT city, time, {expand_template(f"coalesce({INTERPOLATED}, 0) AS @", AIR_MEASURES)},
    {expand_template(f"coalesce({FORWARD_BACKWARD_FILL}, 0) AS @", WEATHER_MEASURES)},
    7 - list_count([{expand_template("given.@", MEASURES)}]) AS filled_cells
FROM {add_trend_features(EARLIEST_READINGS, "city")} AS given {window_clause("city")}
"""

SHORT_ROLL_LAG_FEATURES = f"""
SELECT city, time, {expand_template("@", MEASURES)}, hour(time) AS "hour", isodow(time) - 1 AS day_of_week,
    {expand_template("avg(@) OVER (w ROWS 2 PRECEDING) AS @_roll_3h", ("pm2_5", "pm10"))},
    {expand_template("avg(@) OVER (w ROWS 5 PRECEDING) AS @_roll_6h", ("pm2_5", "pm10"))},
    avg(temperature_2m) OVER (w ROWS 5 PRECEDING) AS temp_roll_6h,
    avg(relative_humidity_2m) OVER (w ROWS 5 PRECEDING) AS humidity_roll_6h,
    {expand_template("lag(@) OVER w AS @_lag_1h", ("pm2_5", "pm10"))}
FROM {EARLIEST_READINGS} {window_clause("city")}
"""

LATEST_READINGS = f"""
SELECT city, time, fetch_id, row_number() OVER (PARTITION BY city ORDER BY time DESC) AS recency,
    {expand_template("@", MEASURES)}
FROM {LATEST_FETCH_READINGS} QUALIFY recency <= 48
"""

_LAG = "coalesce(lag(target_aqi, @) OVER w, first(target_aqi) OVER w)"
_LAGS = expand_template(_LAG, map(str, range(24, 0, -1)))

SEQUENCE_WINDOWS = f"""
SELECT city, time, [{_LAGS}] AS history, target_aqi, row_number() OVER w <= 24 AS padded
FROM feature_store {window_clause("city")}
"""

IMPUTE_MODEL_INPUTS = f"""
SELECT * REPLACE ({expand_template("coalesce(@, median(@) OVER (), 0) AS @", MEASURES + TREND_FEATURES)})
FROM {FILLED_STORE}
"""

_SCALED = """if(min("@") OVER () = max("@") OVER (), 0,
    ("@" - avg("@") OVER ()) / stddev_pop("@") OVER ()) AS "@" """

STANDARDIZE_FEATURES = f"SELECT * REPLACE ({expand_template(_SCALED, FEATURES)}) FROM ({IMPUTE_MODEL_INPUTS})"
