"""DuckDB reference SQL for the exploratory queries."""

from hazecast.queries.shared_sql import (
    DISTINCT_READINGS,
    EARLIEST_READINGS,
    STORE_WITH_NULL_ROW,
    STORE,
    expand_template,
    features,
    unpivot,
    pearson,
)
from hazecast.schemas import AIR_MEASURES, FEATURES, MEASURES, TARGET, WEATHER_MEASURES

_NUMERIC_COLUMNS = (*FEATURES, TARGET)
_NULL_CELL_COUNT = expand_template('count(*) - count("@")', _NUMERIC_COLUMNS, " + ")

STORE_COVERAGE = f"""
SELECT city, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    date_diff('hour', first_time, last_time) AS span_hours, {_NULL_CELL_COUNT} AS null_cells,
    100 * (1 - null_cells / (20 * row_count)) AS completeness_pct, 20 AS column_count
FROM {STORE} GROUP BY city
"""

DESCRIBE_COLUMNS = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, median(value) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {unpivot(STORE_WITH_NULL_ROW, _NUMERIC_COLUMNS)} GROUP BY column_name
"""

MISSING_PROFILE = f"""
SELECT *, row_number() OVER (PARTITION BY city ORDER BY missing_count DESC, column_name) AS rank
FROM (SELECT city, column_name, count(*) - count(value) AS missing_count,
        100 * missing_count / count(*) AS missing_pct
    FROM {unpivot(DISTINCT_READINGS, MEASURES)} GROUP BY city, column_name)
WHERE missing_count > 0
"""

_READINGS_WITH_AQI = f"""(SELECT *, if(aqi_column = 'us_aqi', us_aqi, european_aqi) AS aqi
    FROM (SELECT *, if(count(us_aqi) OVER (PARTITION BY city) > 0, 'us_aqi', 'european_aqi')
        AS aqi_column FROM {EARLIEST_READINGS}))"""

DISTRIBUTION_STATS = f"""
SELECT * EXCLUDE (n, m2, m3, m4), n AS value_count,
    CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0
        ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
    CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0
        ELSE ((n + 1) * (m4 / m2 / m2 - 3) + 6) * (n - 1) / (n - 2) / (n - 3) END AS kurtosis
FROM (SELECT city, aqi_column, count(*) AS n, avg(aqi) AS mean, median(aqi) AS median,
        stddev_samp(aqi) AS std, min(aqi) AS min_value, max(aqi) AS max_value,
        {expand_template("avg(pow(centred, @)) AS m@", "234")}
    FROM (SELECT *, aqi - avg(aqi) OVER (PARTITION BY city) AS centred FROM {_READINGS_WITH_AQI})
    WHERE aqi IS NOT NULL GROUP BY city, aqi_column)
"""

HOURLY_PROFILE = f"""
SELECT city, "hour", count(*) AS row_count, avg(target_aqi) AS mean_aqi, avg(pm2_5) AS mean_pm2_5
FROM {STORE} GROUP BY ALL
"""

WEEKDAY_PROFILE = """
SELECT city, dayname(time) AS day_name, dayofweek, count(*) AS row_count,
    avg(target_aqi) AS mean_aqi
FROM feature_store GROUP BY ALL
"""


def _peaks(group_expr: str, period_expr: str, max_alias: str, min_alias: str) -> str:
    return f"""(SELECT city,
        first(period ORDER BY round(mean, 9) DESC, period) AS {max_alias},
        first(mean ORDER BY round(mean, 9) DESC, period) AS {max_alias}_aqi,
        first(period ORDER BY round(mean, 9), period) AS {min_alias},
        first(mean ORDER BY round(mean, 9), period) AS {min_alias}_aqi
    FROM (SELECT {group_expr} AS city, {period_expr} AS period, avg(target_aqi) AS mean
        FROM feature_store GROUP BY 1, 2) GROUP BY city)"""


def _peak_periods(group_expr: str) -> str:
    return f"""FROM {_peaks(group_expr, '"hour"', "peak_hour", "lowest_hour")}
        JOIN {_peaks(group_expr, "dayname(time)", "highest_day", "lowest_day")} USING (city)"""


PEAK_PERIODS = _peak_periods("city")

EXCEEDANCE_RATE = f"""
SELECT city, count(*) AS "hours", count(us_aqi) AS known_hours,
    count(*) FILTER (us_aqi >= 100) AS hazard_hours, 100 * hazard_hours / count(*) AS pct_of_all,
    100 * hazard_hours / nullif(known_hours, 0) AS pct_of_known
FROM {EARLIEST_READINGS} GROUP BY city
"""


def _assign_bins(source: str) -> str:
    return f"""(SELECT *, least(29, floor(30 * (value - lo) / (hi - lo)))::int AS bin FROM (
        SELECT *, min(value) OVER c - pad AS lo, max(value) OVER c + pad AS hi FROM (
            SELECT *, if(min(value) OVER c = max(value) OVER c, 0.5, 0) AS pad
            FROM {source} WHERE value IS NOT NULL WINDOW c AS (PARTITION BY column_name))
        WINDOW c AS (PARTITION BY column_name)))"""


_BIN_EDGES = (
    "lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high"
)

VALUE_HISTOGRAMS = f"""
WITH binned AS {_assign_bins(unpivot(DISTINCT_READINGS, MEASURES[:-1]))}
SELECT column_name, bin, {_BIN_EDGES}, count(value) AS value_count
FROM (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT column_name, lo, hi FROM binned))
LEFT JOIN binned USING (column_name, lo, hi, bin) GROUP BY ALL
"""

_READINGS_WITH_PM25 = f"(FROM {DISTINCT_READINGS} WHERE pm2_5 IS NOT NULL)"

WEATHER_RESPONSE = f"""
SELECT column_name, bin, {_BIN_EDGES}, count(*) AS row_count, avg(pm2_5) AS mean_pm2_5
FROM {_assign_bins(unpivot(_READINGS_WITH_PM25, WEATHER_MEASURES))} GROUP BY ALL
"""

_WITH_IQR_BOUNDS = f"""(
SELECT *, q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
FROM (SELECT *, quantile_cont(value, 0.25) OVER g AS q1, quantile_cont(value, 0.75) OVER g AS q3
    FROM {unpivot(DISTINCT_READINGS, AIR_MEASURES)} WHERE value IS NOT NULL
    WINDOW g AS (PARTITION BY city, column_name)))"""

BOX_OUTLIERS = f"""
SELECT city, column_name, count(*) AS value_count, q1, median(value) AS median, q3,
    least(q1, min(value) FILTER (value BETWEEN low_fence AND high_fence)) AS whisker_low,
    greatest(q3, max(value) FILTER (value BETWEEN low_fence AND high_fence)) AS whisker_high,
    count(*) FILTER (value < low_fence) AS low_outliers,
    count(*) FILTER (value > high_fence) AS high_outliers
FROM {_WITH_IQR_BOUNDS} GROUP BY city, column_name, q1, q3
"""

OUTLYING_READINGS = f"""
SELECT fetch_id, time, city, column_name, value, low_fence, high_fence
FROM {_WITH_IQR_BOUNDS} WHERE value < low_fence OR value > high_fence
"""

_CORRELATION_LEFT_SIDE = f"""(SELECT * RENAME (column_name AS column_a, value AS a)
    FROM {unpivot(STORE_WITH_NULL_ROW, _NUMERIC_COLUMNS)})"""

CORRELATION_MATRIX = f"""
SELECT column_a, column_name AS column_b, count(a + value) AS pair_count,
    {pearson("a", "value")} AS correlation
FROM {unpivot(_CORRELATION_LEFT_SIDE, _NUMERIC_COLUMNS)} GROUP BY column_a, column_b
"""

TOP_CORRELATIONS = f"""
SELECT *, row_number() OVER (
    PARTITION BY city ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature) AS rank
FROM (SELECT city, column_name AS feature, {pearson("value", TARGET)} AS correlation
    FROM {unpivot(STORE, FEATURES)} GROUP BY city, feature)
QUALIFY rank <= 10
"""

_RANKED_FEATURES = f"""(
SELECT feature, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature) AS rank
FROM (SELECT column_name AS feature, {pearson("value", TARGET)} AS r
    FROM {unpivot(STORE_WITH_NULL_ROW, FEATURES)} GROUP BY feature))"""

TOP_CORRELATION_MATRIX = f"""
WITH kept AS (FROM {_RANKED_FEATURES} WHERE rank <= 8 UNION ALL SELECT 'target_aqi', 9)
SELECT column_a, column_b, a.rank AS rank_a, b.rank AS rank_b, correlation
FROM ({CORRELATION_MATRIX})
JOIN kept AS a ON a.feature = column_a JOIN kept AS b ON b.feature = column_b
"""

STORE_EDA_REPORT = f"""
WITH peaks AS ({_peak_periods("'all'")})
SELECT count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    {_NULL_CELL_COUNT} AS null_cells, avg(target_aqi) AS mean_aqi, median(target_aqi) AS median_aqi,
    stddev_samp(target_aqi) AS std_aqi, min(target_aqi) AS min_aqi, max(target_aqi) AS max_aqi,
    count(*) FILTER (target_aqi >= 100) AS hazardous_rows,
    100 * hazardous_rows / nullif(row_count, 0) AS hazardous_pct,
    {expand_template("(SELECT @ FROM peaks) AS @", ("peak_hour", "lowest_hour", "highest_day", "lowest_day"))},
    (SELECT list(feature ORDER BY rank) FROM {_RANKED_FEATURES} WHERE rank <= 10) AS top_features
FROM {STORE}
"""

CITY_EDA_INSIGHTS = f"""
SELECT * REPLACE (coalesce(top_features, []) AS top_features)
FROM (SELECT city, count(*) AS records, date_diff('hour', min(time), max(time)) AS span_hours,
        avg(pm2_5) AS pm25_mean, min(pm2_5) AS pm25_min, max(pm2_5) AS pm25_max,
        stddev_samp(pm2_5) AS pm25_std, avg(aqi) AS aqi_mean,
        100 * count(*) FILTER (aqi >= 100) / nullif(count(aqi), 0) AS moderate_pct,
        {expand_template("count(*) - count(@)", MEASURES, " + ")} AS missing_cells,
        100 * (1 - missing_cells / (9 * records)) AS completeness_pct
    FROM {_READINGS_WITH_AQI} GROUP BY city)
LEFT JOIN (
    SELECT city, list(column_name ORDER BY round(abs(r), 6) DESC, column_name)[:3] AS top_features
    FROM (SELECT city, column_name, corr(value, target_aqi) AS r
        FROM {unpivot(features(EARLIEST_READINGS, "city"), FEATURES)} GROUP BY city, column_name
        HAVING max(value) - min(value) >= 1e-9 AND max(target_aqi) - min(target_aqi) >= 1e-9)
    GROUP BY city) USING (city)
"""
