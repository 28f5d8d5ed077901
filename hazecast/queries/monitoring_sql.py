"""DuckDB reference SQL for the monitoring queries."""

from hazecast.queries.shared_sql import (
    MODEL_INPUTS,
    READINGS,
    RUNS,
    SCORED_FETCHES,
    expand_template,
    forest_scores,
    level,
    linear_scores,
    unpivot,
)
from hazecast.schemas import METRICS

APPEND_RUN_LOG = f"""
SELECT * REPLACE ({expand_template("coalesce(round_even(@ * 1e4, 0) / 1e4, 0) AS @", METRICS)}) FROM {RUNS}
"""

EXPORT_RUN_HISTORY_CSV = f"""
SELECT * EXCLUDE (timestamp), strftime(timestamp, '%Y-%m-%d %H:%M') AS training_time,
    row_number() OVER (
        PARTITION BY deployment_id ORDER BY timestamp DESC, run_id DESC) AS "position"
FROM {RUNS}
"""

METRIC_TREND = f"""
SELECT run_id, metric, deployment_id, if(n > 1, baseline, NULL) AS baseline_value,
    value AS latest_value, CASE WHEN n = 1 THEN NULL
        WHEN if(metric = 'r2', value > 1.05 * baseline, value < 0.95 * baseline) THEN 'improving'
        WHEN if(metric = 'r2', value < 0.95 * baseline, value > 1.05 * baseline) THEN 'degrading'
        ELSE 'stable' END AS trend
FROM (SELECT *, column_name AS metric, row_number() OVER w AS n,
        first_value(value) OVER (w ROWS 4 PRECEDING) AS baseline
    FROM {unpivot(RUNS, METRICS)}
    WINDOW w AS (PARTITION BY deployment_id, column_name ORDER BY timestamp, run_id))
"""

_LATEST_RUNS = f"""(FROM {RUNS}
    QUALIFY rank() OVER (PARTITION BY deployment_id ORDER BY timestamp DESC, run_id DESC) = 1)"""

MODEL_MONITORING_REPORT = f"""
FROM (SELECT deployment_id, count(*) AS total_runs, min(timestamp) AS first_run,
        max(timestamp) AS last_run, min(rmse) AS best_rmse, max(r2) AS best_r2,
        avg(rmse) AS avg_rmse, avg(r2) AS avg_r2,
        first(model_name ORDER BY uses DESC, model_name) AS most_common_model
    FROM (SELECT *, count(*) OVER (PARTITION BY deployment_id, model_name) AS uses FROM {RUNS})
    GROUP BY deployment_id)
JOIN (SELECT deployment_id, max(trend) FILTER (metric = 'rmse') AS rmse_trend,
        max(trend) FILTER (metric = 'r2') AS r2_trend,
        coalesce(r2 >= 0.5 AND rmse <= 50, false) AS latest_passed
    FROM {_LATEST_RUNS} JOIN ({METRIC_TREND}) USING (run_id, deployment_id)
    GROUP BY ALL) USING (deployment_id)
"""

MODEL_CATALOG = f"""
SELECT deployment_id, run_id, model_name, feature_count AS features_count,
    sample_count AS training_samples, map_from_entries(list_filter(
        [{expand_template("{'k': '@', 'v': @}", METRICS)}], lambda entry: entry.v IS NOT NULL)) AS metrics,
    timestamp AS last_trained, (SELECT count(*) FROM cities) AS supported_city_count
FROM {_LATEST_RUNS}
"""

_ACCURACY_METRICS = """count(*) AS row_count, sqrt(avg(pow(prediction - target_aqi, 2))) AS rmse,
    avg(abs(prediction - target_aqi)) AS mae,
    if(count(DISTINCT target_aqi) = 1, (mae = 0)::double,
        1 - rmse * rmse / var_pop(target_aqi)) AS r2"""


def _score_both_models(source: str) -> str:
    columns = "city, time, target_aqi, prediction"
    return f"""(SELECT 'hourly' AS model_name, {columns} FROM {linear_scores(source)}
        UNION ALL SELECT 'forest', {columns} FROM {forest_scores(source)})"""


def _build_scenario_inputs(
    pm2_5: int, pm10: int, us_aqi: int, european_aqi: int
) -> str:
    return f"""(SELECT * REPLACE ({expand_template(f"{pm2_5} AS @", ("pm2_5", "pm25_roll6", "pm25_roll24"))},
        {expand_template(f"{pm10} AS @", ("pm10", "pm10_roll6", "pm10_roll24"))},
        {us_aqi} AS us_aqi, {european_aqi} AS european_aqi) FROM {MODEL_INPUTS})"""


REGRESSION_METRICS = f"""
SELECT *, row_number() OVER (PARTITION BY city ORDER BY rmse, model_name) = 1 AS is_best
FROM (SELECT city, model_name, {_ACCURACY_METRICS}
    FROM {_score_both_models(MODEL_INPUTS)} GROUP BY city, model_name)
"""

DAILY_MODEL_ACCURACY = f"""
SELECT *, r2 >= 0.5 AND rmse <= 50 AS passed, CASE WHEN count(*) OVER w = 1 THEN NULL
    WHEN rmse < 0.95 * first_value(rmse) OVER w THEN 'improving'
    WHEN rmse > 1.05 * first_value(rmse) OVER w THEN 'degrading' ELSE 'stable' END AS rmse_trend
FROM (SELECT time::date AS scored_date, {_ACCURACY_METRICS}
    FROM {linear_scores(MODEL_INPUTS)} GROUP BY scored_date)
WINDOW w AS (ORDER BY scored_date ROWS 4 PRECEDING)
"""

MODEL_ACCEPTANCE_CHECKS = f"""
SELECT model_name, count(time) AS row_count, min(given.prediction) AS min_prediction,
    max(given.prediction) AS max_prediction,
    count(*) FILTER (given.prediction NOT BETWEEN 0 AND 1000) AS out_of_range,
    count(*) FILTER (dirty.prediction <= clean.prediction) AS not_rising,
    out_of_range = 0 AND not_rising = 0 AS passed
FROM (SELECT unnest(['hourly', 'forest']) AS model_name)
LEFT JOIN {_score_both_models(MODEL_INPUTS)} AS given USING (model_name)
LEFT JOIN {_score_both_models(_build_scenario_inputs(20, 30, 50, 40))} AS clean USING (model_name, city, time)
LEFT JOIN {_score_both_models(_build_scenario_inputs(150, 200, 200, 150))} AS dirty USING (model_name, city, time)
GROUP BY model_name
"""


def _latest_reported_aqi(condition: str) -> str:
    return f"""(SELECT city, time, first(us_aqi ORDER BY fetched_at DESC, fetch_id DESC) AS reported
        FROM {READINGS} WHERE us_aqi IS NOT NULL AND {condition} GROUP BY city, time)"""


FORECAST_ERROR_BY_LEAD = f"""
SELECT city, (epoch_us(time) - epoch_us(fetched_at)) // 86400000000 AS lead_day,
    count(*) AS forecasts, sqrt(avg(pow(prediction - reported, 2))) AS rmse,
    avg(abs(prediction - reported)) AS mae,
    avg((reported BETWEEN prediction * 0.85 AND prediction * 1.15)::int) AS in_band_share,
    avg(({level("reported")} = {level("prediction")})::int) AS same_level_share
FROM {SCORED_FETCHES} JOIN {_latest_reported_aqi("fetched_at >= time")} USING (city, time)
WHERE time > fetched_at GROUP BY city, lead_day
"""

STORED_FORECAST_DRIFT = f"""
SELECT city, count(*) AS "hours", avg(target_aqi - reported) AS bias,
    avg(abs(target_aqi - reported)) AS mae, sqrt(avg(pow(target_aqi - reported, 2))) AS rmse,
    count(*) FILTER ({level("target_aqi")} <> {level("reported")}) AS level_changes
FROM feature_store JOIN {_latest_reported_aqi("true")} USING (city, time) GROUP BY city
"""
