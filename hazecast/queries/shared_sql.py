"""Shared subqueries and SQL builders for the DuckDB reference queries."""

from collections.abc import Iterable

from hazecast.schemas import (
    AIR_MEASURES,
    FEATURE_STORE_SCHEMA,
    FEATURES,
    FEED_MEASURES,
    MEASURES,
    METRICS,
    TREND_FEATURES,
    WEATHER_MEASURES,
)


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def level(aqi: str) -> str:
    return f"""CASE WHEN {aqi} >= 200 THEN 'Very Unhealthy' WHEN {aqi} >= 150 THEN 'Unhealthy'
        WHEN {aqi} >= 100 THEN 'Moderate' WHEN {aqi} < 100 THEN 'Good' END"""


def category(aqi: str) -> str:
    return f"""CASE WHEN {aqi} < 50 THEN 'Good' WHEN {aqi} < 100 THEN 'Moderate'
        WHEN {aqi} < 150 THEN 'Unhealthy for Sensitive Groups' WHEN {aqi} < 200 THEN 'Unhealthy'
        WHEN {aqi} < 300 THEN 'Very Unhealthy' WHEN {aqi} >= 300 THEN 'Hazardous' END"""


def unpivot(source: str, columns: Iterable[str], value_type: str = "double") -> str:
    """Build SQL that unpivots columns to ``column_name`` and ``value``, keeping source columns."""
    return f"""(SELECT *, unnest([{expand_template("'@'", columns)}]) AS column_name,
        unnest([{expand_template(f'"@"::{value_type}', columns)}]) AS value FROM {source})"""


def pearson(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1
        THEN corr({x}, {y}) END"""


_NAN_TO_NULL = "if(isnan(@), NULL, @) AS @"
STORE_COLUMNS = expand_template('"@"', FEATURE_STORE_SCHEMA.names)
STORE = f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL, MEASURES + TREND_FEATURES)}) FROM feature_store)"
# An all-null row keeps every column in the result for an empty store without affecting statistics.
STORE_WITH_NULL_ROW = f"(FROM {STORE} UNION ALL BY NAME SELECT NULL::text AS city)"
RUNS = (
    f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL, METRICS)}) FROM training_runs)"
)
READINGS = (
    f"(SELECT * REPLACE ({expand_template(_NAN_TO_NULL, MEASURES)}) FROM readings)"
)
OBSERVATIONS = f"""(SELECT * REPLACE ({expand_template(_NAN_TO_NULL, ("pm2_5", "pm10", *WEATHER_MEASURES))})
    FROM observations)"""
DISTINCT_READINGS = f"(SELECT DISTINCT * FROM {READINGS})"
EARLIEST_READINGS = f"""(FROM {READINGS}
    QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY landed_at, fetch_id) = 1)"""
LATEST_FETCH_READINGS = f"""(FROM {DISTINCT_READINGS}
    QUALIFY rank() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

_PREV_VALUE = 'last_value("@" IGNORE NULLS) OVER past'
_NEXT_VALUE = 'first_value("@" IGNORE NULLS) OVER future'
_PREV_POSITION = "max(if(@ IS NULL, NULL, pos)) OVER past"
_NEXT_POSITION = "min(if(@ IS NULL, NULL, pos)) OVER future"
FORWARD_BACKWARD_FILL = f"coalesce({_PREV_VALUE}, {_NEXT_VALUE})"
INTERPOLATED = f"""coalesce("@",
    {_PREV_VALUE} + ({_NEXT_VALUE} - {_PREV_VALUE}) / ({_NEXT_POSITION} - {_PREV_POSITION}) * (pos - {_PREV_POSITION}), {FORWARD_BACKWARD_FILL})"""


def window_clause(partition_key: str) -> str:
    return f"""WINDOW w AS (PARTITION BY {partition_key} ORDER BY time),
        past AS (PARTITION BY {partition_key} ORDER BY time ROWS UNBOUNDED PRECEDING),
        future AS (PARTITION BY {partition_key} ORDER BY time
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def add_trend_features(source: str, partition_key: str) -> str:
    return f"""(SELECT *,
        avg(pm2_5) OVER (w ROWS 5 PRECEDING) AS pm25_roll6,
        avg(pm2_5) OVER (w ROWS 23 PRECEDING) AS pm25_roll24,
        avg(pm10) OVER (w ROWS 5 PRECEDING) AS pm10_roll6,
        avg(pm10) OVER (w ROWS 23 PRECEDING) AS pm10_roll24,
        avg(pm25_step) OVER (w ROWS 5 PRECEDING) AS pm25_change_6h,
        avg(pm10_step) OVER (w ROWS 5 PRECEDING) AS pm10_change_6h
    FROM (SELECT *, row_number() OVER w AS pos, pm2_5 - lag(pm2_5) OVER w AS pm25_step,
        pm10 - lag(pm10) OVER w AS pm10_step FROM {source} {window_clause(partition_key)}) {window_clause(partition_key)})"""


def features(source: str, partition_key: str = "fetch_id") -> str:
    return f"""(SELECT *, hour(time) AS "hour", day(time) AS "day", month(time) AS "month",
        isodow(time) - 1 AS dayofweek, coalesce(us_aqi, european_aqi, pm2_5, 0) AS target_aqi
    FROM (SELECT * REPLACE ({expand_template(f"{INTERPOLATED} AS @", AIR_MEASURES)},
            {expand_template(f"{FORWARD_BACKWARD_FILL} AS @", WEATHER_MEASURES + TREND_FEATURES)})
        FROM {add_trend_features(source, partition_key)} {window_clause(partition_key)}))"""


FILLED_STORE = f"""(SELECT * REPLACE ({expand_template(f'{FORWARD_BACKWARD_FILL} AS "@"', FEATURES)})
    FROM {STORE} {window_clause("city")})"""
MODEL_INPUTS = f"""(SELECT * REPLACE ({expand_template('coalesce("@", 0) AS "@"', FEATURES)})
    FROM {FILLED_STORE})"""


def linear_scores(
    source: str, model_name: str = "hourly", terms: Iterable[str] = FEATURES
) -> str:
    weight_template = f"(SELECT weight FROM model_terms WHERE model_name = '{model_name}' AND term = '@')"
    weighted_sum = expand_template(
        f'{weight_template} * coalesce("@", 0)', terms, " + "
    )
    return f"(SELECT *, {expand_template(weight_template, ['intercept'])} + {weighted_sum} AS prediction FROM {source})"


def forest_scores(source: str) -> str:
    feature_value = f"""CASE n.feature {expand_template("WHEN '@' THEN cells.@", FEATURES, " ")} END"""
    return f"""(WITH RECURSIVE walk AS (
        SELECT inputs AS cells, unnest((SELECT list(DISTINCT tree_id) FROM model_trees)) AS tree_id,
            0::bigint AS node
        FROM {source} AS inputs
        UNION ALL
        SELECT cells, tree_id, if({feature_value} <= threshold, left_node, right_node)
        FROM walk JOIN model_trees AS n USING (tree_id, node) WHERE left_node >= 0)
    SELECT cells.city AS city, cells.time AS time, cells.target_aqi AS target_aqi,
        sum(node_value ORDER BY tree_id) / count(*) AS prediction
    FROM walk JOIN model_trees USING (tree_id, node) WHERE left_node < 0 GROUP BY ALL)"""


SCORED_FETCHES = linear_scores(features(DISTINCT_READINGS))


def payload_status(feed: str) -> str:
    """Build SQL for distinct fetches with one feed's payload ``status``, JSON and timestamps."""
    valid_array_template = """(coalesce(json_type(body, '$.hourly.@'), 'NULL') = 'NULL'
        OR json_array_length(body, '$.hourly.@') = len(times)
        AND json_type(body, '$.hourly.@[*]').list_filter(
            lambda kind: kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')) = []
        AND json_extract_string(body, '$.hourly.@[*]').list_filter(
            lambda entry: isinf(try_cast(entry AS double))) = [])"""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    return f"""(SELECT *, CASE WHEN {feed}_json IS NULL THEN 'no_answer'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN len(times) = 0 THEN 'no_data'
        WHEN list_count(times) = len(times) AND {expand_template(valid_array_template, FEED_MEASURES[feed], " AND ")}
        THEN 'ok' ELSE 'malformed' END AS status
    FROM (SELECT *, list_transform(json_extract_string(body, '$.hourly.time[*]'), lambda t:
            if(regexp_full_match(t, '{timestamp_pattern}'), try_cast(t AS timestamp), NULL)) AS times
        FROM (SELECT DISTINCT *, if(json_valid({feed}_json), {feed}_json, NULL) AS body
            FROM feed_fetches)))"""


def payload_hours(feed: str) -> str:
    unnest_template = "unnest(json_extract_string(body, '$.hourly.@[*]'))::double AS @"
    measure_exprs = expand_template(unnest_template, FEED_MEASURES[feed])
    return f"""(SELECT * EXCLUDE (entry) FROM (
        SELECT fetch_id, city, fetched_at, landed_at, unnest(times) AS time,
            unnest(range(len(times))) AS entry, {measure_exprs}
        FROM {payload_status(feed)} WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY fetch_id, time ORDER BY entry) = 1)"""


FETCHED_HOURS = f"""(SELECT air.*, {expand_template("@", WEATHER_MEASURES)} FROM {payload_hours("air")} AS air
    LEFT JOIN {payload_hours("weather")} USING (fetch_id, time))"""
SUPPORTED_HOURS = f"(FROM {FETCHED_HOURS} SEMI JOIN cities USING (city))"


def deduplicated_features(source: str) -> str:
    """Build SQL for an initial feature store load, keeping the first arrival per city and hour."""
    return f"""(SELECT {STORE_COLUMNS} FROM {features(source)}
        QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY landed_at, fetch_id) = 1)"""


def csv_records(source: str, content_expr: str) -> str:
    """Build SQL that parses CSV files into one row per record, with ``record_no`` and ``cells``."""
    field_pattern = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
    return rf"""(SELECT *,
        list_transform(regexp_extract_all(',' || record, ',({field_pattern})', 1), lambda c:
            if(c LIKE '"%', replace(regexp_replace(c[2:], '"$', ''), '""', '"'), c)) AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS record, unnest(range(len(lines))) AS record_no
        FROM (SELECT * EXCLUDE (content), regexp_extract_all({content_expr}, '{field_pattern}(?:,{field_pattern})*\n?')
                .list_transform(lambda r: regexp_replace(r, '\r?\n$', ''))
                .list_filter(lambda r: r <> '') AS lines
            FROM {source})))"""
