"""DuckDB reference SQL for the audit queries."""

from hazecast.queries.shared_sql import STORE_WITH_NULL_ROW, unpivot, pearson
from hazecast.schemas import FEATURES, STAGED_COLUMNS, TARGET


def _parse_number(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS double)) THEN try_cast({column} AS double) END"""


_CELLS = f"""(SELECT *, {_parse_number("value")} AS number, {_parse_number(TARGET)} AS label,
    coalesce(lower(trim(value, ' ')), '<null>') AS form,
    value IS NULL OR form IN ('', 'null', 'nan', 'none', 'n/a') AS missing
FROM {unpivot("staged_features", STAGED_COLUMNS, "text")})"""

CHECK_EMPTY_AND_CONSTANT_COLUMNS = f"""
SELECT batch_id, column_name, count(*) FILTER (NOT missing) AS filled_cells,
    count(DISTINCT value) FILTER (NOT missing) AS distinct_values,
    filled_cells = 0 AS is_empty, distinct_values = 1 AS is_constant
FROM {_CELLS} GROUP BY batch_id, column_name
"""

CHECK_RANGES = f"""
SELECT batch_id, column_name, count(number) AS checked_cells,
    count(*) FILTER (number < 0 OR column_name = 'hour' AND number > 23
        OR column_name = 'day_of_week' AND number > 6) AS violations,
    min(number) AS min_value, max(number) AS max_value, violations = 0 AS passed
FROM {_CELLS} WHERE column_name IN ('pm2_5', 'pm10', 'hour', 'day_of_week')
GROUP BY batch_id, column_name
"""

CHECK_MIXED_NULLS = f"""
SELECT batch_id, column_name, count(*) FILTER (missing) AS missing_cells,
    list_sort(coalesce(list(DISTINCT form) FILTER (missing), [])) AS spellings,
    len(spellings) <= 1 AS passed
FROM {_CELLS} GROUP BY batch_id, column_name
"""

CHECK_MIXED_TYPES = f"""
SELECT batch_id, column_name, count(number) AS number_cells,
    count(*) FILTER (NOT missing AND number IS NULL) AS text_cells,
    number_cells / nullif(number_cells + text_cells, 0) AS number_share,
    number_cells = 0 OR text_cells = 0 AS passed
FROM {_CELLS} GROUP BY batch_id, column_name
"""

CHECK_DUPLICATES = """
SELECT batch_id, count(*) AS row_count, count(*) FILTER (members > 1) AS key_rows,
    key_rows / row_count AS key_share, row_count - count(DISTINCT whole) AS surplus_rows,
    surplus_rows / row_count AS row_share, 10 * key_rows < row_count AS keys_ok,
    10 * surplus_rows < row_count AS rows_ok
FROM (SELECT batch_id, staged AS whole, count(*) OVER (PARTITION BY batch_id, time, city) AS members
    FROM staged_features AS staged)
GROUP BY batch_id
"""

CHECK_STRING_VARIANTS = r"""
SELECT batch_id, regexp_replace(lower(city), '[^\p{L}\p{Nd}]', '', 'g') AS base_form,
    list(city ORDER BY city) AS spellings, sum(n)::bigint AS row_count,
    first(city ORDER BY n DESC, city) AS most_common
FROM (SELECT batch_id, city, count(*) AS n FROM staged_features GROUP BY ALL)
WHERE base_form <> '' GROUP BY batch_id, base_form HAVING count(*) > 1
"""

CHECK_LABEL_LEAKAGE = f"""
SELECT column_name AS feature, count(value) AS pair_count,
    pow({pearson("value", TARGET)}, 2) AS score, coalesce(score >= 0.8, false) AS flagged
FROM {unpivot(STORE_WITH_NULL_ROW, FEATURES)} GROUP BY feature
"""

INTEGRITY_SUITE = f"""
SELECT batch_id, structure_ok, variety_ok, ranges_ok, nulls_ok, types_ok, keys_ok, rows_ok,
    varied IS NULL AS spellings_ok, leakage_ok,
    list_avg([structure_ok, variety_ok, ranges_ok, nulls_ok, types_ok, keys_ok, rows_ok,
        spellings_ok, leakage_ok]::int[]) AS pass_rate, pass_rate >= 0.7 AS passed
FROM ({CHECK_DUPLICATES})
JOIN (SELECT batch_id, NOT bool_or(is_empty) AS structure_ok, NOT bool_or(is_constant) AS variety_ok
    FROM ({CHECK_EMPTY_AND_CONSTANT_COLUMNS}) GROUP BY batch_id) USING (batch_id)
JOIN (SELECT batch_id, bool_and(passed) AS ranges_ok
    FROM ({CHECK_RANGES}) GROUP BY batch_id) USING (batch_id)
JOIN (SELECT batch_id, bool_and(passed) AS nulls_ok
    FROM ({CHECK_MIXED_NULLS}) GROUP BY batch_id) USING (batch_id)
JOIN (SELECT batch_id, bool_and(passed) AS types_ok
    FROM ({CHECK_MIXED_TYPES}) GROUP BY batch_id) USING (batch_id)
JOIN (SELECT batch_id, coalesce(max(r * r) < 0.8, false) AS leakage_ok
    FROM (SELECT batch_id, {pearson("number", "label")} AS r FROM {_CELLS}
        WHERE column_name NOT IN ('time', 'city', 'target_aqi') GROUP BY batch_id, column_name)
    GROUP BY batch_id) USING (batch_id)
LEFT JOIN (SELECT DISTINCT batch_id, true AS varied FROM ({CHECK_STRING_VARIANTS})) USING (batch_id)
"""
