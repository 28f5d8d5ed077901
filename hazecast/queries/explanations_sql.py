"""DuckDB reference SQL for the linear model's explanation queries."""

from hazecast.queries.shared_sql import MODEL_INPUTS, unpivot
from hazecast.schemas import FEATURES

SHAP_LINEAR = f"""
WITH terms AS (FROM model_terms WHERE model_name = 'hourly')
SELECT city, time, term AS feature, value AS feature_value,
    weight * (value - train_mean) AS contribution,
    (SELECT sum(weight * if(term = 'intercept', 1, train_mean)) FROM terms) AS base_value
FROM {unpivot(MODEL_INPUTS, FEATURES)} JOIN terms ON term = column_name
"""

RECENT_CITY_IMPORTANCE = f"""
SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(importance, 9) DESC, feature) AS rank
FROM (SELECT city, feature, avg(abs(contribution)) AS importance, count(*) AS row_count
    FROM (FROM ({SHAP_LINEAR})
        QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY time DESC) <= 100)
    GROUP BY city, feature)
QUALIFY rank <= 10
"""
