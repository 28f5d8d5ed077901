"""Data quality checks for tables that may still hold raw strings. Duplicate rows are always counted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
)

from hazecast.functions.cells import (
    MISSING_VALUE_TOKENS,
    NULL_MARKER,
    base_form,
    missing_token_sql,
    to_number,
)
from hazecast.operators.correlation import compute_target_correlations
from hazecast.operators.distributions import column_name_from_index
from hazecast.schemas import HOUR_KEY, TARGET

# Valid range of each column, as a SQL predicate fragment.
VALID_RANGES = {
    "pm2_5": ">= 0",
    "pm10": ">= 0",
    "hour": "BETWEEN 0 AND 23",
    "day_of_week": "BETWEEN 0 AND 6",
    "dayofweek": "BETWEEN 0 AND 6",
    "prediction": "BETWEEN 0 AND 1000",
}
# Checks fail when the duplicate ratio or squared label correlation is at or above its threshold.
DUPLICATE_THRESHOLD = 0.1
LEAKAGE_THRESHOLD = 0.8

_ALL_MISSING_TOKENS = tuple(sorted([*MISSING_VALUE_TOKENS, NULL_MARKER]))

# Comparing min and max hashes detects constant columns without shuffling the values.
_NON_MISSING_HASH_SQL = "if(form IS NULL, xxhash64(cell), NULL)"


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    ranges: Mapping[str, str] = VALID_RANGES,
) -> DataFrame:
    """Compute the statistics used by all column-level checks, per column and group.

    Each check selects the statistics it needs, and Spark prunes the rest.
    """
    string_casts = ", ".join(f"string(`{name}`)" for name in columns)
    cells_df = df.selectExpr(
        *keys, f"posexplode(array({string_casts})) AS (place, cell)"
    ).selectExpr(
        "*",
        f"{missing_token_sql('cell')} AS form",
        f"{to_number('trim(cell)')} AS number",
    )
    range_rules = (
        (index, ranges[name]) for index, name in enumerate(columns) if name in ranges
    )
    violation_sql = " OR ".join(
        f"place = {index} AND NOT number {rule}" for index, rule in range_rules
    )
    token_bit_cases = " ".join(
        f"WHEN '{token}' THEN {1 << bit}"
        for bit, token in enumerate(_ALL_MISSING_TOKENS)
    )
    profile_df = cells_df.groupBy(*keys, "place").agg(
        column_name_from_index(columns).alias("column_name"),
        expr("count(form) AS missing_cells"),
        expr("count_if(form IS NULL) AS filled_cells"),
        expr("count(DISTINCT if(form IS NULL, cell, NULL)) AS distinct_values"),
        expr(
            f"(min({_NON_MISSING_HASH_SQL}) = max({_NON_MISSING_HASH_SQL})) IS TRUE AS all_alike"
        ),
        expr(f"bit_or(CASE form {token_bit_cases} ELSE 0 END) AS form_bits"),
        expr("count(number) AS number_cells"),
        expr(f"count_if({violation_sql or 'false'}) AS violations"),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
    )
    return profile_df.selectExpr(
        "* EXCEPT (place, form_bits)",
        f"filter(array{_ALL_MISSING_TOKENS}, (form, bit) -> getbit(form_bits, bit) = 1) AS spellings",
        "filled_cells - number_cells AS text_cells",
        "try_divide(number_cells, filled_cells) AS number_share",
        "filled_cells = 0 AS is_empty",
        "distinct_values = 1 AS is_constant",
        "violations = 0 AS in_range",
        "bit_count(form_bits) <= 1 AS one_null_spelling",
        "number_cells IN (0, filled_cells) AS one_type",
    )


def duplicates(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    row_key: Sequence[str] = HOUR_KEY,
    name_col: str | None = None,
) -> DataFrame:
    """Count rows with a duplicate ``row_key`` and rows that are exact duplicates.

    If ``name_col``, a column of that key, is given, also add ``spellings_ok``, which is true when
    the column has no string variants (see ``find_string_variants``).
    """
    row_counts_df = df.groupBy(*keys, *(f"`{c}`" for c in columns)).agg(
        count("*").alias("_copies")
    )
    per_key_df = row_counts_df.groupBy(*keys, *row_key).agg(
        F.sum("_copies").alias("members"), count("*").alias("variants")
    )
    sum_exprs = {
        "row_count": "members",
        "key_rows": "if(members > 1, members, 0)",
        "surplus_rows": "members - variants",
    }
    checks = {}
    if name_col:
        per_key_df = per_key_df.groupBy(
            *keys, expr(f"{base_form(name_col)} AS base_form")
        ).agg(
            *(expr(f"sum({sql}) AS {metric}") for metric, sql in sum_exprs.items()),
            expr(
                f"min(xxhash64({name_col})) = max(xxhash64({name_col})) AS one_spelling"
            ),
        )
        sum_exprs = {metric: metric for metric in sum_exprs}
        checks["spellings_ok"] = "bool_and(one_spelling OR base_form = '')"
    aggs = {metric: f"sum({sql})" for metric, sql in sum_exprs.items()} | checks
    counts_df = per_key_df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {alias}") for alias, sql in aggs.items())
    )
    return counts_df.selectExpr(
        *keys,
        "row_count",
        "key_rows",
        "key_rows / row_count AS key_share",
        "surplus_rows",
        "surplus_rows / row_count AS row_share",
        f"key_rows / row_count < {DUPLICATE_THRESHOLD}D AS keys_ok",
        f"surplus_rows / row_count < {DUPLICATE_THRESHOLD}D AS rows_ok",
        *checks,
    )


def find_string_variants(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Find values of ``column`` that differ only in case, whitespace or punctuation."""
    counts_df = df.groupBy(*keys, col(column).alias("spelling")).count()
    normalized_df = counts_df.withColumn("base_form", expr(base_form("spelling")))
    variants_df = (
        normalized_df.filter("base_form <> ''")
        .groupBy(*keys, "base_form")
        .agg(
            sort_array(collect_list("spelling")).alias("spellings"),
            F.sum("count").alias("row_count"),
            expr("min_by(spelling, struct(-count, spelling)) AS most_common"),
            count("*").alias("variants"),
        )
    )
    return variants_df.filter("variants > 1").drop("variants")


def label_leakage(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    target: str = TARGET,
    threshold: float = LEAKAGE_THRESHOLD,
) -> DataFrame:
    """Score features by squared correlation with the label, flagging any at or above ``threshold``."""
    scores_df = compute_target_correlations(df, features, target, keys).selectExpr(
        *keys, "feature", "pair_count", "correlation * correlation AS score"
    )
    return scores_df.withColumn(
        "flagged", coalesce(col("score") >= threshold, lit(False))
    )
