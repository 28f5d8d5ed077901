"""Data quality audit of staged feature rows: nine checks and a pass/fail result per batch."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazecast.functions.cells import to_number
from hazecast.operators import quality
from hazecast.operators.selection import union_by_name
from hazecast.schemas import HOUR_KEY, TARGET

log = logging.getLogger(__name__)

CHECKS = (
    "structure_ok",
    "variety_ok",
    "ranges_ok",
    "nulls_ok",
    "types_ok",
    "keys_ok",
    "rows_ok",
    "spellings_ok",
    "leakage_ok",
)
MIN_PASS_RATE = 0.7

REQUIRED_COLUMNS = ("pm2_5", "pm10", "hour", "city")
TARGET_COLUMNS = (TARGET, "us_aqi")


@dataclass(frozen=True)
class AuditResult:
    """Table-level issues (``problems``) and per-batch check results (``batches``)."""

    problems: list[str]
    batches: DataFrame


def audit(
    df: DataFrame,
    keys: Sequence[str] = ("batch_id",),
    min_pass_rate: float = MIN_PASS_RATE,
) -> AuditResult:
    """Run the checks grouped by ``keys``, or on the whole table if ``keys`` is empty.

    A check that cannot run because of missing columns or values counts as failed.
    """
    columns = [name for name in df.columns if name not in keys]
    target_col = next((name for name in TARGET_COLUMNS if name in columns), TARGET)
    missing_cols = [
        name for name in (*REQUIRED_COLUMNS, target_col) if name not in columns
    ]
    problems = [f"The column {name} is missing." for name in missing_cols]
    if df.isEmpty():
        problems.append("The table is empty.")
    for problem in problems:
        log.warning(problem)

    results_df = union_by_name(
        _iter_check_results(df, columns, keys, target_col, complete=not missing_cols)
    )
    check_aggs = (
        expr(
            f"bool_and({check}) IS TRUE" if check in results_df.columns else "false"
        ).alias(check)
        for check in CHECKS
    )
    pass_rate = expr(" + ".join(f"int({check})" for check in CHECKS)) / len(CHECKS)
    status_cols = {"pass_rate": pass_rate, "passed": pass_rate >= min_pass_rate}
    return AuditResult(
        problems, results_df.groupBy(*keys).agg(*check_aggs).withColumns(status_cols)
    )


def _iter_check_results(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    target_col: str,
    complete: bool,
) -> Iterator[DataFrame]:
    """Yield DataFrames of boolean results, each covering a subset of the checks.

    A check passes if it has at least one non-null result and no false results.
    """
    yield quality.profile_columns(df, columns, keys).selectExpr(
        *keys,
        f"{complete} AND NOT is_empty AS structure_ok",
        f"if(column_name IN {tuple(quality.VALID_RANGES)}, in_range, NULL) AS ranges_ok",
        "one_null_spelling AS nulls_ok",
        "one_type AS types_ok",
        "NOT all_alike AS variety_ok",
    )
    row_key = [name for name in HOUR_KEY if name in columns]
    city_col = "city" if "city" in columns else None
    duplicate_checks_df = quality.duplicates(df, columns, keys, row_key, city_col)
    yield (
        duplicate_checks_df
        if len(row_key) == len(HOUR_KEY)
        else duplicate_checks_df.drop("keys_ok")
    )
    feature_cols = [name for name in columns if name not in (*HOUR_KEY, target_col)]
    if feature_cols and target_col in columns:
        aliases = {name: f"feature_{i}" for i, name in enumerate(feature_cols)}
        cast_exprs = (
            f"{to_number(f'trim(`{name}`)')} AS {alias}"
            for name, alias in aliases.items()
        )
        numeric_df = df.selectExpr(
            *keys, *cast_exprs, f"{to_number(f'trim({target_col})')} AS {TARGET}"
        )
        leakage_df = quality.label_leakage(
            numeric_df, list(aliases.values()), keys
        ).dropna(subset="score")
        yield leakage_df.selectExpr(*keys, "NOT flagged AS leakage_ok")
