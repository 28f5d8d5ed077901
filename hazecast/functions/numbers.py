"""Helpers for missing values, rounding and exact literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, rint, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (all by default), replacing NaN with NULL.

    Spark orders NaN above every number, so it would otherwise exceed every hazard threshold.
    """
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if name in float_columns
                else f"`{name}`"
            )
            for name in columns or df.columns
        )
    )


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even using doubles, which is much faster than the decimal-based built-in."""
    value, scale = as_column(value), 10.0**decimals
    may_have_fraction = F.abs(value) < 2.0**52
    return when(may_have_fraction, rint(value * scale) / scale).otherwise(value)


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal via JSON, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)
