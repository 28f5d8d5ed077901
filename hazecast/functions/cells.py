"""Strict parsing of string cells.

Spark's casts are lenient: they accept ``7d`` and ``Infinity`` as numbers and ``2024`` as a
timestamp. These functions validate the format first. They take and return SQL expression strings,
so they can be nested in lambdas and applied cheaply to many columns.
"""

DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
FEED_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?"
FILE_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Strings treated as missing after trimming and lowercasing, and the marker for a SQL NULL.
MISSING_VALUE_TOKENS = ("", "null", "nan", "none", "n/a")
NULL_MARKER = "<null>"


def _cast_if_matches(cell: str, shape: str, data_type: str) -> str:
    return rf"if({cell} RLIKE r'\A{shape}\z', try_cast({cell} AS {data_type}), NULL)"


def to_number(cell: str) -> str:
    """Build SQL that parses a cell as a finite double, or NULL if invalid."""
    cast_sql = _cast_if_matches(cell, DECIMAL_PATTERN, "double")
    return f"nullif(nullif({cast_sql}, double('Infinity')), double('-Infinity'))"


def to_integer(cell: str) -> str:
    """Build SQL that parses a cell as an integer, or NULL if invalid."""
    return _cast_if_matches(cell, INTEGER_PATTERN, "int")


def to_time(cell: str, shape: str = FILE_TIMESTAMP_PATTERN) -> str:
    """Build SQL that parses a timestamp matching the regex ``shape``, or NULL if invalid."""
    return _cast_if_matches(cell, shape, "timestamp_ntz")


def missing_token_sql(cell: str) -> str:
    """Build SQL that returns a cell's missing-value token, or NULL if the cell has a value."""
    normalized = f"lower(trim({cell}))"
    return (
        f"CASE WHEN {cell} IS NULL THEN '{NULL_MARKER}'"
        f" WHEN {normalized} IN {MISSING_VALUE_TOKENS} THEN {normalized} END"
    )


def base_form(cell: str) -> str:
    """Build SQL that lowercases a name and strips non-alphanumeric characters."""
    return rf"regexp_replace(lower({cell}), r'[^\p{{L}}\p{{Nd}}]', '')"
