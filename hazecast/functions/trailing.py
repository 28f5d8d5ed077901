"""Row-based rolling window expressions for ``Series.trailing``.

Spark re-aggregates a sliding frame for every row. These means sum lag columns instead, and long
windows reuse the partial sums of short ones, which is several times faster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

_SPAN = 6


@dataclass(frozen=True)
class TrailingExpr:
    """SQL that looks back at most ``reach`` rows, with ``{w}`` as the window spec placeholder.

    It may reference the intermediate columns in ``stages``, which are computed first, in stage
    order, and only once for all expressions that share them.
    """

    reach: int
    sql: str
    stages: Sequence[Mapping[str, str]] = ()


def previous_value(column: str) -> TrailingExpr:
    """Return the value from the previous row."""
    return TrailingExpr(1, _lag_sql(column, 1))


def rolling_first(column: str, n_rows: int) -> TrailingExpr:
    """Return the first value in the window of ``n_rows`` rows ending at the current row."""
    return TrailingExpr(
        n_rows - 1, f"first_value({column}) OVER ({{w}} ROWS {n_rows - 1} PRECEDING)"
    )


def history(expr: str, n_rows: int) -> TrailingExpr:
    """Collect the non-null values of ``expr`` over the preceding ``n_rows`` rows, oldest first."""
    frame = f"ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING"
    return TrailingExpr(n_rows, f"collect_list({expr}) OVER ({{w}} {frame})")


def mean(column: str, n_rows: int) -> TrailingExpr:
    """Average the non-null values in the window of ``n_rows`` rows ending at the current row."""
    lags = _build_lag_columns(column, min(n_rows, _SPAN))
    partials, sums, counts = {}, [], []
    for offset in range(0, n_rows, _SPAN):
        size = min(n_rows - offset, _SPAN)
        partials[f"_{column}_sum{size}"], partials[f"_{column}_count{size}"] = (
            _sum_and_count_sql(list(lags)[:size])
        )
        sums.append(_lag_sql(f"_{column}_sum{size}", offset, "0"))
        counts.append(_lag_sql(f"_{column}_count{size}", offset, "0"))
    return TrailingExpr(
        n_rows - 1,
        f"try_divide({'+'.join(sums)}, {'+'.join(counts)})",
        (lags, partials),
    )


def rolling_mean_diff(column: str, n_rows: int) -> TrailingExpr:
    """Average the last ``n_rows`` first differences, ignoring pairs that contain a null."""
    lags = _build_lag_columns(column, n_rows + 1)
    total, count = _sum_and_count_sql(
        [f"{later} - {earlier}" for later, earlier in pairwise(lags)]
    )
    name = f"_{column}_step{n_rows}"
    return TrailingExpr(n_rows, name, (lags, {name: f"try_divide({total}, {count})"}))


def _lag_sql(column: str, offset: int, default: str = "NULL") -> str:
    return f"lag({column}, {offset}, {default}) OVER ({{w}})" if offset else column


def _build_lag_columns(column: str, count: int) -> dict[str, str]:
    return {
        f"_{column}_back{offset}": _lag_sql(column, offset) for offset in range(count)
    }


def _sum_and_count_sql(terms: Sequence[str]) -> tuple[str, str]:
    """Build SQL for the sum and count of the non-null terms."""
    total = " + ".join(f"coalesce({term}, 0D)" for term in terms)
    return total, " + ".join(f"int({term} IS NOT NULL)" for term in terms)
