"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from hazecast import queries
from tests.support import assert_tables_equal, run_sql


def _discover_sql_queries() -> Iterator[tuple[str, tuple]]:
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            query_module = import_module(module.name[:-4])
            sql_module = import_module(module.name)
            for name, query in vars(query_module).items():
                is_defined_in_module = (
                    getattr(query, "__module__", None) == query_module.__name__
                )
                if (
                    is_defined_in_module
                    and not name.startswith("_")
                    and hasattr(sql_module, name.upper())
                ):
                    yield name, (query, getattr(sql_module, name.upper()))


SQL_QUERIES = dict(_discover_sql_queries())

# One query for each use of a skew-handling code path that only runs for hot keys.
SKEW_SENSITIVE = (
    "build_features",
    "fill_series_gaps",
    "short_roll_lag_features",
    "sequence_windows",
    "impute_model_inputs",
    "first_hazard_alerts",
    "score_feature_store",
    "forecast_city_requests",
    "distribution_stats",
    "box_outliers",
    "outlying_readings",
    "metric_trend",
    "export_run_history_csv",
    "forecast_error_by_lead",
)
CASES = [
    (name, data) for data in ("sample", "awkward", "empty") for name in SQL_QUERIES
]
CASES += [(name, "all_hot") for name in SKEW_SENSITIVE]


@pytest.fixture(scope="module")
def setups(
    spark, splitting_spark, sample_dir, awkward_dir, empty_dir
) -> dict[str, tuple]:
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return {
        "sample": (spark, sample_dir),
        "awkward": (non_utc_session, awkward_dir),
        "empty": (spark, empty_dir),
        "all_hot": (splitting_spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since queries on small tables are latency-bound."""

    def run_query(name: str, data: str):
        query, _ = SQL_QUERIES[name]
        return query(*setups[data]).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(wait=False, cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql(name, data, results, setups):
    _, sql = SQL_QUERIES[name]
    _, data_dir = setups[data]
    assert_tables_equal(results[name, data].result(timeout=300), run_sql(sql, data_dir))
