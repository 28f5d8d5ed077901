"""Check queries against hand-calculated results on a small dataset.

The serving model predicts 2 * us_aqi + 1. Alder has readings from an earlier and a later fetch,
Birch has six readings including one outlier, and Cedar is registered but was never fetched.
"""

import math
from datetime import date

import pytest

from hazecast.queries import ingest, monitoring, profiles, requests
from hazecast.schemas import FEATURES
from tests.awkward import payload
from tests.support import hour, write_tables


def fetch(fetch_id: int, city: str, fetched_hour: float) -> dict:
    return {
        "fetch_id": fetch_id,
        "city": city,
        "fetched_at": hour(fetched_hour),
        "landed_at": hour(fetched_hour),
    }


def readings(metadata: dict, measure: str, values_by_hour: dict) -> list[dict]:
    return [
        metadata | {"time": hour(offset), measure: value}
        for offset, value in values_by_hour.items()
    ]


def make_request(
    request_id: int,
    requested_hour: float,
    city_or_cities,
    forecast_hours: int | None = None,
) -> dict:
    kind, field = (
        ("batch", "cities") if isinstance(city_or_cities, list) else ("single", "city")
    )
    metadata = {"request_id": request_id, "requested_at": hour(requested_hour)}
    return metadata | {
        "kind": kind,
        field: city_or_cities,
        "forecast_hours": forecast_hours,
    }


TABLES = {
    "cities": [{"city": name} for name in ("Alder", "Birch", "Cedar")],
    "model_terms": [
        {"model_name": "hourly", "term": term, "weight": weight, "train_mean": 0.0}
        for term, weight in (
            dict.fromkeys(FEATURES, 0.0) | {"intercept": 1, "us_aqi": 2}
        ).items()
    ],
    "readings": [
        *readings(fetch(1, "Alder", 1), "us_aqi", {0: 10, 2: 30, 3: None, 26: 90}),
        *readings(fetch(2, "Alder", 30), "us_aqi", {2: 60, 3: 111, 26: 100}) * 2,
        *readings(fetch(3, "Birch", 9), "pm10", dict(enumerate([1, 2, 3, 4, 5, 40]))),
    ],
    "feature_store": [
        {"city": "Alder", "time": hour(offset), "hour": offset % 24, "target_aqi": aqi}
        for offset, aqi in {2: 50.0, 3: 90.0, 26: 130.0, 28: 20.0}.items()
    ],
    "feed_fetches": [
        fetch(7, "Alder", 5)
        | {"air_json": payload([3, 22, 23, 24], us_aqi=[1, 40, None, 80])},
        fetch(8, "Alder", 29) | {"air_json": payload([-25, 23, 24], us_aqi=[5, 6, 7])},
        fetch(9, "Birch", 6) | {"air_json": "{}"},
        fetch(10, "alder", 30) | {"air_json": payload([30], us_aqi=[1])},
    ],
    "forecast_requests": [
        make_request(1, 29, "Alder", 3),
        make_request(2, 30, "Alder", 1),
        make_request(3, 0.5, "Alder"),
        make_request(4, 30, "Alder", 169),
        make_request(5, 30, ["Alder", "alder", "Cedar", "Alder"]),
        make_request(6, 30, []),
    ],
    "request_uploads": [
        {
            "upload_id": 1,
            "uploaded_at": hour(5),
            "file_name": "a.csv",
            "content": "city\nAlder\nX",
        },
        {
            "upload_id": 2,
            "uploaded_at": hour(5),
            "file_name": "b.csv",
            "content": "town\nAlder",
        },
    ],
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(query, *columns: str) -> list[tuple]:
        return sorted(
            map(tuple, query(spark, data_dir).select(*columns or "*").collect())
        )

    return run_query


def test_single_requests(answer):
    assert answer(requests.forecast_city_requests) == [
        (1, 1, "Alder", hour(0), 21, 17.85, 24.15, "Good", 121, "Moderate", None),
        (1, 2, "Alder", hour(2), 61, 51.85, 70.15, "Good", 121, "Moderate", None),
        (
            1,
            3,
            "Alder",
            hour(3),
            121,
            102.85,
            139.15,
            "Moderate",
            121,
            "Moderate",
            None,
        ),
        (
            2,
            1,
            "Alder",
            hour(2),
            121,
            102.85,
            139.15,
            "Moderate",
            121,
            "Moderate",
            None,
        ),
        (3, 0, "Alder", *[None] * 7, "no_data"),
        (4, 0, "Alder", *[None] * 7, "invalid_request"),
    ]


def test_batch_requests(answer):
    assert answer(requests.forecast_batch_requests) == [
        (5, 1, "Alder", 3, hour(26), 201, "Very Unhealthy", None, 2),
        (5, 2, "alder", *[None] * 4, "unsupported_city", 2),
        (5, 3, "Cedar", *[None] * 4, "no_data", 2),
        (5, 4, "Alder", 3, hour(26), 201, "Very Unhealthy", None, 2),
        (6, 0, *[None] * 5, "invalid_request", None),
    ]


def test_uploads_exclude_next_day_forecast(answer):
    assert answer(requests.forecast_from_uploads) == [
        (1, 1, "Alder", 61, "Good", None),
        (1, 2, "X", None, None, "unsupported_city"),
        (2, 0, None, None, None, "no_city_column"),
    ]


def test_backfill_imputes_only_from_its_own_date_range(answer):
    backfilled_rows = answer(
        ingest.backfill_feature_store, "city", "time", "target_aqi"
    )
    assert backfilled_rows == [
        ("Alder", hour(22), 40),
        ("Alder", hour(23), 40),
        ("Alder", hour(24), 7),
    ]


def test_ingest_outcomes(answer):
    assert answer(ingest.ingest_outcome_report) == [
        (date(2024, 3, 4), 2, 1, 1, ["Birch"], 7),
        (date(2024, 3, 5), 2, 1, 1, ["alder"], 8),
    ]


def test_city_insights(answer):
    alder, birch = answer(profiles.city_eda_insights)
    assert alder[:-1] == pytest.approx(
        ("Alder", 4, 26, *[None] * 4, 130 / 3, 0, 25, 1100 / 36)
    )
    assert alder[-1] == ["us_aqi", "day", "dayofweek"]
    assert birch == ("Birch", 6, 5, *[None] * 6, 36, pytest.approx(100 / 3), [])


def test_box_plot_statistics_and_outliers(answer):
    assert answer(profiles.box_outliers) == [
        ("Alder", "us_aqi", 6, 37.5, 75, 97.5, 10, 111, 0, 0),
        ("Birch", "pm10", 6, 2.25, 3.5, 4.75, 1, 5, 0, 1),
    ]
    [outlier] = answer(profiles.outlying_readings)
    assert outlier == (
        3,
        hour(5),
        "Birch",
        "pm10",
        40,
        pytest.approx(-1.5),
        pytest.approx(8.5),
    )


def test_peak_periods(answer):
    assert answer(profiles.peak_periods) == [
        ("Alder", 2, 90, 4, 20, "Tuesday", 75, "Monday", 70)
    ]


def test_forecast_errors_by_lead_time(answer):
    assert answer(monitoring.forecast_error_by_lead) == [
        ("Alder", 0, 2, math.sqrt(101 / 2), 5.5, 1, 1),
        ("Alder", 1, 1, 81, 81, 0, 0),
    ]


def test_stored_forecast_drift(answer):
    expected = ("Alder", 3, -1 / 3, 61 / 3, math.sqrt(1441 / 3), 1)
    assert answer(monitoring.stored_forecast_drift) == [pytest.approx(expected)]
