"""Test which data is shuffled during ingestion, and that the stored rows remain correct."""

from collections.abc import Iterator

import pytest
from hazecast.plans import ingest
from hazecast.schemas import FEATURE_STORE_SCHEMA, FEED_FETCHES_SCHEMA
from hazecast.session import create_small_df
from hazecast.sources import feeds
from hazecast.sources.registry import built_in_registry
from tests.awkward import payload
from tests.support import hour


def fetch(fetch_id, offsets, base_value, **overrides) -> dict:
    measurements = [None if i % 3 == 1 else base_value + i for i in range(len(offsets))]
    return {
        "fetch_id": fetch_id,
        "city": "Delhi",
        "fetched_at": hour(5),
        "landed_at": hour(6),
        "air_json": payload(
            offsets, pm2_5=measurements, us_aqi=[base_value] * len(offsets)
        ),
        "weather_json": payload([*offsets[1:], 12], temperature_2m=measurements),
    } | overrides


# These fetches, including the corrupted ones, are synthetic test data.
OVERLAPPING_FETCHES = [
    fetch(2, [0, 1, 2, 1, 30], 20),
    fetch(3, [2, 3, 4], 30),
    fetch(4, [1, 3], 40),
]
EDGE_CASE_FETCHES = [
    *[fetch(None, [4, 5], 50)] * 2,
    *[fetch(5, [5, 6], 60, landed_at=None, weather_json=None)] * 2,
    fetch(1, [3, 7], 70, fetched_at=None),
    fetch(6, [29, 30, 31], 80, fetched_at=hour(30), landed_at=hour(31)),
    fetch(7, [8], 90, city=None),
    fetch(8, [8], 90, air_json=None),
    fetch(9, [8], 90, air_json=""),
    fetch(10, [], 90),
]


def iter_shuffled_columns(plan) -> Iterator[str]:
    if plan.nodeName() == "InMemoryTableScan":
        plan = plan.relation().cachedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if plan.nodeName() == "Exchange":
        yield plan.schema().catalogString()
    for i in range(plan.children().size()):
        yield from iter_shuffled_columns(plan.children().apply(i))


def create_responses_df(spark, rows):
    return create_small_df(spark, rows, "city string, feed string, payload string")


@pytest.mark.parametrize("for_decoding", [False, True])
def test_edge_case_responses_are_grouped_into_one_fetch_per_city(spark, for_decoding):
    # These responses are synthetic test data.
    rows = [
        ("A", "air", "1"),
        ("A", "air", "2"),
        ("A", "weather", ""),
        ("B", None, "3"),
    ]
    responses_df = create_responses_df(
        spark, [*rows, *rows, (None, "air", None), (None, "weather", "4")]
    )
    fetches = feeds.payloads_to_fetches(responses_df, hour(3), for_decoding).collect()
    assert len(fetches) == len({row.fetch_id for row in fetches}) == 3
    assert {row[1:] for row in fetches} == {
        ("A", hour(3), hour(3), "2", ""),
        ("B", hour(3), hour(3), None, None),
        (None, hour(3), hour(3), None, "4"),
    }
    assert feeds.payloads_to_fetches(
        responses_df.limit(0), hour(3), for_decoding
    ).isEmpty()
