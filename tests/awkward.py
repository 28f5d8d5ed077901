"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Iterator
from itertools import count
from math import nan
from random import Random

from hazecast.operators.features import WHAT_IF_FEATURES
from hazecast.schemas import (
    AIR_MEASURES,
    FEATURE_STORE_SCHEMA,
    FEATURES,
    MEASURES,
    STAGED_NUMERIC_COLUMNS,
    TREND_FEATURES,
    WEATHER_MEASURES,
)
from tests.support import hour

SKEWED_CITY = "Alder"
CITIES = (
    SKEWED_CITY,
    "Birch, Old Town",
    'Quo"te\\',
    "Žürich 🌫",
    "",
    " padded ",
    "two\r\nlines",
    "#hash",
)
UNKNOWN_CITIES = ("alder", "Alder ", "Ａlder")

# Offset in hours from the start time that falls in New York's daylight saving gap.
SKIPPED_HOUR = 146


def payload(offsets: Iterable[float], **columns) -> str:
    times = [hour(offset).isoformat(timespec="minutes") for offset in offsets]
    return json.dumps({"latitude": 1.5, "hourly": {"time": times, **columns}})


_VALID_PAYLOAD = payload([0, 1], pm10=[1, 2], temperature_2m=[1, 2])


def _payload_with_values(values_json: str) -> str:
    return _VALID_PAYLOAD.replace("[1, 2]", values_json)


EXPECTED_PAYLOAD_STATUS = {
    _VALID_PAYLOAD: "ok",
    f" \n{_VALID_PAYLOAD}\n": "ok",
    _payload_with_values("null"): "ok",
    _payload_with_values("[null, -1.5e2]"): "ok",
    _VALID_PAYLOAD.replace("T01:00", "T00:00:00"): "ok",
    None: "no_answer",
    "": "not_json",
    "null": "not_json",
    "42": "not_json",
    "<html>502</html>": "not_json",
    _VALID_PAYLOAD[:-1]: "not_json",
    _payload_with_values('["x", 2]')[:-2]: "not_json",
    f"[{_VALID_PAYLOAD}]": "not_json",
    f"{_VALID_PAYLOAD} trailing": "not_json",
    f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}": "not_json",
    _VALID_PAYLOAD + "]}": "not_json",
    _VALID_PAYLOAD.replace('"', "'"): "not_json",
    "{}": "no_data",
    '{"error": true}': "no_data",
    '{"hourly": 5}': "no_data",
    '{"hourly": [{"time": ["2024-03-04T00:00"]}], "more": 1}': "no_data",
    '{"hourly": {"time": []}}': "no_data",
    '{"hourly": {"time": "2024-03-04T00:00"}}': "no_data",
    '{"hourly": {"time": {"time": ["2024-03-04T00:00"]}}}': "no_data",
    '{"hourly": {"time": [null]}}': "malformed",
    '{"hourly": {"time": [20240304]}}': "malformed",
    '{"hourly": {"time": [["2024-03-04T00:00"]]}}': "malformed",
    _VALID_PAYLOAD.replace("03-04T01", "02-30T01"): "malformed",
    _VALID_PAYLOAD.replace("T01:00", "T24:00"): "malformed",
    _VALID_PAYLOAD.replace("T01:00", " 01:00"): "malformed",
    _VALID_PAYLOAD.replace("T01:00", "T01:00Z"): "malformed",
    _VALID_PAYLOAD.replace("T01:00", "T01:00\\n"): "malformed",
    _payload_with_values("[1]"): "malformed",
    _payload_with_values("[]"): "malformed",
    _payload_with_values("7"): "malformed",
    _payload_with_values('"[1, 2]"'): "malformed",
    _payload_with_values('{"a": 1}'): "malformed",
    _payload_with_values('[1, "2"]'): "malformed",
    _payload_with_values('[1, "NaN"]'): "malformed",
    _payload_with_values('[1, ""]'): "malformed",
    _payload_with_values("[true, 2]"): "malformed",
    _payload_with_values("[[1], 2]"): "malformed",
}


def _generate_values_with_gaps(rng: Random, length: int) -> list[float | None]:
    """Generate a column that is entirely missing, constant, sparse or nearly complete."""
    pattern = rng.choice(["missing", "stuck", "sparse", "dense", "dense", "dense"])
    fill_rate = {"missing": 0, "sparse": 0.15}.get(pattern, 0.9)
    values = (
        0.1 if pattern == "stuck" else round(rng.uniform(-5, 260), 1)
        for _ in range(length)
    )
    return [
        value if rng.random() < fill_rate else rng.choice([None, nan])
        for value in values
    ]


def _generate_fetch(rng: Random, fetch_id: int) -> dict:
    fetch_offset = rng.choice([24, 30, 30, 47.99, 48, SKIPPED_HOUR + 0.5])
    return {
        "fetch_id": fetch_id,
        "city": (
            SKEWED_CITY if fetch_id % 3 == 0 else rng.choice(CITIES + UNKNOWN_CITIES)
        ),
        "fetched_at": hour(fetch_offset),
        "landed_at": hour(fetch_offset + rng.choice([0, 0, 1, 168, 400])),
    }


def _sample_hour_offsets(rng: Random, fetch: dict) -> list[int]:
    fetch_offset = int((fetch["fetched_at"] - hour(0)).total_seconds() // 3600)
    return rng.sample(
        range(fetch_offset - 80, fetch_offset + 50), rng.choice([1, 2, 9, 60, 110])
    )


def _generate_readings(rng: Random) -> Iterator[dict]:
    for fetch_id in range(-3, 36):
        fetch = _generate_fetch(rng, fetch_id)
        offsets = sorted(_sample_hour_offsets(rng, fetch))
        columns = {
            name: _generate_values_with_gaps(rng, len(offsets)) for name in MEASURES
        }
        for index, offset in enumerate(offsets):
            row = (
                fetch
                | {"time": hour(offset)}
                | {name: columns[name][index] for name in MEASURES}
            )
            yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_feed_fetches(rng: Random) -> Iterator[dict]:
    def generate_response(fetch: dict, measures: tuple[str, ...]) -> str:
        offsets = _sample_hour_offsets(rng, fetch)
        offsets += offsets[:2]
        columns = {
            name: _generate_values_with_gaps(rng, len(offsets))
            for name in measures
            if rng.random() < 0.9
        }
        return payload(offsets, **columns).replace("NaN", "null")

    for fetch_id, edge_case_payload in enumerate(EXPECTED_PAYLOAD_STATUS):
        fetch = _generate_fetch(rng, fetch_id)
        yield fetch | {
            "air_json": generate_response(fetch, AIR_MEASURES),
            "weather_json": edge_case_payload,
        }
        yield _generate_fetch(rng, 100 + fetch_id) | {
            "air_json": edge_case_payload,
            "weather_json": _VALID_PAYLOAD,
        }
    for fetch_id in range(200, 215):
        fetch = _generate_fetch(rng, fetch_id)
        fetch["air_json"] = generate_response(fetch, AIR_MEASURES)
        fetch["weather_json"] = generate_response(fetch, WEATHER_MEASURES)
        yield from [fetch] * rng.choice([1, 2])


def _generate_feature_rows(
    rng: Random, city: str, offsets: list[int]
) -> Iterator[dict]:
    columns = {
        name: _generate_values_with_gaps(rng, len(offsets))
        for name in MEASURES + TREND_FEATURES
    }
    for index, offset in enumerate(offsets):
        time = hour(offset)
        yield {name: values[index] for name, values in columns.items()} | {
            "time": time,
            "city": city,
            "hour": time.hour,
            "day": time.day,
            "month": time.month,
            "dayofweek": time.weekday(),
            "target_aqi": 0.1 if city == "#hash" else float(rng.randrange(0, 300, 25)),
        }


def _generate_feature_store(rng: Random) -> Iterator[dict]:
    for city, num_rows in zip(CITIES, (160, 1, 2, 9, 10, 30, 60, 26)):
        yield from _generate_feature_rows(
            rng, city, sorted(rng.sample(range(-70, 160), num_rows))
        )


def _generate_feature_files(rng: Random) -> Iterator[dict]:
    for file_id in range(12):
        header = [*rng.sample(FEATURE_STORE_SCHEMA.names, 19), "station"]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\r\n")
        writer.writerow(header)
        for row in _generate_feature_rows(
            rng, rng.choice(CITIES), rng.choices(range(150, 175), k=25)
        ):
            cells = ["" if row.get(name) is nan else row.get(name) for name in header]
            if rng.random() < 0.3:
                cells[rng.randrange(20)] = rng.choice(
                    ["7d", " 1", "NaN", "1e2", "+.5", "3.0", "x"]
                )
            corrupt_variants = [[cells[:-1]], [header], [[], cells, cells]]
            writer.writerows(rng.choice([[cells]] * 8 + corrupt_variants))
        content = buffer.getvalue()[: rng.choice([None, -2, -30])]
        yield {
            "file_id": file_id,
            "written_at": hour(-file_id // 2),
            "content": content,
        }
    yield {"file_id": 20, "written_at": hour(0), "content": ""}
    yield {"file_id": 21, "written_at": hour(0), "content": "time,city\n"}


def _generate_staged_features(rng: Random) -> Iterator[dict]:
    dirty_values = [
        None,
        "",
        " NaN ",
        "N/A",
        "<null>",
        "none",
        "12,5",
        "7d",
        "Infinity",
        "1e999",
    ]
    dirty_values += [" 3 ", "-1", "2.5E1", ".5", "5.", "٣", "1\n", "\tnull", "0x10"]
    city_names = [SKEWED_CITY, "ALDER", "al-der", "Åsa", "åsa ", "Asa", "--", "", None]
    for batch_id, num_rows in enumerate([150, 1, 2, 10, 10, 20, 20, 30, 30]):
        dirty_rate = 0.2 * (batch_id % 2 == 0)
        for index in range(num_rows):
            cells = {
                name: (
                    rng.choice(dirty_values)
                    if rng.random() < dirty_rate
                    else str(rng.randrange(7))
                )
                for name in STAGED_NUMERIC_COLUMNS
            }
            city = rng.choice(city_names) if dirty_rate else f"Town {index}"
            row = {
                "batch_id": batch_id,
                "time": str(hour(index % 20)),
                "city": city,
            } | cells
            overrides_by_batch = {
                5: {"pm10": row["target_aqi"]},
                7: {"pm10": "0.1", "hour": None},
            }
            row |= overrides_by_batch.get(batch_id, {})
            yield from [row] * (2 if index == 3 else 1)


def _generate_forecast_requests(rng: Random) -> Iterator[dict]:
    city_names = [SKEWED_CITY] * 8 + [*CITIES, *UNKNOWN_CITIES, "Never Fetched"]
    for request_id in range(150):
        request = {
            "request_id": request_id,
            "requested_at": hour(rng.choice([0, 24, 30, 30, 48, 200, 200])),
            "kind": rng.choice(["single", "single", "batch"]),
            "city": rng.choice([*city_names, None]),
            "cities": rng.choice(
                [
                    None,
                    [SKEWED_CITY, None],
                    *(rng.choices(city_names, k=k) for k in (0, 1, 4, 4, 25, 26)),
                ]
            ),
            "forecast_hours": rng.choice([None, None, 0, 1, 5, 168, 169]),
        }
        yield from [request] * rng.choice([1, 1, 2])


def _generate_request_uploads(rng: Random) -> Iterator[dict]:
    contents = [
        None,
        "",
        "\r\n\n",
        "\ufeff",
        "city",
        "City\nAlder",
        " city\nAlder",
        'city\n""\n',
    ]
    contents += [
        '\ufeff"city"\r\n\r\nAlder\r\n"Birch, Old Town"\r\nAlder\r\n padded \r\nNever Fetched',
        '\nnote,city,city\n"a\nb",#hash,x\n5" pipe,"Quo""te\\"\nshort\n,"two\r\nlines",1,2,3\n,\n',
    ]
    for upload_id, content in enumerate(contents * 3):
        file_name = rng.choice(["a.csv"] * 6 + [None, "a.CSV", "a.csv.txt"])
        uploaded_at = hour((24, 48, 200)[upload_id // len(contents)])
        yield dict(
            upload_id=upload_id,
            uploaded_at=uploaded_at,
            file_name=file_name,
            content=content,
        )


def _generate_observations(rng: Random) -> Iterator[dict]:
    for observation_id in range(200):
        values = [0.0, 100.0, 33.3, 61.7] * 4 + [None, nan, -0.1, 100.1, 1e9]
        yield {
            name: rng.choice(values) for name in ("pm2_5", "pm10", *WEATHER_MEASURES)
        } | {
            "observation_id": observation_id,
            "submitted_at": hour(0),
            "hour": rng.choice([0, 23, 7] * 4 + [None, 24, -1]),
            "day_of_week": rng.choice([0, 6, 3] * 4 + [None, 7]),
        }


def _generate_training_runs(rng: Random) -> Iterator[dict]:
    deployment_ids = [1] * 60 + [2, 3, 3] + [4] * 6
    for run_id, deployment_id in zip(rng.sample(range(1000), 69), deployment_ids):
        yield {
            "run_id": run_id,
            "deployment_id": deployment_id,
            "timestamp": hour(rng.choice([0, 1 / 7, 5, 9, SKIPPED_HOUR + 0.5])),
            "model_name": rng.choice(["ridge", "Ridge", "lasso", "", ' odd, "name"\n']),
            "rmse": rng.choice([None, nan, 50.0, 10.0, 9.5, 10.5, rng.uniform(0, 80)]),
            "mae": rng.choice([None, 0.0, 1e-7, rng.uniform(0, 80)]),
            "r2": rng.choice([None, nan, 0.5, -1.0, -1.0, rng.random()]),
            "sample_count": 2**40,
            "feature_count": 17,
        }


def _generate_model_terms(rng: Random) -> Iterator[dict]:
    for name, terms in (("hourly", FEATURES), ("what_if", WHAT_IF_FEATURES)):
        for term in ("intercept", *terms):
            weight = rng.uniform(-0.1, 0.3)
            mean = rng.uniform(0, 50)
            yield {
                "model_name": name,
                "term": term,
                "weight": weight,
                "train_mean": mean,
            }


def _generate_model_trees(rng: Random) -> Iterator[dict]:
    """Generate trees of varying depth, including a single leaf, with features repeated along a path."""

    def generate_subtree(
        tree_id: int, node_id: int, depth: int, cover: int, node_ids: Iterator[int]
    ) -> Iterator[dict]:
        row = {
            "tree_id": tree_id,
            "node": node_id,
            "node_value": rng.uniform(0, 300),
            "cover": cover,
        }
        if depth == 0 or cover < 2 or (node_id and rng.random() < 0.2):
            yield row | {
                "feature": "",
                "threshold": 0.0,
                "left_node": -1,
                "right_node": -1,
            }
            return
        feature = rng.choice(
            ["us_aqi", "pm2_5", "hour", "pm10_roll6", "wind_speed_10m", "pm10"]
        )
        threshold = rng.choice([0.1, 12.0, 60.0, 130.0, 200.0])
        right_id = next(node_ids)
        left_id = next(node_ids)
        left_cover = rng.randrange(1, cover)
        yield dict(
            row,
            feature=feature,
            threshold=threshold,
            left_node=left_id,
            right_node=right_id,
        )
        yield from generate_subtree(tree_id, left_id, depth - 1, left_cover, node_ids)
        yield from generate_subtree(
            tree_id, right_id, depth - 1, cover - left_cover, node_ids
        )

    for tree_id, depth in ((7, 0), (3, 1), (11, 4), (5, 7)):
        yield from generate_subtree(tree_id, 0, depth, 100_000, count(2, 3))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    indexed_cities = enumerate([*CITIES, "Never Fetched"])
    tables = {
        "cities": (
            {"city": city, "latitude": n / 3, "longitude": -n / 7}
            for n, city in indexed_cities
        ),
        "readings": _generate_readings(rng),
        "feed_fetches": _generate_feed_fetches(rng),
        "feature_store": _generate_feature_store(rng),
        "feature_files": _generate_feature_files(rng),
        "staged_features": _generate_staged_features(rng),
        "forecast_requests": _generate_forecast_requests(rng),
        "request_uploads": _generate_request_uploads(rng),
        "observations": _generate_observations(rng),
        "training_runs": _generate_training_runs(rng),
        "model_terms": _generate_model_terms(rng),
        "model_trees": _generate_model_trees(rng),
    }
    return {
        name: sorted(rows, key=lambda _: rng.random()) for name, rows in tables.items()
    }
