"""Fetch air quality and weather feed data for many cities in parallel."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from time import sleep
from typing import Any, Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from hazecast.functions.times import timestamp_ntz_literal
from hazecast.schemas import FEED_FETCHES_SCHEMA, FEED_MEASURES
from hazecast.session import materialize, repartition_across_cores

# The air feed rejects requests for more history than this.
MAX_PAST_DAYS = 2
FORECAST_DAYS = 4

_ANSWER = pa.schema(
    [(name, pa.string()) for name in ("city", "feed", "payload", "error")]
)
_ANSWERS_PER_BATCH = 100


def plan_requests(
    registry: DataFrame,
    past_days: int = 3,
    forecast_days: int = FORECAST_DAYS,
    max_past_days: int = MAX_PAST_DAYS,
) -> DataFrame:
    """Build one request per city and feed, with its coordinates, variables and day range."""
    feed_structs = (
        struct(lit(feed).alias("feed"), lit(list(measures)).alias("variables"))
        for feed, measures in FEED_MEASURES.items()
    )
    return registry.select("*", inline(array(*feed_structs))).select(
        "city",
        "feed",
        "latitude",
        "longitude",
        "variables",
        lit(min(past_days, max_past_days)).alias("past_days"),
        lit(forecast_days).alias("forecast_days"),
    )


class FeedSource(Protocol):
    def ask(self, requests: DataFrame) -> DataFrame:
        """Return one ``city, feed, payload, error`` row per request."""


@dataclass(frozen=True)
class TableFeedSource:
    """Feed source backed by a ``city, feed, payload`` table that is unique on city and feed."""

    answers: DataFrame

    def ask(self, requests: DataFrame) -> DataFrame:
        responses_df = self.answers.withColumn("found", lit(True))
        joined_df = requests.join(responses_df, ["city", "feed"], "left")
        error = when(col("found").isNull(), "not_found").alias("error")
        return joined_df.select("city", "feed", "payload", error)


@dataclass(frozen=True)
class CallableFeedSource:
    """Feed source that calls a function for each request, in parallel on the executors.

    Responses are checkpointed so that a later executor loss does not resend the requests.
    """

    call: Callable[[dict[str, Any]], str | None]
    attempts: int = 3
    pause_seconds: float = 1.0

    def ask(self, requests: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in _ANSWER.names)
        return materialize(
            repartition_across_cores(requests, "city", "feed").mapInArrow(
                self._ask_all, schema
            )
        )

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ANSWERS_PER_BATCH):
                requests = batch.slice(offset, _ANSWERS_PER_BATCH).to_pylist()
                responses = [request | self._ask_one(request) for request in requests]
                yield pa.RecordBatch.from_pylist(responses, _ANSWER)

    def _ask_one(self, request: dict[str, Any]) -> dict[str, str | None]:
        last_error = None
        for attempt in range(self.attempts):
            sleep(attempt * self.pause_seconds)
            try:
                return {"payload": self.call(request)}
            except Exception as exc:
                last_error = f"{type(exc).__name__}: {exc}"
        return {"error": last_error}


@dataclass(frozen=True)
class HttpCall:
    """Callable for ``CallableFeedSource`` that sends a GET request to each feed's configured URL."""

    urls: Mapping[str, str]
    timeout_seconds: float = 20.0

    def url_for(self, request: dict[str, Any]) -> str:
        param_names = ("latitude", "longitude", "past_days", "forecast_days")
        query = {name: request[name] for name in param_names}
        query["hourly"] = request["variables"]
        return f"{self.urls[request['feed']]}?{urlencode(query, doseq=True)}"

    def __call__(self, request: dict[str, Any]) -> str:
        with urlopen(self.url_for(request), timeout=self.timeout_seconds) as response:
            return response.read().decode()


def collect_payloads(requests: DataFrame, source: FeedSource) -> DataFrame:
    """Send all requests to ``source``. Each row has either an unvalidated payload or an error."""
    no_response_error = when(col("payload").isNull(), "no_answer")
    return source.ask(requests).withColumn(
        "error", coalesce("error", no_response_error)
    )


def payloads_to_fetches(
    payloads_df: DataFrame, fetched_at: datetime, for_decoding: bool = False
) -> DataFrame:
    """Pivot collected payloads into one fetch per city, the input format of the ingest job.

    ``for_decoding`` uses the partitioning that decoding needs, which avoids a later shuffle.
    Leave it off when writing fetches out, as each partition would produce a small file.
    """
    fetch_time = timestamp_ntz_literal(fetched_at)
    payload_aggs = (
        F.max(when(col("feed") == feed, col("payload"))).alias(f"{feed}_json")
        for feed in FEED_MEASURES
    )
    keyed_df = payloads_df.withColumn("fetch_id", xxhash64("city", fetch_time))
    if for_decoding:
        keyed_df = repartition_across_cores(keyed_df, "fetch_id")
    pivoted_df = keyed_df.groupBy("fetch_id", "city").agg(*payload_aggs)
    timestamp_columns = {"fetched_at": fetch_time, "landed_at": fetch_time}
    return pivoted_df.withColumns(timestamp_columns).select(*FEED_FETCHES_SCHEMA.names)
