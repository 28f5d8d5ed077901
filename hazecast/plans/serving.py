"""Forecast serving over DataFrames of requests. Failed requests are returned as error rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_date,
    when,
)

from hazecast.errors import FeatureMismatch
from hazecast.functions.levels import hazard_level
from hazecast.functions.numbers import round_half_even
from hazecast.functions.times import timestamp_ntz_literal, utc_now
from hazecast.models.base import Predictor
from hazecast.models.scoring import get_model_features, score
from hazecast.models.store import ModelStore
from hazecast.operators.asof import join_as_of
from hazecast.operators.features import WHAT_IF_FEATURES, expand_observations
from hazecast.operators.readings import build_fetch_catalog, build_fetch_series
from hazecast.operators.skew import HotGroups, salted_join
from hazecast.operators.validation import (
    REQUESTED_CITIES_SQL,
    MAX_FORECAST_HOURS,
    add_validation_columns,
    validate_requests,
)
from hazecast.plans.forecasts import (
    current_aqi_columns,
    summarize_forecasts,
    collect_hourly_predictions,
    score_series,
)
from hazecast.schemas import FETCH_ORDER
from hazecast.session import materialize
from hazecast.sources.csv_files import parse_uploaded_cities
from hazecast.sources.files import Folder
from hazecast.sources.registry import look_up_cities

_HOURLY_FIELDS = (
    "entry.timestamp AS time",
    "entry.predicted_aqi",
    "entry.confidence_lower",
    "entry.confidence_upper",
    "entry.hazard_level",
)


class ForecastService:
    """Serves each request from its city's latest fetch as of the request time.

    Only fetches matched to a request are scored, once each regardless of the number of requests.
    """

    def __init__(self, readings: DataFrame, registry: DataFrame, model: Predictor):
        self.readings = readings
        self.registry = registry
        self.model = model

    def answer_singles(self, requests: DataFrame) -> DataFrame:
        """Return hourly forecast rows for each single-city request, or one error row at hour 0."""
        city_requests = validate_requests(
            requests.filter("kind = 'single'")
        ).selectExpr(
            "request_id",
            "requested_at",
            "city",
            "effective_hours",
            "if(valid, NULL, 'invalid_request') AS error",
        )
        results = self._with_predictions(city_requests, ["request_id"])
        hourly = results.select(
            "*", posexplode_outer("predictions").alias("place", "entry")
        )
        return hourly.selectExpr(
            "request_id",
            "coalesce(place + 1, 0) AS hour_no",
            "city",
            *_HOURLY_FIELDS,
            "current_aqi",
            "current_hazard_level",
            "error",
        )

    def respond(
        self, requests: DataFrame, path: str, generated_at: datetime | None = None
    ) -> DataFrame:
        """Write one nested response per valid single or batch request, and read them back.

        Each item in ``entries`` holds a city's hourly predictions and current AQI, or its error.
        """
        valid_requests = validate_requests(requests).filter("valid")
        city_requests = valid_requests.selectExpr(
            "request_id",
            "requested_at",
            f"posexplode({REQUESTED_CITIES_SQL}) AS (place, city)",
            "effective_hours",
            "string(NULL) AS error",
        )
        position = expr("place + 1 AS position")
        entry = struct(
            position, "city", "fetch_id", "error", *current_aqi_columns(), "predictions"
        )
        responses = (
            self._with_predictions(city_requests, ["request_id", "place"])
            .groupBy("request_id")
            .agg(
                count_if(col("error").isNull()).cast("int").alias("total_cities"),
                sort_array(collect_list(entry)).alias("entries"),
                lit(getattr(self.model, "name", None))
                .cast("string")
                .alias("model_name"),
                timestamp_ntz_literal(generated_at or utc_now()).alias("generated_at"),
            )
        )
        responses.write.parquet(path)
        return requests.sparkSession.read.schema(responses.schema).parquet(path)

    def answer_all(
        self,
        requests: DataFrame,
        responses_path: str,
        generated_at: datetime | None = None,
    ) -> DataFrame:
        """Serve all requests and return one row per requested city and forecast hour.

        A failed city or an invalid request produces one error row at hour 0.
        An invalid batch has no cities, so its row is at position 0.
        """
        responses = self.respond(requests, responses_path, generated_at)
        entries = responses.select(
            "request_id", "model_name", "generated_at", inline("entries")
        )
        hourly = entries.select(
            "*", posexplode_outer("predictions").alias("place", "entry")
        )
        response_rows = hourly.selectExpr(
            "request_id",
            "position",
            "coalesce(place + 1, 0) AS hour_no",
            "city",
            "fetch_id",
            *_HOURLY_FIELDS,
            *(
                f"nvl2(error, NULL, {name}) AS {name}"
                for name in ("model_name", "generated_at")
            ),
            "error",
        )
        invalid_requests = validate_requests(requests).filter("NOT valid")
        rejected_rows = invalid_requests.selectExpr(
            "request_id",
            "int(kind = 'single') AS position",
            "0 AS hour_no",
            "if(kind = 'single', city, NULL) AS city",
            "'invalid_request' AS error",
        )
        return response_rows.unionByName(rejected_rows, allowMissingColumns=True)

    def answer_batches(self, requests: DataFrame, responses_path: str) -> DataFrame:
        """Serve the batch requests and return one summary row per response entry.

        An invalid request has no response and produces one error row at position 0.
        """
        batches = requests.filter("kind = 'batch'")
        responses = self.respond(batches, responses_path)
        validated = validate_requests(batches)
        response_rows = responses.select(
            "request_id", "total_cities", inline("entries")
        ).selectExpr(
            "request_id",
            "position",
            "city",
            "array_size(predictions) AS hours",
            "try_element_at(predictions, -1).timestamp AS last_time",
            "current_aqi",
            "current_hazard_level",
            "error",
            "total_cities",
        )
        rejected_rows = validated.filter("NOT valid").selectExpr(
            "request_id", "0 AS position", "'invalid_request' AS error"
        )
        return response_rows.unionByName(rejected_rows, allowMissingColumns=True)

    def answer_uploads(self, uploads: DataFrame) -> DataFrame:
        """Return the last prediction on the fetch date for each distinct city in each upload."""
        routed = self._route(parse_uploaded_cities(uploads), "uploaded_at")
        through_fetch_date = self.readings.filter(
            to_date("time") <= to_date("fetched_at")
        )
        summaries = summarize_forecasts(self._score(through_fetch_date, routed))
        aqi_by_fetch = summaries.select("fetch_id", "current_aqi")
        results = self._attach(routed, aqi_by_fetch, ["upload_id"])
        no_data_error = when(col("current_aqi").isNull(), "no_data")
        return results.select(
            "upload_id",
            "position",
            "city",
            round_half_even("current_aqi", 2).alias("predicted_aqi"),
            hazard_level("current_aqi").alias("hazard_level"),
            coalesce("error", no_data_error).alias("error"),
        )

    def _with_predictions(
        self, city_requests: DataFrame, request_key: Sequence[str]
    ) -> DataFrame:
        routed = self._route(city_requests, "requested_at")
        predictions = collect_hourly_predictions(
            self._score(self.readings, routed), MAX_FORECAST_HOURS, ["fetch_id"]
        )
        results = self._attach(
            routed, predictions, request_key, "nvl2(error, 1, effective_hours)"
        )
        within_horizon = F.slice("predictions", 1, col("effective_hours"))
        return results.withColumn("predictions", within_horizon).withColumns(
            current_aqi_columns()
        )

    def _route(self, city_requests: DataFrame, time_column: str) -> DataFrame:
        """Match each request to a fetch with an as-of join, or record its first ``error``."""
        enriched = look_up_cities(city_requests, self.registry).drop(
            "latitude", "longitude"
        )
        fetches = build_fetch_catalog(self.readings)
        matched = join_as_of(enriched, fetches, ["city"], time_column, FETCH_ORDER)
        routing_error = when(~col("supported"), "unsupported_city")
        routing_error = routing_error.when(col("fetch_id").isNull(), "no_data")
        with_errors = matched.withColumn("error", coalesce("error", routing_error))
        return materialize(
            with_errors.withColumn("fetch_id", expr("nvl2(error, NULL, fetch_id)"))
        )

    def _score(self, readings: DataFrame, routed: DataFrame) -> DataFrame:
        required_fetches = routed.select("fetch_id", "fetch_rows").dropna().distinct()
        return score_series(build_fetch_series(readings, required_fetches), self.model)

    @staticmethod
    def _attach(
        routed: DataFrame,
        fetch_results: DataFrame,
        request_key: Sequence[str],
        row_count_sql: str = "1",
    ) -> DataFrame:
        """Join requests to fetch results, salting hot keys based on their output row count."""
        hot_fetches = HotGroups.measure(routed, ["fetch_id"], f"sum({row_count_sql})")
        return salted_join(routed, fetch_results, hot_fetches, request_key, "left")


def serve(
    requests: DataFrame,
    readings: DataFrame,
    registry: DataFrame,
    model_store: ModelStore,
    output_path: str,
    generated_at: datetime | None = None,
) -> tuple[dict, DataFrame]:
    """Run the serving job and return the deployed model's metadata and all request results.

    Raises if there is no saved model. Writes ``responses``, ``supported_cities`` and the
    metadata (``model.json``) to a new directory at ``output_path``.
    """
    model = model_store.load()
    output_dir = Folder(model_store.spark, output_path)
    service = ForecastService(readings, registry, model)
    results = service.answer_all(requests, output_dir.child("responses"), generated_at)
    registry.select("city").write.parquet(output_dir.child("supported_cities"))
    metadata = model.facts | {"supported_cities": registry.count()}
    output_dir.write_json("model.json", metadata)
    return metadata, results


def score_observations(
    observations: DataFrame,
    model: Predictor,
    expected_features: Sequence[str] = WHAT_IF_FEATURES,
) -> DataFrame:
    """Add ``prediction`` and ``hazard_level`` to what-if observations, null where not ``valid``.

    Raises ``FeatureMismatch`` if the model's features differ from ``expected_features``.
    """
    if mismatched := set(get_model_features(model)) ^ set(expected_features):
        raise FeatureMismatch(
            f"The model and the what-if inputs differ in {sorted(mismatched)}"
        )
    scored = score(expand_observations(add_validation_columns(observations)), model)
    output_columns = ("prediction", "hazard_level")
    return scored.withColumns(
        {name: when(col("valid"), col(name)) for name in output_columns}
    )
