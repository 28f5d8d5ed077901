"""Decode JSON feed payloads, in which each measure is an array parallel to a timestamp array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, min_by

from hazecast.functions.cells import FEED_TIMESTAMP_PATTERN, to_time
from hazecast.operators.series import Series
from hazecast.operators.skew import HotGroups
from hazecast.schemas import FEED_MEASURES
from hazecast.session import repartition_across_cores

FETCH_COLUMNS = ("fetch_id", "city", "fetched_at", "landed_at")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'mismatch')"
)


def _parse(payload: str, fields_ddl: str) -> str:
    """Build SQL that parses a payload as a JSON object with the fields in ``fields_ddl``.

    ``from_json`` ignores content after the first value, so the payload is wrapped in an array
    between two sentinels. They hold its MD5 hash, so a payload that closes the array early cannot
    forge them.
    """
    sentinel = f"""'{{"guard":"', md5({payload}), '"}}'"""
    envelope = (
        f"""concat('{{"body":[', {sentinel}, ',', {payload}, ',', {sentinel}, ']}}')"""
    )
    schema = f"body array<struct<{fields_ddl}, guard string>>, mismatch string"
    return f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _matches_schema(parsed: str, payload: str) -> str:
    sentinels_match = " AND ".join(
        f"get({parsed}.body, {n}).guard = md5({payload})" for n in (0, 2)
    )
    return (
        f"({parsed}.mismatch IS NULL AND array_size({parsed}.body) = 3 AND {sentinels_match}"
        f" AND get({parsed}.body, 1) IS NOT NULL) IS TRUE"
    )


def _classify_payload_error(payload: str) -> str:
    """Build SQL for an invalid payload's error status. Only invalid payloads are reparsed."""
    is_object = f"exists(array({_parse(payload, 'hourly string')}), p -> {_matches_schema('p', payload)})"
    times_sql = f"get({_parse(payload, 'hourly struct<time array<string>>')}.body, 1).hourly.time"
    return (
        f"CASE WHEN {payload} IS NULL THEN 'no_answer' WHEN NOT {is_object} THEN 'not_json'"
        f" WHEN array_size({times_sql}) > 0 THEN 'malformed' ELSE 'no_data' END"
    )


def _is_finite(array_sql: str) -> str:
    infinity_checks = (
        f"array_contains({array_sql}, double('{sign}Infinity'))" for sign in "+-"
    )
    return f"({' OR '.join(infinity_checks)}) IS NOT TRUE"


def _decode_feed(fetches_df: DataFrame, feed: str) -> DataFrame:
    """Decode one feed's payload, reusing the previous feed's ``_times`` if ``_time_texts`` match."""
    measures = FEED_MEASURES[feed]
    payload = f"{feed}_json"
    measures_ddl = ", ".join(f"{name} array<double>" for name in measures)
    parsed_sql = _parse(payload, f"hourly struct<time array<string>, {measures_ddl}>")
    schema_matches = _matches_schema("_parsed", payload)
    times_sql = (
        f"transform(_hourly.time, entry -> {to_time('entry', FEED_TIMESTAMP_PATTERN)})"
    )
    is_valid = " AND ".join(
        [
            "array_size(_times) > 0 AND NOT exists(_times, entry -> entry IS NULL)",
            *(
                f"(array_size(_hourly.{name}) = size(_times)) IS NOT FALSE"
                for name in measures
            ),
            *(_is_finite(f"_hourly.{name}") for name in measures),
        ]
    )
    fields_sql = ", ".join(
        ["_times AS time", *(f"_hourly.{name} AS {name}" for name in measures)]
    )
    return (
        fetches_df.selectExpr("*", f"{parsed_sql} AS _parsed")
        .selectExpr(
            "*", f"if({schema_matches}, _parsed.body[1].hourly, NULL) AS _hourly"
        )
        .withColumn(
            "_times", expr(f"if(_hourly.time = _time_texts, _times, {times_sql})")
        )
        .withColumn("_time_texts", col("_hourly.time"))
        .selectExpr("*", f"if({is_valid}, struct({fields_sql}), NULL) AS {feed}")
        .selectExpr(
            "*",
            f"if({feed} IS NULL, {_classify_payload_error(payload)}, 'ok') AS {feed}_status",
        )
        .drop(payload, "_parsed", "_hourly")
    )


def deduplicate_fetches(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate on ``fetch_id``, repartitioning across all cores for decoding."""
    return repartition_across_cores(fetches_df, "fetch_id").dropDuplicates(["fetch_id"])


def decode(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate fetches and replace their two JSON payloads with structs of typed arrays.

    ``air`` and ``weather`` are null for an invalid payload. ``air_status`` and ``weather_status``
    are ``ok`` for a valid payload, and otherwise ``no_answer``, ``not_json``, ``no_data`` (no
    timestamps) or ``malformed`` (an invalid timestamp, mismatched array lengths, or values other
    than finite numbers and nulls).
    """
    temp_columns = dict.fromkeys(("_time_texts", "_times"), lit(None))
    decoded = deduplicate_fetches(fetches_df).withColumns(temp_columns)
    for feed in FEED_MEASURES:
        decoded = _decode_feed(decoded, feed)
    return decoded.drop(*temp_columns)


def explode_hourly_rows(
    decoded: DataFrame, feeds: Sequence[str] = ("air", "weather")
) -> DataFrame:
    """Return one row per fetch and air timestamp, with weather for the same fetch and timestamp.

    Duplicate timestamps keep their first occurrence. Entries from both feeds are stacked and
    grouped by time, which left-joins and deduplicates them without a shuffle. Feeds with identical
    timestamps are zipped into shared entries, which halves that work.
    """
    feed_by_measure = {name: feed for feed in feeds for name in FEED_MEASURES[feed]}
    times_match = " AND ".join(f"{feed}.time = air.time" for feed in feeds)
    per_feed_sql = ", ".join(_zip_feed_arrays([feed], feeds) for feed in feeds)
    entries_sql = (
        f"if({times_match}, {_zip_feed_arrays(feeds, feeds)}, concat({per_feed_sql}))"
    )
    aliases = ", ".join(
        ["time", *(f"{feed}_place" for feed in feeds), *feed_by_measure]
    )
    exploded_df = decoded.selectExpr(
        *FETCH_COLUMNS, f"inline({entries_sql}) AS ({aliases})"
    )
    first_values = (
        min_by(name, f"{feed}_place").alias(name)
        for name, feed in feed_by_measure.items()
    )
    has_air = expr("count(air_place) > 0 AS has_air")
    hourly_df = exploded_df.groupBy(*FETCH_COLUMNS, "time").agg(*first_values, has_air)
    return hourly_df.filter("has_air").drop("has_air")


def _zip_feed_arrays(included_feeds: Sequence[str], feeds: Sequence[str]) -> str:
    """Build SQL that zips the arrays of feeds with equal timestamps. Other ``feeds`` are null."""
    times_sql = f"{included_feeds[0]}.time"
    empty_array = "CAST(array() AS array<double>)"
    positions, values = [], []
    for feed in feeds:
        is_included = feed in included_feeds
        positions.append(
            f"sequence(1, size({times_sql}))"
            if is_included
            else "CAST(array() AS array<int>)"
        )
        for name in FEED_MEASURES[feed]:
            values.append(
                f"coalesce({feed}.{name}, {empty_array})"
                if is_included
                else empty_array
            )
    return f"if({times_sql} IS NULL, array(), arrays_zip({', '.join([times_sql, *positions, *values])}))"


def payload_series(hourly_df: DataFrame) -> Series:
    """Build one series per fetch. Each comes from a single input row, so there are no hot keys."""
    return Series.of(hourly_df, HotGroups(["fetch_id"]))
