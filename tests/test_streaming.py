"""Streaming output matches the batch result regardless of micro-batch boundaries or restarts."""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from hazecast.queries import streams_sql
from hazecast.queries.inputs import load_linear
from hazecast.schemas import READINGS_SCHEMA
from hazecast.sources.tables import read_table
from hazecast.streaming import fetches, readings
from hazecast.streaming.runner import Landing
from tests.support import create_arrow_table, assert_tables_equal, hour, run_sql, values


class FailingSink(Landing):
    """Fails the stream after the second micro-batch is written but before it is committed."""

    def start(self, stream, handle, output):
        def process_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        return super().start(stream, process_then_fail, output)


@dataclass(frozen=True)
class StreamRecorder(Landing):
    """Records micro-batch IDs and every streaming query it starts."""

    numbers: list[int] = field(default_factory=list)
    queries: list[StreamingQuery] = field(default_factory=list)

    def start(self, stream, handle, output):
        def record_and_process(batch_df, batch_id):
            if not output.endswith("_ordered"):
                self.numbers.append(batch_id)
            handle(batch_df, batch_id)

        self.queries.append(query := super().start(stream, record_and_process, output))
        return query


def write_landing_files(landing_dir: Path, batches: list, first: int = 0) -> str:
    landing_dir.mkdir(exist_ok=True)
    for index, batch in enumerate(batches, first):
        pq.write_table(batch, landing_dir / f"{index}.parquet")
        os.utime(landing_dir / f"{index}.parquet", (index + 1, index + 1))
    return str(landing_dir)


def write_overlapping_batches(
    data_dir: str, table_name: str, landing_dir: Path, sort_order: str | None = None
) -> str:
    """Write the table as files with overlapping rows, shuffled or sorted by landing time."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    if sort_order:
        table = table.sort_by([("landed_at", sort_order), ("fetch_id", sort_order)])
    bounds = np.linspace(0, len(table), 4, dtype=int)
    return write_landing_files(
        landing_dir, [table[start : end + 9] for start, end in zip(bounds, bounds[1:])]
    )


def run_with_restart(
    start_query: Callable[[Landing], StreamingQuery], landing_dir: str
) -> None:
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        start_query(FailingSink(landing_dir, files_per_batch=1)).awaitTermination(300)
    recorder = StreamRecorder(landing_dir, files_per_batch=1)
    assert start_query(recorder).awaitTermination(300)
    assert recorder.numbers[:2] == [1, 2]


@pytest.mark.parametrize(
    ("table_at", "start", "sql"),
    [
        pytest.param(
            fetches.alert_table,
            fetches.start_alerts,
            streams_sql.STREAM_ALERTS,
            id="alerts",
        ),
        pytest.param(
            fetches.status_table,
            fetches.start_status,
            streams_sql.STREAM_CITY_STATUS,
            id="status",
        ),
    ],
)
def test_scoring_streams_in_reverse_order(
    spark, awkward_dir, tmp_path, table_at, start, sql
):
    cities_df = read_table(spark, awkward_dir, "cities")
    model = load_linear(spark, awkward_dir)
    output_table = table_at(spark, tmp_path / "out")
    landing_dir = write_overlapping_batches(
        awkward_dir, "feed_fetches", tmp_path / "in", "descending"
    )
    run_with_restart(
        lambda landing: start(landing, cities_df, model, output_table), landing_dir
    )
    assert_tables_equal(output_table.read(), run_sql(sql, awkward_dir))


def test_dedup(spark, awkward_dir, tmp_path):
    output_table = readings.open_readings_table(spark, tmp_path / "out")
    landing_dir = write_overlapping_batches(awkward_dir, "readings", tmp_path / "in")
    run_with_restart(
        lambda landing: readings.start_dedup(landing, output_table), landing_dir
    )
    assert_tables_equal(
        output_table.read(), run_sql(streams_sql.STREAM_DEDUP, awkward_dir)
    )


def test_daily_exceedance(spark, awkward_dir, tmp_path):
    daily_totals = readings.DailyTotalsTable(spark, tmp_path / "out")
    landing_dir = write_overlapping_batches(awkward_dir, "readings", tmp_path / "in")
    run_with_restart(
        lambda landing: readings.start_daily_exceedance(landing, daily_totals),
        landing_dir,
    )
    assert_tables_equal(
        daily_totals.read(), run_sql(streams_sql.STREAM_DAILY_EXCEEDANCE, awkward_dir)
    )


def test_dedup_state_eviction_is_driven_by_landing_time_not_future_forecasts(
    spark, tmp_path
):
    def make_batch(landed_hour, *offsets):
        metadata = {
            "city": "A",
            "fetch_id": landed_hour,
            "landed_at": hour(landed_hour),
        }
        return create_arrow_table(
            (metadata | {"time": hour(offset)} for offset in offsets), READINGS_SCHEMA
        )

    batches = [make_batch(0, 0, 2000), make_batch(1, 1), make_batch(170, 0, 2)]
    batches += [make_batch(900, 0, 900), make_batch(2001, 2000)]
    output_table = readings.open_readings_table(spark, tmp_path / "out")
    recorder = StreamRecorder(str(tmp_path / "in"))
    for index, batch in enumerate(batches):
        write_landing_files(tmp_path / "in", [batch], index)
        assert readings.start_dedup(recorder, output_table).awaitTermination(300)
    actual = sorted(output_table.read().select("time", "fetch_id").collect())
    assert actual == [
        (hour(0), 0),
        (hour(1), 1),
        (hour(2), 170),
        (hour(900), 900),
        (hour(2000), 0),
    ]
    state_operators = [query.lastProgress.stateOperators for query in recorder.queries]
    state_row_counts = [
        operators[0].numRowsTotal for operators in state_operators if operators
    ]
    # Only the far-future forecast hour and the latest landing-time heartbeat remain in state.
    assert state_row_counts == [3, 5, 7, 3, 2]


def test_out_of_order_file_is_rejected_unless_allowed(spark, tmp_path):
    def make_batch(landed_hour, offset):
        row = {
            "city": "A",
            "fetch_id": 1,
            "landed_at": hour(landed_hour),
            "time": hour(offset),
        }
        return create_arrow_table([row], READINGS_SCHEMA)

    output_table = readings.open_readings_table(spark, tmp_path / "out")
    landing_dir = write_landing_files(tmp_path / "in", [make_batch(5, 0)])
    assert readings.start_dedup(Landing(landing_dir), output_table).awaitTermination(
        300
    )
    write_landing_files(tmp_path / "in", [make_batch(4.5, 1)], first=1)
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        readings.start_dedup(Landing(landing_dir), output_table).awaitTermination(300)
    assert readings.start_dedup(
        Landing(landing_dir, accept_behind=True), output_table
    ).awaitTermination(300)
    assert values(output_table.read(), "time") == [hour(0), hour(1)]
