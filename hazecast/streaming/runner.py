"""Run micro-batch jobs over the files that arrive in a landing directory."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, format_string, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazecast.errors import OutOfOrder
from hazecast.functions.numbers import nan_to_null
from hazecast.schemas import ARRIVAL_ORDER
from hazecast.session import get_default_parallelism, create_small_df
from hazecast.sources.files import Folder

log = logging.getLogger(__name__)

BYTES_PER_BATCH = 1 << 30

_LATEST_MARKER_FILE = "_newest.json"


@dataclass(frozen=True)
class Landing:
    """A Parquet landing directory or glob, with its batch size and trigger settings.

    A batch holds about ``bytes_per_batch``, or ``files_per_batch`` if set. Without an ``interval``,
    such as ``"1 hour"``, the query processes all available files and stops; the next run resumes
    from the checkpoint. With ``accept_behind``, ``in_order`` logs a warning on out-of-order rows
    instead of raising; those rows are then treated as later arrivals or dropped as late data.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = BYTES_PER_BATCH
    interval: str | None = None
    accept_behind: bool = False

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a stream that reads the oldest files first, regardless of their contents."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return nan_to_null(reader.parquet(self.path), schema.names)

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_dir: str,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` at least once with each micro-batch and its ID.

        The checkpoint is stored under ``output_dir`` so that it stays in sync with the output.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The stream's own session may have AQE disabled. The union rebinds the batch to
            # the caller's session, where skewed joins and writes are split.
            handler(
                create_small_df(stream.sparkSession, [], batch_df.schema).union(
                    batch_df
                ),
                batch_id,
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(handle_batch)
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def in_order(
        self,
        spark: SparkSession,
        schema: StructType,
        start_job: Callable[["Landing"], StreamingQuery],
        output_dir: str,
    ) -> StreamingQuery:
        """Run a streaming job on rows ordered by ``landed_at, fetch_id``, regardless of file layout.

        The backlog is range-partitioned into batch-sized slices, which requires no streaming state.
        Slices are moved one at a time into the job's own landing directory, and the job runs to
        completion after each. Rows that sort before those of an earlier trigger fail the query
        unless ``accept_behind`` is set.
        """
        staging = Folder(spark, f"{output_dir}/_ordered")
        queue = replace(
            self,
            path=staging.child("queue/*"),
            files_per_batch=0,
            bytes_per_batch=0,
            interval=None,
        )

        def process_backlog(backlog_df: DataFrame, batch_id: int) -> None:
            backlog_name = f"backlog-{batch_id}"
            if staging.has(backlog_name):
                start_job(queue).awaitTermination()
            else:
                high_water_mark = (
                    staging.read_json(f"backlog-{batch_id - 1}/{_LATEST_MARKER_FILE}")
                    if batch_id
                    else []
                )
                pending_dir = Folder(spark, staging.pending())
                pending_dir.write_json(
                    _LATEST_MARKER_FILE,
                    self._cut(backlog_df, high_water_mark, pending_dir.path),
                )
                staging.publish(pending_dir.path, backlog_name)
            for partition in Folder(spark, staging.child(backlog_name)).names(
                "slice=*"
            ):
                queue_path = f"queue/{batch_id}-{partition.removeprefix('slice=')}"
                staging.publish(
                    staging.child(f"{backlog_name}/{partition}"), queue_path
                )
                start_job(queue).awaitTermination()

        source_df = spark.readStream.schema(schema).parquet(self.path)
        file_size_expr = (
            "if(_metadata.row_index = 0, _metadata.file_size, NULL) AS file_size"
        )
        return self.start(
            source_df.selectExpr("*", file_size_expr), process_backlog, staging.path
        )

    def _cut(self, backlog_df: DataFrame, high_water_mark: list, path: str) -> list:
        """Check the backlog against ``high_water_mark``, write its slices and return the new mark."""
        arrival_key = struct(*ARRIVAL_ORDER)
        agg_exprs = (
            count("file_size"),
            F.sum("file_size"),
            F.min(arrival_key),
            F.max(arrival_key),
        )
        num_files, total_bytes, min_key, max_key = backlog_df.agg(*agg_exprs).first()
        if not num_files:
            return high_water_mark
        min_key, max_key = (
            [landed_at.isoformat(), fetch_id]
            for landed_at, fetch_id in (min_key, max_key)
        )
        if min_key < high_water_mark:
            message = f"{self.path} has new rows from {min_key}, but {high_water_mark} is done already."
            if not self.accept_behind:
                raise OutOfOrder(message)
            log.warning(message)
        if self.files_per_batch:
            num_slices = math.ceil(num_files / self.files_per_batch)
        else:
            num_slices = math.ceil(total_bytes / (self.bytes_per_batch or total_bytes))
        df, slice_expr = backlog_df.drop("file_size"), "0"
        if num_slices > 1:
            # The row hash lets range partitioning split even a single very large fetch.
            parallelism = get_default_parallelism(df.sparkSession)
            df = df.repartitionByRange(
                num_slices * parallelism, *ARRIVAL_ORDER, F.hash(*df.columns)
            )
            slice_expr = f"spark_partition_id() div {parallelism}"
        sliced_df = df.withColumn("slice", format_string("%09d", expr(slice_expr)))
        sliced_df.write.partitionBy("slice").parquet(path)
        return max(max_key, high_water_mark)
