"""Spark session setup, checkpoint directory handling and execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.errors import JobPreconditionFailed

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs share much of their generated code, which the default 100-entry cache evicts too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of cities, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("hazecast")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise JobPreconditionFailed(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazecast-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hazecast/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk and unpersist them on exit.

    Unlike checkpointing, this preserves partitioning. Lost partitions are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def compute_shard_count(rows: int, base_shard_size: int, max_shard_size: int) -> int:
    """Return the number of training shards for a given row count.

    The result is independent of cluster size, so every cluster fits the same model. Up to
    ``base_shard_size`` rows use a single shard. Beyond that, shard count and size grow at the same
    rate until each shard has ``max_shard_size`` rows.
    """
    return max(
        1,
        math.ceil(math.sqrt(rows / base_shard_size)),
        math.ceil(rows / max_shard_size),
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` across all cores before work that is expensive for its input size.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, get_default_parallelism(rows.sparkSession)), *keys
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def shared_while_running(action: Callable[..., T]) -> Callable[..., T]:
    """Deduplicate concurrent calls with equal arguments (single-flight). Results are not cached."""
    in_flight: dict[tuple, Future[T]] = {}

    @wraps(action)
    def wrapper(*args) -> T:
        new_future = Future()
        shared_future = in_flight.setdefault(args, new_future)
        if shared_future is new_future:
            try:
                new_future.set_result(action(*args))
            except BaseException as exc:
                new_future.set_exception(exc)
            del in_flight[args]
        return shared_future.result()

    return wrapper
