"""Parquet tables written by jobs, such as the feature store and the run history.

Each write adds a subdirectory to every monthly partition it touches, visible only once complete.
An interrupted job therefore leaves no partial output for a rerun to duplicate. Every table expects
one writer at a time and can be read by any Parquet reader.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date, trunc
from pyspark.sql.types import StructType

from hazecast.errors import JobPreconditionFailed
from hazecast.functions.numbers import nan_to_null, round_half_even
from hazecast.operators.selection import keep_first_per_key, keep_last_per_key
from hazecast.schemas import (
    DATE,
    FEATURE_STORE_SCHEMA,
    HOUR_KEY,
    METRICS,
    RUN_ORDER,
    TRAINING_RUNS_SCHEMA,
)
from hazecast.session import materialize, create_small_df
from hazecast.sources.files import Folder
from hazecast.sources.tables import read_parquet

_VISIBLE_FILES_GLOB = "[^_.]*"

# Enriches the rows to be inserted, which may hold only key columns, to the full table schema.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def _format_sql_date_list(dates: Iterable[date]) -> str:
    return f"({', '.join(f'DATE {day.isoformat()!r}' for day in dates) or 'NULL'})"


class AppendOnlyTable:
    """An append-only table, optionally partitioned by the month of the ``dated_by`` column.

    Files in each partition are clustered by date. Date-filtered reads prune other partitions and
    skip other dates using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``. A missing table reads as empty."""
        if dates is None:
            return self._scan(
                [self.folder.path] if self.folder.names(_VISIBLE_FILES_GLOB) else []
            )
        partitions = sorted({f"period={day.replace(day=1)}" for day in dates})
        paths = [
            self.folder.child(partition)
            for partition in partitions
            if self.folder.has(partition)
        ]
        return self._scan(paths, f"date IN {_format_sql_date_list(dates)}")

    def append(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append ``df`` and read back the written rows. Empty input leaves the table unchanged.

        Retrying with the same ``write_id`` adds only the partitions that were not yet published.
        """
        self._require_own_layout()
        df = df.select(*self.schema.names).to(self.schema)
        commit_id = write_id or uuid.uuid4()
        with self.folder.drafting() as staging_path:
            if self.dated_by:
                # Rebalance so that low-volume dates get one file and large ones span many tasks.
                rebalanced_df = df.withColumn("date", to_date(self.dated_by)).hint(
                    "rebalance", "date"
                )
                with_period_df = rebalanced_df.withColumn(
                    "period", trunc("date", "month")
                )
                clustered_df = with_period_df.sortWithinPartitions("period", "date")
                clustered_df.write.partitionBy("period").parquet(staging_path)
                partitions = Folder(self.spark, staging_path).names(_VISIBLE_FILES_GLOB)
                staged_paths = {
                    f"{name}/write={commit_id}": f"{staging_path}/{name}"
                    for name in partitions
                }
            else:
                df.write.parquet(staging_path)
                staged_paths = (
                    {}
                    if self._scan([staging_path]).isEmpty()
                    else {f"write={commit_id}": staging_path}
                )
            unpublished = [name for name in staged_paths if not self.folder.has(name)]
            return self._scan(
                [self.folder.publish(staged_paths[name], name) for name in unpublished]
            )

    def insert_absent(
        self,
        df: DataFrame,
        dates: Sequence[date] | None = None,
        enrich: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Insert rows whose key is not yet in the table and read them back.

        Keys must be unique in ``df`` and always map to the same date, as only the dates in ``df``
        are scanned. Cost therefore scales with the batch and its partitions, not with table size.

        Passing all of those ``dates`` avoids checkpointing ``df`` to find them. With ``enrich``,
        full rows are built only for new keys, which keeps them out of the anti join.
        """
        if self._require_own_layout():
            if dates is None:
                df = materialize(df if enrich else df.select(*self.schema.names))
                dates = self.dates_in(df)
            df = df.join(self.read(dates).select(*self.key), self.key, "left_anti")
        return self.append(enrich(df) if enrich else df)

    def dates_in(self, df: DataFrame) -> list[date] | None:
        """Return the distinct dates in ``df``, or None if the table is unpartitioned."""
        if not self.dated_by:
            return None
        return [
            day for (day,) in df.select(to_date(self.dated_by)).distinct().collect()
        ]

    def _scan(self, paths: Sequence[str], condition: str = "true") -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(StructType(list(self.schema)).add("date", DATE))
        df = reader.option("recursiveFileLookup", True).parquet(*paths)
        return nan_to_null(df.filter(condition), self.schema.names)

    def _require_own_layout(self) -> list[str]:
        """Return the table's top-level directories, raising if any entry does not fit its layout."""
        names = self.folder.names(_VISIBLE_FILES_GLOB)
        if not all(
            name.startswith("period=" if self.dated_by else "write=") for name in names
        ):
            raise JobPreconditionFailed(
                f"{self.folder.path} holds other files; import them into a new table."
            )
        return names


class FeatureStore(AppendOnlyTable):
    """The feature table, with one immutable row per city and hour."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = FEATURE_STORE_SCHEMA
    ):
        super().__init__(spark, path, schema, HOUR_KEY, dated_by="time")

    def offer(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        dates: Sequence[date] | None = None,
        enrich: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Insert the first row by ``order_by`` for each new city and hour, and return those rows.

        See ``insert_absent`` for ``dates`` and ``enrich``. ``enrich`` receives only the key and
        ``order_by`` columns of the rows selected for insertion.
        """
        required_columns = self.key if enrich else self.schema.names
        candidates_df = df.select(*dict.fromkeys([*required_columns, *order_by]))
        return self.insert_absent(
            keep_first_per_key(candidates_df, self.key, order_by), dates, enrich
        )


class RunHistory(AppendOnlyTable):
    """The results of all training runs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TRAINING_RUNS_SCHEMA, ["run_id"])

    def log(self, runs_df: DataFrame) -> None:
        """Append runs with metrics rounded to four decimals. Missing metrics are logged as 0."""
        metrics = {
            name: coalesce(round_half_even(name, 4), lit(0.0)) for name in METRICS
        }
        self.append(nan_to_null(runs_df).withColumns(metrics))

    def oldest_first(self) -> DataFrame:
        return self.read().orderBy(*RUN_ORDER)


class SnapshotTable:
    """A table of the latest row per key. Each update publishes a full snapshot as a new version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the latest snapshot. A missing table reads as empty."""
        if path := self.folder.latest_version():
            return read_parquet(self.spark, path, self.schema)
        return create_small_df(self.spark, [], self.schema)

    def upsert(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Idempotently upsert ``df``, keeping the latest row per key by ``order_by``."""
        columns = self.schema.names
        latest_df = keep_last_per_key(
            self.read().union(df.select(*columns)), self.key, order_by
        )
        staging_path = self.folder.pending()
        latest_df.select(*columns).write.parquet(staging_path)
        self.folder.publish_version(staging_path)
