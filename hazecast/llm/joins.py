"""Lookup joins that handle heavily skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from hazecast.llm.columns import unique_column_name
from hazecast.operators.skew import HotGroups, salted_join
from hazecast.session import materialize

BROADCAST_ROWS_SETTING = "spark.hazecast.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000


class LookupTable:
    """A table of one ``value`` per ``key``, both a few bytes wide, materialized in shared storage.

    It is broadcast if it has at most ``spark.hazecast.llm.broadcastRows`` rows. Larger tables use
    a shuffle join with salted hot keys. Both strategies give the same result.
    """

    def __init__(self, table: DataFrame, key: Column | str, value: Column | str):
        self.table = materialize(table.select(key, value).toDF("key", "value"))
        self.size = self.table.count()

    def attach(self, df: DataFrame, key: Column | str, output_col: str) -> DataFrame:
        """Left join on ``key`` and add the value as ``output_col``, null where there is no match."""
        broadcast_limit = df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
        keyed = df.select(key, struct("*")).toDF("key", "row")
        if self.size <= int(broadcast_limit):
            joined = keyed.join(broadcast(self.table), "key", "left")
        else:
            joined = salted_join(
                keyed, self.table, HotGroups.measure(keyed, ["key"]), [], "left"
            )
        temp_col = unique_column_name(df, f"found{output_col}")
        unpacked = joined.select("row.*", col("value").alias(temp_col))
        return unpacked.withColumn(output_col, col(temp_col)).drop(temp_col)
