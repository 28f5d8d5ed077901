"""Equal-width binning between a column's minimum and maximum."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from hazecast.functions.numbers import sql_double
from hazecast.session import create_small_df

DEFAULT_BINS = 30


@dataclass(frozen=True)
class Bins:
    """Bin specification: the range of each column (None if it has no values) and the bin count."""

    ranges: Mapping[str, tuple[float, float] | None]
    count: int = DEFAULT_BINS

    @classmethod
    def spanning(
        cls, df: DataFrame, columns: Sequence[str], num_bins: int = DEFAULT_BINS
    ) -> Bins:
        """Fit bins to each column's min and max. A constant column's range is widened by +/-0.5."""
        [bounds] = df.selectExpr(
            *(f"array(min({c}), max({c}))" for c in columns)
        ).collect()
        ranges = dict.fromkeys(columns)
        for name, (low, high) in zip(columns, bounds):
            if low is not None:
                ranges[name] = (low, high) if low < high else (low - 0.5, high + 0.5)
        return cls(ranges, num_bins)

    def assign(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Unpivot to one ``id_cols, column_name, bin`` row per non-null value.

        The last bin includes its upper edge.
        """
        bin_exprs = (f"{self._bin_of(name)} AS {name}" for name in self.ranges)
        long_df = df.selectExpr(*id_cols, *bin_exprs).unpivot(
            id_cols, list(self.ranges), "column_name", "bin"
        )
        return long_df.filter("bin IS NOT NULL")

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return ``column_name, bin, bin_low, bin_high`` for every bin."""
        rows = []
        for name, bounds in self.ranges.items():
            if bounds:
                low, high = bounds
                bin_edges = [
                    low + i * (high - low) / self.count for i in range(self.count + 1)
                ]
                rows += [
                    (name, i, bin_edges[i], bin_edges[i + 1]) for i in range(self.count)
                ]
        schema = "column_name string, bin int, bin_low double, bin_high double"
        return create_small_df(spark, rows, schema)

    def _bin_of(self, name: str) -> str:
        if self.ranges[name] is None:
            return "int(NULL)"
        low, high = map(sql_double, self.ranges[name])
        bin_index = (
            f"floor(try_divide({self.count} * ({name} - {low}), {high} - {low}))"
        )
        return f"if({name} IS NULL, NULL, int(least({self.count - 1}, {bin_index})))"


def compute_histogram(df: DataFrame, bins: Bins) -> DataFrame:
    """Count the values in each bin, including empty bins."""
    counts_df = (
        bins.assign(df)
        .groupBy("column_name", "bin")
        .agg(F.count("*").alias("value_count"))
    )
    histogram_df = bins.edges(df.sparkSession).join(
        counts_df, ["column_name", "bin"], "left"
    )
    return histogram_df.fillna(0, ["value_count"])


def compute_binned_response(df: DataFrame, bins: Bins, response: str) -> DataFrame:
    """Compute the row count and mean ``response`` for each non-empty bin."""
    grouped = bins.assign(df, response).groupBy("column_name", "bin")
    means_df = grouped.agg(
        F.count("*").alias("row_count"), avg(response).alias(f"mean_{response}")
    )
    return bins.edges(df.sparkSession).join(means_df, ["column_name", "bin"])
