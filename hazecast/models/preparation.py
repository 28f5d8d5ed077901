"""Build a training matrix from the feature table: imputation, train/test splits and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from hazecast.errors import NotEnoughData
from hazecast.functions.numbers import sql_double
from hazecast.functions.times import timestamp_ntz_literal
from hazecast.operators.distributions import medians
from hazecast.operators.series import Series
from hazecast.operators.skew import HotGroups
from hazecast.schemas import FEATURES, HOUR_KEY, TARGET
from hazecast.session import materialize
from hazecast.sources.files import Folder

SEED = 42
MIN_TRAINING_ROWS = 10

# Fraction of rows held out for testing. Tables under 20 rows use the smaller fraction.
TEST_FRACTION = 0.2
SMALL_TABLE_TEST_FRACTION = 0.1
SMALL_TABLE_ROWS = 20


def require_rows(row_count: int, min_rows: int = MIN_TRAINING_ROWS) -> None:
    if row_count < min_rows:
        raise NotEnoughData(
            f"Training needs {min_rows} labelled rows, but there are {row_count}."
        )


def ffill_bfill_by_city(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Forward-fill, then backward-fill null features within each city."""
    return Series.of(df, ["city"]).fill(carry=features).rows


@dataclass(frozen=True)
class TrainingMatrix:
    """Forward- and backward-filled rows (``carried``), with medians to impute remaining nulls."""

    carried: DataFrame
    features: tuple[str, ...]
    row_count: int

    @classmethod
    def of(
        cls, features_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> TrainingMatrix:
        selected_df = features_df.select(*HOUR_KEY, *features, TARGET)
        city_groups = HotGroups.measure(selected_df, ["city"])
        filled_df = materialize(
            Series.of(selected_df, city_groups).fill(carry=features).rows
        )
        return cls(filled_df, tuple(features), city_groups.total)

    @cached_property
    def medians(self) -> dict[str, float]:
        return medians(self.carried, self.features, row_count=self.row_count)

    @cached_property
    def rows(self) -> DataFrame:
        """The training rows, with all remaining null features imputed with medians."""
        return self.carried.fillna(self.medians)


@dataclass(frozen=True)
class Holdout:
    """A deterministic train/test split based on a seeded hash of city and time.

    The split is independent of row order and partitioning, and requires no shuffle.
    """

    row_count: int
    seed: int
    highest_test_hash: int

    @classmethod
    def draw(
        cls, df: DataFrame, seed: int = SEED, fraction: float | None = None
    ) -> Holdout:
        """Split labelled rows into non-empty train and test sets; raise if there are too few."""
        row_hash = cls._lot(seed)
        labelled_df = df.dropna(subset=TARGET)
        [(count, min_hash, max_hash)] = labelled_df.agg(
            F.count("*"), F.min(row_hash), F.max(row_hash)
        ).collect()
        require_rows(count)
        fraction = fraction or (
            TEST_FRACTION if count >= SMALL_TABLE_ROWS else SMALL_TABLE_TEST_FRACTION
        )
        return cls(
            count, seed, min(max(int((fraction - 0.5) * 2**64), min_hash), max_hash - 1)
        )

    @staticmethod
    def _lot(seed: int) -> Column:
        return xxhash64(lit(seed), *HOUR_KEY)

    @property
    def is_test(self) -> Column:
        return self._lot(self.seed) <= self.highest_test_hash

    def assign(self, df: DataFrame) -> DataFrame:
        """Drop unlabelled rows and add the ``split`` column."""
        return with_split(df.dropna(subset=TARGET), self.is_test)


def with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def find_time_cutoff(df: DataFrame, train_percent: int = 80) -> datetime:
    """Return the earliest timestamp with at least ``train_percent`` of rows at or before it."""
    hourly_counts_df = materialize(df.groupBy("time").agg(F.count("*").alias("n")))
    cumulative_df = Series.of(hourly_counts_df, []).totals(n="n").rows
    candidates_df = cumulative_df.filter(
        col("n_so_far") * 100 >= col("n_total") * train_percent
    )
    [(cutoff,)] = candidates_df.agg(F.min("time")).collect()
    if cutoff is None:
        raise NotEnoughData("There are no rows to divide.")
    return cutoff


def split_by_time(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a ``split`` column: train for rows at or before ``cutoff``, test for later rows."""
    return with_split(df, col("time") > timestamp_ntz_literal(cutoff))


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores means and population standard deviations to scale new data."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler. Constant columns get a standard deviation of 1 and scale to exactly 0."""
        stat_exprs = (
            f"if(min({c}) < max({c}), array(avg({c}), stddev_pop({c})),"
            f" array(coalesce(min({c}), 0D), 1))"
            for c in columns
        )
        means, stddevs = zip(*df.selectExpr(*stat_exprs).collect()[0])
        return cls(tuple(columns), means, tuple(stddev or 1.0 for stddev in stddevs))

    def coarsened(self) -> Scaler:
        """Return a copy rounded to 7 significant digits for reproducibility. Trailing digits depend
        on summation order, and training would amplify that noise into a different model.
        """
        means, stddevs = (
            tuple(float(f"{stat:.7g}") for stat in stats)
            for stats in (self.means, self.deviations)
        )
        return Scaler(self.columns, means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr(f"({name} - {sql_double(mean)}) / {sql_double(stddev)}")
                for name, mean, stddev in zip(self.columns, self.means, self.deviations)
            }
        )

    def write(self, directory: Folder) -> None:
        directory.write_json("scaler.json", asdict(self))

    @classmethod
    def read(cls, directory: Folder) -> Scaler:
        params = directory.read_json("scaler.json")
        return cls(**{name: tuple(values) for name, values in params.items()})
