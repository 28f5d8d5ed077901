"""Data quality checks for the staged batches and the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import quality
from hazecast.plans.audit import audit
from hazecast.schemas import FEATURES, STAGED_COLUMNS
from hazecast.sources.tables import read_table


def _run_column_check(
    spark: SparkSession,
    data_dir: str,
    *metrics: str,
    columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    staged = read_table(spark, data_dir, "staged_features")
    profile = quality.profile_columns(staged, columns, ["batch_id"])
    return profile.selectExpr("batch_id", "column_name", *metrics)


def check_empty_and_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns in each batch that are entirely missing or have a single distinct value."""
    metrics = ("filled_cells", "distinct_values", "is_empty", "is_constant")
    return _run_column_check(spark, data_dir, *metrics)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for negative pollutant values and out-of-range hours and weekdays."""
    bounded_columns = [name for name in STAGED_COLUMNS if name in quality.VALID_RANGES]
    metrics = ("number_cells AS checked_cells", "violations", "min_value", "max_value")
    return _run_column_check(
        spark, data_dir, *metrics, "in_range AS passed", columns=bounded_columns
    )


def check_mixed_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for inconsistent null representations per batch and column."""
    metrics = ("missing_cells", "spellings", "one_null_spelling AS passed")
    return _run_column_check(spark, data_dir, *metrics)


def check_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a mix of numeric and text values per batch and column."""
    metrics = ("number_cells", "text_cells", "number_share", "one_type AS passed")
    return _run_column_check(spark, data_dir, *metrics)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of duplicate city-hour keys and fully duplicated rows in each batch."""
    staged = read_table(spark, data_dir, "staged_features")
    return quality.duplicates(staged, STAGED_COLUMNS, ["batch_id"])


def check_string_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names in each batch that differ only in case, whitespace or punctuation."""
    staged = read_table(spark, data_dir, "staged_features")
    return quality.find_string_variants(staged, "city", ["batch_id"])


def check_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each stored feature predicts the label on its own."""
    return quality.label_leakage(read_table(spark, data_dir, "feature_store"), FEATURES)


def integrity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all nine checks and the overall pass/fail status for each batch."""
    return audit(read_table(spark, data_dir, "staged_features")).batches
