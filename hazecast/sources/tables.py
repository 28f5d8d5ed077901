"""Read input tables with their declared schemas, converting NaN to NULL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast import schemas
from hazecast.functions.numbers import nan_to_null

TABLE_SCHEMAS = {
    "cities": schemas.CITIES_SCHEMA,
    "feed_fetches": schemas.FEED_FETCHES_SCHEMA,
    "readings": schemas.READINGS_SCHEMA,
    "feature_store": schemas.FEATURE_STORE_SCHEMA,
    "feature_files": schemas.FEATURE_FILES_SCHEMA,
    "staged_features": schemas.STAGED_FEATURES_SCHEMA,
    "forecast_requests": schemas.FORECAST_REQUESTS_SCHEMA,
    "request_uploads": schemas.REQUEST_UPLOADS_SCHEMA,
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "training_runs": schemas.TRAINING_RUNS_SCHEMA,
    "model_terms": schemas.MODEL_TERMS_SCHEMA,
    "model_trees": schemas.MODEL_TREES_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with ``schema``. Columns missing from the files are null."""
    return nan_to_null(spark.read.schema(schema).parquet(path), schema.names)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_source_glob(data_dir: str, name: str) -> str:
    """Return the table path as a glob, since streaming file sources reject a single file path."""
    return f"{data_dir}/{{{name}.parquet}}"
