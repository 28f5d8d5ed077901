"""CSV and JSON exports that round-trip losslessly. Existing paths are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write CSV files with headers, globally sorted by ``order_by`` when read in file name order.

    Nulls are written as empty cells. The sort uses range partitioning, so a large group spans
    consecutive files.
    """
    df.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_text: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV export, failing on any record or header that does not match ``schema``.

    Empty cells are read as null, or as empty strings in the ``required_text`` columns.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
    return df.fillna("", list(required_text))


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON record per row, with ISO 8601 timestamps."""
    df.write.options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(path)
    )
