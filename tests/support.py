"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 3, 4)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START`` (midnight on a Monday)."""
    return START + timedelta(hours=offset)


def create_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from records, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _values_match(sorted(actual.items()), sorted(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            differences = {
                c: (actual_row[c], expected_row[c])
                for c in actual_row
                if not _values_match(actual_row[c], expected_row[c])
            }
            assert not differences, f"{differences} in {actual_row}"


def values(df: DataFrame, column: str, order_by: str = "time") -> list:
    """Collect one column as a list, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]
