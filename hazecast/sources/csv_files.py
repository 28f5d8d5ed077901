"""Readers for CSV files with per-file headers: feature tables and uploaded city lists."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import csv_text
from hazecast.functions.cells import to_integer, to_number, to_time
from hazecast.operators.barriers import computed
from hazecast.schemas import (
    DOUBLE,
    FEATURE_STORE_SCHEMA,
    HOUR_KEY,
    INT,
    STRING,
    TIMESTAMP_NTZ,
)
from hazecast.session import get_default_parallelism, repartition_across_cores

_CELL_PARSERS = {
    STRING: str,
    TIMESTAMP_NTZ: to_time,
    DOUBLE: to_number,
    INT: to_integer,
}


def _read_whole_files(
    spark: SparkSession, path: str, id_column: str, time_column: str
) -> DataFrame:
    modified_utc_sql = (
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz))"
    )
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            f"xxhash64(path) AS {id_column}",
            f"{modified_utc_sql} AS {time_column}",
            "substring_index(path, '/', -1) AS file_name",
            "string(content) AS content",
        )
    )


def scan_feature_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``, as input to ``parse_feature_records``."""
    return _read_whole_files(spark, path, "file_id", "written_at")


def scan_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``, as input to ``parse_uploaded_cities``."""
    return _read_whole_files(spark, path, "upload_id", "uploaded_at")


def parse_feature_records(files_df: DataFrame) -> DataFrame:
    """Parse every record in the feature files into the feature store schema.

    Columns are matched by name: missing ones are null and unknown ones are ignored. Each row also
    has its ``file_id``, ``written_at``, ``record_no`` and raw ``record``, and a ``problem`` that is
    null for a valid record, else ``cell_count``, ``no_city``, ``bad_time`` or ``bad_number``.
    """
    columns = FEATURE_STORE_SCHEMA.names
    indices_sql = f"transform(array{tuple(columns)}, name -> int(array_position(header, name)) - 1)"
    records_df = (
        files_df.selectExpr(
            "file_id", "written_at", f"{csv_text.split_records_sql('content')} AS lines"
        )
        .selectExpr("*", f"{csv_text.split_fields_sql('get(lines, 0)')} AS header")
        .selectExpr(
            "* EXCEPT (header)", "size(header) AS width", f"{indices_sql} AS places"
        )
        .selectExpr(
            "* EXCEPT (lines)", "posexplode_outer(lines) AS (record_no, record)"
        )
        .filter("record_no > 0")
    )
    if files_df.rdd.getNumPartitions() < get_default_parallelism(files_df.sparkSession):
        records_df = repartition_across_cores(records_df, "file_id", "record_no")
    lineage_columns = ("file_id", "written_at", "record_no", "record")
    raw_df = records_df.selectExpr(
        "*", f"{csv_text.split_fields_sql('record')} AS cells"
    ).selectExpr(
        *lineage_columns,
        "size(cells) = width AS complete",
        *(
            f"get(cells, places[{index}]) AS {name}_text"
            for index, name in enumerate(columns)
        ),
    )
    cast_exprs = (
        f"{_CELL_PARSERS[f.dataType](f'{f.name}_text')} AS {f.name}"
        for f in FEATURE_STORE_SCHEMA
    )
    invalid_number_sql = " OR ".join(
        f"({name} IS NULL AND {name}_text <> '')"
        for name in columns
        if name not in HOUR_KEY
    )
    problem_sql = (
        "CASE WHEN NOT complete THEN 'cell_count' WHEN coalesce(city, '') = '' THEN 'no_city'"
        f" WHEN time IS NULL THEN 'bad_time' WHEN {invalid_number_sql} THEN 'bad_number' END"
    )
    typed_df = raw_df.selectExpr("*", *cast_exprs)
    return computed(
        typed_df.selectExpr(*lineage_columns, *columns, f"{problem_sql} AS problem")
    )


def parse_uploaded_cities(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's distinct cities as ``upload_id, uploaded_at, position, city, error``.

    Positions are 1-based in first-seen order, and an empty cell is a null city. A rejected file
    yields one row at position 0, with the error ``not_csv``, ``empty_file`` or ``no_city_column``.
    """
    strip_bom_sql = r"regexp_replace(content, r'\A\uFEFF', '')"
    city_index_sql = (
        f"int(array_position({csv_text.split_fields_sql('get(lines, 0)')}, 'city')) - 1"
    )
    error_sql = (
        "CASE WHEN endswith(file_name, '.csv') IS NOT TRUE THEN 'not_csv'"
        " WHEN place IS NULL THEN 'empty_file' WHEN place < 0 THEN 'no_city_column' END"
    )
    values_sql = f"transform(slice(lines, 2, size(lines)), r -> get({csv_text.split_fields_sql('r')}, place))"
    cities_sql = f"array_distinct(transform({values_sql}, city -> nullif(city, '')))"
    exploded_df = (
        uploads_df.selectExpr(
            "*", f"{csv_text.split_records_sql(strip_bom_sql)} AS lines"
        )
        .selectExpr("*", f"{city_index_sql} AS place")
        .selectExpr("*", f"{error_sql} AS error")
        .selectExpr(
            "*",
            f"posexplode(if(error IS NULL, {cities_sql}, array(NULL))) AS (entry, city)",
        )
    )
    position_sql = "if(error IS NULL, entry + 1, 0) AS position"
    return exploded_df.selectExpr(
        "upload_id", "uploaded_at", position_sql, "city", "error"
    )
