"""The registry of supported cities. Any ``city, latitude, longitude`` table can serve as one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazecast.operators.skew import HotGroups, get_safe_group_size, salted_join
from hazecast.schemas import CITIES_SCHEMA
from hazecast.session import create_small_df

# The cities supported out of the box, with their latitude and longitude.
BUILT_IN_CITIES = (
    ("Karachi", 24.8607, 67.0011),
    ("Lahore", 31.5497, 74.3436),
    ("Islamabad", 33.6844, 73.0479),
    ("Rawalpindi", 33.5651, 73.0169),
    ("Faisalabad", 31.4504, 73.1350),
    ("Multan", 30.1575, 71.5249),
    ("Peshawar", 34.0151, 71.5249),
    ("Quetta", 30.1798, 66.9750),
    ("Sialkot", 32.4945, 74.5229),
    ("Gujranwala", 32.1877, 74.1945),
    ("Hyderabad", 25.3960, 68.3578),
    ("Bahawalpur", 29.3544, 71.6911),
    ("Sargodha", 32.0836, 72.6711),
    ("Sukkur", 27.7052, 68.8574),
    ("Larkana", 27.5570, 68.2028),
    ("Sheikhupura", 31.7167, 73.9850),
    ("Mirpur Khas", 25.5276, 69.0159),
    ("Rahim Yar Khan", 28.4202, 70.2952),
    ("Gujrat", 32.5742, 74.0789),
    ("Jhang", 31.2781, 72.3317),
    ("Delhi", 28.7041, 77.1025),
    ("New York", 40.7128, -74.0060),
    ("London", 51.5072, -0.1276),
    ("Beijing", 39.9042, 116.4074),
    ("Sydney", -33.8688, 151.2093),
)


def built_in_registry(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, BUILT_IN_CITIES, CITIES_SCHEMA)


def look_up_cities(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``supported``, ``latitude`` and ``longitude`` by exact match on city name."""
    lookup_df = registry.select(
        "city", lit(True).alias("supported"), "latitude", "longitude"
    )
    return _skew_join_by_city(rows, lookup_df, "left").fillna(False, ["supported"])


def only_supported(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return _skew_join_by_city(rows, registry, "left_semi")


def only_unsupported(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return _skew_join_by_city(rows, registry, "left_anti")


def _skew_join_by_city(rows: DataFrame, registry: DataFrame, how: str) -> DataFrame:
    """Join to a registry of any size, handling skew on the ``city`` join key.

    Spark broadcasts a small registry without a hint. For a large one, hot keys are detected and
    salted. Skew cannot be measured on a stream, so only individual micro-batches can be salted.
    """
    if rows.isStreaming or registry.count() <= get_safe_group_size(rows.sparkSession):
        return rows.join(registry, "city", how)
    return salted_join(rows, registry, HotGroups.measure(rows, ["city"]), [], how)
