"""Column groups and schemas for all tables the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AIR_MEASURES = ("pm10", "pm2_5", "european_aqi", "us_aqi")
WEATHER_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
MEASURES = AIR_MEASURES + WEATHER_MEASURES
FEED_MEASURES = {"air": AIR_MEASURES, "weather": WEATHER_MEASURES}
CALENDAR_FEATURES = ("hour", "day", "month", "dayofweek")
TREND_FEATURES = (
    "pm25_roll6",
    "pm25_roll24",
    "pm10_roll6",
    "pm10_roll24",
    "pm25_change_6h",
    "pm10_change_6h",
)
FEATURES = MEASURES + CALENDAR_FEATURES + TREND_FEATURES
TARGET = "target_aqi"
METRICS = ("rmse", "mae", "r2")

HOUR_KEY = ("city", "time")
ARRIVAL_ORDER = ("landed_at", "fetch_id")
FETCH_ORDER = ("fetched_at", "fetch_id")
RUN_ORDER = ("timestamp", "run_id")

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CITIES_SCHEMA = build_schema(city=STRING, latitude=DOUBLE, longitude=DOUBLE)
FEED_FETCHES_SCHEMA = build_schema(
    fetch_id=LONG,
    city=STRING,
    fetched_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
    air_json=STRING,
    weather_json=STRING,
)
READINGS_SCHEMA = build_schema(
    fetch_id=LONG,
    city=STRING,
    fetched_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
    time=TIMESTAMP_NTZ,
    **dict.fromkeys(MEASURES, DOUBLE),
)
FEATURE_STORE_SCHEMA = build_schema(
    time=TIMESTAMP_NTZ,
    **dict.fromkeys(MEASURES, DOUBLE),
    city=STRING,
    **dict.fromkeys(CALENDAR_FEATURES, INT),
    **dict.fromkeys(TREND_FEATURES, DOUBLE),
    target_aqi=DOUBLE,
)
FEATURE_FILES_SCHEMA = build_schema(
    file_id=LONG, written_at=TIMESTAMP_NTZ, content=STRING
)
STAGED_NUMERIC_COLUMNS = (
    "pm2_5",
    "pm10",
    *WEATHER_MEASURES,
    "hour",
    "day_of_week",
    TARGET,
)
STAGED_COLUMNS = ("time", "city", *STAGED_NUMERIC_COLUMNS)
STAGED_FEATURES_SCHEMA = build_schema(
    batch_id=LONG, **dict.fromkeys(STAGED_COLUMNS, STRING)
)
FORECAST_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    kind=STRING,
    city=STRING,
    cities=ArrayType(STRING),
    forecast_hours=INT,
)
REQUEST_UPLOADS_SCHEMA = build_schema(
    upload_id=LONG, uploaded_at=TIMESTAMP_NTZ, file_name=STRING, content=STRING
)
OBSERVATIONS_SCHEMA = build_schema(
    observation_id=LONG,
    submitted_at=TIMESTAMP_NTZ,
    **dict.fromkeys(("pm2_5", "pm10", *WEATHER_MEASURES), DOUBLE),
    hour=INT,
    day_of_week=INT,
)
TRAINING_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    deployment_id=LONG,
    timestamp=TIMESTAMP_NTZ,
    model_name=STRING,
    **dict.fromkeys(METRICS, DOUBLE),
    sample_count=LONG,
    feature_count=INT,
)
MODEL_TERMS_SCHEMA = build_schema(
    model_name=STRING, term=STRING, weight=DOUBLE, train_mean=DOUBLE
)
MODEL_TREES_SCHEMA = build_schema(
    tree_id=LONG,
    node=LONG,
    feature=STRING,
    threshold=DOUBLE,
    left_node=LONG,
    right_node=LONG,
    node_value=DOUBLE,
    cover=LONG,
)
FAILED_FETCHES_SCHEMA = build_schema(
    fetch_id=LONG, city=STRING, landed_at=TIMESTAMP_NTZ, reason=STRING
)
