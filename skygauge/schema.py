"""Schemas for the weather record and every table that stores it.

A schema is a dict from column name to Spark SQL type, in column order.
"""

from pyspark.sql import DataFrame

Schema = dict[str, str]

# Measure columns, in the field order used by messages and archive lines.
MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "rain",
    "snowfall",
    "weather_code",
    "surface_pressure",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_high",
    "wind_direction_10m",
    "wind_direction_100m",
    "soil_temperature_28_to_100cm",
)
RECORD_FIELDS = ("date", *MEASURES)
REQUIRED_FIELDS = ("date", "temperature_2m", "relative_humidity_2m")

# A categorical code and two compass bearings, not magnitudes. The index stores them as integers.
INTEGER_MEASURES = ("weather_code", "wind_direction_10m", "wind_direction_100m")

# Each store uses its own data types for the measures.
INDEX_TYPES = {
    name: "int" if name in INTEGER_MEASURES else "float" for name in MEASURES
}
TABLE_TYPES = {name: "int" if name == "weather_code" else "double" for name in MEASURES}
ARCHIVE_TYPES = TABLE_TYPES | {"weather_code": "bigint"}

READING_KEY = {"station_id": "bigint", "date": "timestamp_ntz"}
# Ordering columns for messages with the same reading key. Higher values are newer.
ARRIVAL_ORDER = {"received_at": "timestamp_ntz", "message_id": "bigint"}
# The equivalent ordering columns for weather service responses.
FETCH_ORDER = {"fetched_at": "timestamp_ntz", "response_id": "bigint"}
TOPIC_POSITION = {
    "message_id": "bigint",
    "topic_partition": "int",
    "topic_offset": "bigint",
}

RECORD = {"date": "string"} | dict.fromkeys(MEASURES, "double")
MESSAGE = TOPIC_POSITION | {
    "received_at": "timestamp_ntz",
    "station_id": "bigint",
    "value": "binary",
}
DEAD_LETTER = MESSAGE | {"status": "string", "bad_field": "string", "reason": "string"}
RESPONSE = {
    "response_id": "bigint",
    "station_id": "bigint",
    "request_date": "date",
    "fetched_at": "timestamp_ntz",
    "time_start": "bigint",
    "time_end": "bigint",
    "interval_s": "int",
} | dict.fromkeys(MEASURES, "array<double>")
DOCUMENT = {"doc_id": "bigint"} | READING_KEY | INDEX_TYPES
ROW = {"id": "bigint"} | READING_KEY | TABLE_TYPES
ARCHIVE_RECORD = {"date": "string"} | ARCHIVE_TYPES
ARCHIVE_LINE = {
    "file_id": "bigint",
    "line_no": "bigint",
    "station_id": "bigint",
    "line": "string",
}
STATION = {
    "station_id": "bigint",
    "station_name": "string",
    "region": "string",
    "feed": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation_m": "double",
}
SINK_COMMIT = {
    "commit_id": "bigint",
    "committed_at": "timestamp_ntz",
    "sink": "string",
    "topic_partition": "int",
    "topic_offset": "bigint",
}
WEATHER_CODE = {
    "weather_code": "bigint",
    "label": "string",
    "condition_group": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )
