"""Schemas, column lists and constants shared by every job.

A *measurement* is one reading of one sensor at one second.  It exists as a
raw semicolon line, as a keyed JSON message and as a row of the stored
reading table.  The stored table is keyed by ``ROW_KEY`` and grouped into
datasets, one per ``(type_key, day)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of every export file, in field order.
HEADER = (
    "sensor_id;sensor_type;location;lat;lon;timestamp;pressure;altitude;"
    "pressure_sealevel;temperature;humidity"
)

# Positions (0-based) of the fields of a data line.
FIELD_POSITIONS = {
    "sensor_id": 0,
    "sensor_type": 1,
    "location": 2,
    "lat": 3,
    "lon": 4,
    "timestamp": 5,
    "pressure": 6,
    "altitude": 7,
    "pressure_sealevel": 8,
    "temperature": 9,
    "humidity": 10,
}
N_FIELDS = 11

# The eight 32-bit float readings.
FLOAT_COLUMNS = [
    "location",
    "lat",
    "lon",
    "pressure",
    "altitude",
    "pressure_sealevel",
    "temperature",
    "humidity",
]

# Columns of a stored reading, in table order.
READING_COLUMNS = [
    "sensor_id",
    "sensor_type",
    "location",
    "lat",
    "lon",
    "day",
    "hour",
    "timestamp",
    "pressure",
    "altitude",
    "pressure_sealevel",
    "temperature",
    "humidity",
    "type_key",
]

# Fields of a message value, in the order they are written.
MESSAGE_FIELDS = [
    "sensor_id",
    "sensor_type",
    "location",
    "lat",
    "lon",
    "day",
    "timestamp",
    "pressure",
    "altitude",
    "pressure_sealevel",
    "temperature",
    "humidity",
]

# Row key of the stored table: one row per key.
ROW_KEY = ["type_key", "day", "hour", "sensor_id", "timestamp"]
DATASET_KEY = ["type_key", "day"]

# The nine non-key columns of a stored row.
VALUE_COLUMNS = [c for c in READING_COLUMNS if c not in ROW_KEY]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("location", T.FloatType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("pressure", T.FloatType()),
        T.StructField("altitude", T.FloatType()),
        T.StructField("pressure_sealevel", T.FloatType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("type_key", T.StringType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TENANTS_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("hot_days", T.IntegerType()),
        T.StructField("sensor_types", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TENANT_SENSORS_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "tenants": TENANTS_SCHEMA,
    "tenant_sensors": TENANT_SENSORS_SCHEMA,
}

DEFAULT_TYPE = "BME280"
DEFAULT_DAY = "2025-06-01"
DEFAULT_TOPIC_PARTITIONS = 12
