"""Fixed schemas: the message envelope and the landed input tables."""

from __future__ import annotations

from pyspark.sql import types as T

MEASUREMENT = T.StructType([
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lastUpdated", T.StringType()),
])

COORDINATES = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The JSON message one station snapshot is published as.  Applied on read;
# nothing is inferred, and every field is nullable.
MESSAGE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coordinates", COORDINATES),
        T.StructField("measurements", T.ArrayType(MEASUREMENT)),
    ])),
])

# Landed station and sensor-hour responses.  Applied on read, so a file of
# another shape fails instead of changing the jobs' types.
LANDED = {
    "locations": """poll_id BIGINT, fetched_at TIMESTAMP, country_id INT, loc_pos INT, name STRING,
        locality STRING, timezone STRING, country STRUCT<code: STRING>,
        coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
        sensors ARRAY<STRUCT<id: STRING, parameter: STRUCT<name: STRING, units: STRING>>>""",
    "sensor_hours": """poll_id BIGINT, sensor_id BIGINT, hour_pos INT, value DOUBLE,
        period STRUCT<datetimeTo: STRUCT<utc: STRING>>""",
}

# Columns of a record as read from the message log.
LOG_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RUN_OUTCOME = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pipeline_id", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("fetch_ok", T.BooleanType()),
    T.StructField("fetch_errors", T.IntegerType()),
    T.StructField("records", T.LongType()),
    T.StructField("published", T.LongType()),
    T.StructField("publish_failures", T.LongType()),
    T.StructField("publish_errors", T.LongType()),
    T.StructField("success", T.BooleanType()),
])
