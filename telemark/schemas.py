"""Declared schemas of the telemetry tables.

Reads always use these, so a file whose columns change type fails instead of
being silently re-typed.
"""

from pyspark.sql import types as T

VEHICLE_TELEMETRY = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

METER_READINGS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("home_id", T.StringType()),
        T.StructField("home_name", T.StringType()),
        T.StructField("accumulated_consumption", T.DoubleType()),
        T.StructField("last_meter_consumption", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

VEHICLE_IGNITION = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ignition_on", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

METER_EXPORTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("home_id", T.StringType()),
        T.StructField("home_name", T.StringType()),
        T.StructField("accumulated_consumption", T.StringType()),
        T.StructField("last_meter_consumption", T.StringType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("image_data", T.BinaryType()),
        T.StructField("seq", T.LongType()),
    ]
)

CAMERA_SITES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TABLES = {
    "vehicle_telemetry": VEHICLE_TELEMETRY,
    "vehicle_ignition": VEHICLE_IGNITION,
    "meter_readings": METER_READINGS,
    "meter_exports": METER_EXPORTS,
    "images": IMAGES,
    "camera_sites": CAMERA_SITES,
}
