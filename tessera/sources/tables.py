"""Declared schemas and readers for the raw input tables.

Reading with a declared schema skips footer-based inference and fails fast if
an export changes shape.  Every reader returns a lazy scan, so later
``select``/``where`` calls are pruned and pushed into Parquet by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BIKE_TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.IntegerType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.IntegerType()),
    T.StructField("bike_number", T.LongType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("subscriber_type", T.StringType()),
])

BIKE_STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("dockcount", T.IntegerType()),
    T.StructField("landmark", T.StringType()),
    T.StructField("installation_date", T.DateType()),
])

# The columns a message-topic read produces (the Kafka source's envelope).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

WEB_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("remote_addr", T.StringType()),
])

GAME_ROUTES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("topic", T.StringType()),
])

SCHEMAS = {
    "bike_trips": BIKE_TRIPS_SCHEMA,
    "bike_stations": BIKE_STATIONS_SCHEMA,
    "game_messages": MESSAGE_SCHEMA,
    "catalog_messages": MESSAGE_SCHEMA,
    "exam_messages": MESSAGE_SCHEMA,
    "web_requests": WEB_REQUESTS_SCHEMA,
    "game_routes": GAME_ROUTES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of one exported table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one exported table with its declared schema (inferred if unknown)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read landed Parquet data back."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Land a DataFrame as Parquet.  The default mode refuses to overwrite."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Create an external Parquet table in the session catalog from a query."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
