"""Named Parquet tables in one folder, read with the columns each job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.records import decode

MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_ts", "value"]
READING_COLUMNS = [
    "reading_ts",
    "node_id",
    "subsystem",
    "sensor",
    "parameter",
    "value_raw",
    "value_hrf",
    "source_file",
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet``; later selects and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def node_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The captured node topic: topic, partition, offset, msg_ts, value."""
    return table(spark, folder, "node_messages").select(*MESSAGE_COLUMNS)


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed node messages as records, with their topic, partition, offset and msg_ts.

    Stored copies of a message are still present; each job removes them in
    whichever shuffle it already needs.
    """
    return decode(node_messages(spark, folder), keep=["topic", "partition", "offset", "msg_ts"])


def sensor_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sensor_nodes")


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sensor_readings").select(*READING_COLUMNS)


def geofences(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "geofences").select(
        "fence_id", "fence_name", "lat", "lon", F.col("diameter_m").cast("double").alias("diameter_m")
    )
