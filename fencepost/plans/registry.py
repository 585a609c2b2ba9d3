"""Jobs over the node registry (``sensor_nodes``), alone or with the node topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.geometry import LIVE_FENCE, inside_fence
from fencepost.functions.records import encode_value
from fencepost.operators.components import connected_components
from fencepost.operators.patterns import MESSAGE_KEY, distinct_messages
from fencepost.operators.registry import (
    last_events_by_node,
    latest_registrations,
    merge_registry,
    positions,
    registry_time,
)
from fencepost.session import work_path
from fencepost.sources.tables import decoded_events, sensor_nodes, sensor_readings

# Footprint diameter for the neighbourhood of registered node positions.
NEIGHBOUR_DIAMETER_M = 500.0


def current_registry(spark: SparkSession, tables: str) -> DataFrame:
    """One current registration per node (the latest start), not written anywhere."""
    return latest_registrations(sensor_nodes(spark, tables))


def latest_node_registry(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the current registry (one registration per node, the latest start) as a table."""
    path = out or work_path(spark, "current_registry")
    current_registry(spark, tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registry_nodes_in_fence(spark: SparkSession, tables: str) -> DataFrame:
    """Every registration whose registered position lies inside the 20 km fence.

    The bounding box of the fence reaches the Parquet scan as a range filter.
    """
    return sensor_nodes(spark, tables).where(inside_fence(LIVE_FENCE)).select("node_id", "start_timestamp", "lat", "lon")


def nodes_per_project_in_fence(spark: SparkSession, tables: str) -> DataFrame:
    """Per project: current nodes, those registered inside the fence, and those with an end."""
    cur = current_registry(spark, tables)
    return cur.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(inside_fence(LIVE_FENCE), 1)).alias("in_fence"),
        F.count(F.when(F.col("end_timestamp").isNotNull(), 1)).alias("ended"),
    )


def colocated_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Positions held by two or more current nodes, with the sorted list of their ids."""
    cur = current_registry(spark, tables).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        cur.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("nodes"), F.array_sort(F.collect_list("node_id")).alias("node_ids"))
        .where(F.col("nodes") >= 2)
    )


def registry_history_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of registrations of one node that are in force at a common time, with that interval.

    The later start wins over the interval.  Registrations that never hold
    (no readable start, or an end not after it) are left out, stored copies
    count once, and intervals that only touch do not overlap.
    """
    start, end = (registry_time(c) for c in ("start_timestamp", "end_timestamp"))
    regs = sensor_nodes(spark, tables).select("node_id", F.col("start_timestamp").alias("text"), start.alias("s"), end.alias("e"))
    regs = regs.where("s is not null and (e is null or e > s)").distinct()
    # Registrations that start together are told apart by their end, an open one last.
    order = F.struct("s", F.col("e").isNull().alias("open"), "e", "text")
    earlier, later = (regs.select("node_id", order.alias(side)) for side in ("a", "b"))
    meet = (F.col("a") < F.col("b")) & (F.col("a.open") | (F.col("a.e") > F.col("b.s")))
    return earlier.join(later, "node_id").where(meet).select(
        "node_id",
        F.col("a.text").alias("earlier_start"),
        F.col("b.text").alias("later_start"),
        F.col("b.s").alias("overlap_start"),
        F.least("a.e", "b.e").alias("overlap_end"),
    )


def registry_merge_from_messages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Upsert the current registry with each node's last decoded record from the topic; write it."""
    events = decoded_events(spark, tables)
    merged = merge_registry(current_registry(spark, tables), last_events_by_node(events))
    path = out or work_path(spark, "merged_registry")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_registry_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each registry row as a node-topic message value (comma-joined cells as a JSON string)."""
    nodes = sensor_nodes(spark, tables)
    return nodes.select("node_id", "start_timestamp", encode_value().alias("value"))


def node_reporting_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every node known to the registry or to a feed: is it registered, and how much did it send, last when?

    Shows registered nodes that are silent and unregistered ones that report.
    Stored copies count once; rows without a node_id are left out.
    """
    registered = sensor_nodes(spark, tables).select("node_id", F.lit(True).alias("registered"))
    messages = distinct_messages(decoded_events(spark, tables).select(*MESSAGE_KEY, "node_id", "msg_ts")).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("msg_ts").alias("last_message_ts")
    )
    readings = sensor_readings(spark, tables).distinct().groupBy("node_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("reading_ts").alias("last_reading_ts")
    )
    feeds = registered.unionByName(messages, True).unionByName(readings, True).where(F.col("node_id").isNotNull())
    return feeds.groupBy("node_id").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.max("messages"), F.lit(0)).alias("messages"),
        F.max("last_message_ts").alias("last_message_ts"),
        F.coalesce(F.max("readings"), F.lit(0)).alias("readings"),
        F.max("last_reading_ts").alias("last_reading_ts"),
    )
