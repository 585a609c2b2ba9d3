"""The node registry: current registrations, positions in force, merges and neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.functions.records import NODE_FIELDS
from fencepost.functions.times import utc_time
from fencepost.operators.segments import position_segments

REGISTRY_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def latest_registrations(nodes: DataFrame) -> DataFrame:
    """One row per node_id: the registration with the greatest start_timestamp.

    The text form ``yyyy/MM/dd HH:mm:ss`` orders like time.  A ``max_by``
    aggregate keeps the whole row, and is computed partially in every task
    before the shuffle, so a node with many registrations costs nothing extra.
    """
    row = F.struct(*[F.col(c) for c in NODE_FIELDS])
    return nodes.groupBy("node_id").agg(F.max_by(row, F.col("start_timestamp")).alias("_r")).select("_r.*")


def registry_time(text) -> F.Column:
    col = F.col(text) if isinstance(text, str) else text
    return utc_time(col, REGISTRY_TIME_FORMAT)


def hot_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys holding more than 1/parts of the rows: at most ``parts`` of them.

    One partial aggregate over the key column; the total is a scalar
    subquery over the (small) per-key counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") * F.lit(parts) > total).select(key, F.lit(True).alias("_hot"))


def locate_readings(readings: DataFrame, nodes: DataFrame, salts: int | None = None) -> DataFrame:
    """Readings with lat and lon of their node's registration in force at reading_ts.

    An equi-join on node_id with the segment range as a join condition; each
    reading falls in at most one segment, so rows are neither lost nor
    repeated.  A node with more than 1/``salts`` of all readings would put
    that share in one join task, so its readings are spread over ``salts``
    salt values (a hash of the row, so copies stay together) and its
    segments are repeated once per salt.  The hot-node list has at most
    ``salts`` rows, so it is broadcast.  ``salts`` defaults to the session's
    shuffle partition count.
    """
    spark = readings.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(readings.select("node_id"), "node_id", salts))
    row_hash = F.xxhash64(*[F.col(c) for c in readings.columns])
    r = readings.join(hot, "node_id", "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    seg = position_segments(nodes, REGISTRY_TIME_FORMAT).join(hot, "node_id", "left")
    seg = seg.select(
        F.col("node_id").alias("s_node"),
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))).alias("s_salt"),
        "seg_start",
        "seg_end",
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
    )
    cond = (
        (F.col("node_id") == F.col("s_node"))
        & (F.col("_salt") == F.col("s_salt"))
        & (F.col("seg_start") <= F.col("reading_ts"))
        & (F.col("seg_end").isNull() | (F.col("reading_ts") < F.col("seg_end")))
    )
    return r.join(seg, cond, "left").select(*readings.columns, F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"))


def last_events_by_node(events: DataFrame) -> DataFrame:
    """Per node_id, the decoded event with the greatest (partition, offset)."""
    row = F.struct(*[F.col(c) for c in NODE_FIELDS])
    return (
        events.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.max_by(row, F.struct("partition", "offset")).alias("_r"))
        .select("_r.*")
    )


def merge_registry(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by node_id: rows of ``updates`` replace or add, others keep their registry row.

    Adds ``source``: ``message`` for rows taken from updates, ``registry`` for the rest.
    """
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in NODE_FIELDS])
    j = current.join(u, current["node_id"] == u["u_node_id"], "full_outer")
    has_update = F.col("u_node_id").isNotNull()
    return j.select(
        *[F.when(has_update, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) for c in NODE_FIELDS],
        F.when(has_update, F.lit("message")).otherwise(F.lit("registry")).alias("source"),
    )


def positions(current: DataFrame) -> DataFrame:
    """Distinct positions of located nodes, each with its node count and smallest node_id.

    ``pos_id`` is the smallest node_id at the position, which names it uniquely.
    """
    return (
        current.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.min("node_id").alias("pos_id"), F.count(F.lit(1)).alias("nodes"))
    )
