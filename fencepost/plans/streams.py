"""Streaming jobs run over the captured node topic of a tables folder.

Each function starts its query on ``node_messages`` read as a stream, runs
it until the capture is consumed (``availableNow``), and returns the table
the query wrote.  Work folders (sinks and checkpoints) are fresh folders
below the session's checkpoint root.  The pattern jobs also take keyword
arguments ``source`` (another capture folder or glob), ``work`` (a work
folder to resume in) and ``source_options`` (such as
``{"maxFilesPerTrigger": "1"}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.geometry import LIVE_FENCE, inside_fence
from fencepost.functions.records import NODE_FIELDS
from fencepost.session import work_path
from fencepost.streaming.jobs import (
    copy_topic_job,
    decode_with_quarantine_jobs,
    echo_job,
    footprint_hits_stream,
    footprint_prev_stream,
    geofence_next_stream,
    hourly_counts,
    hourly_fence_counts_job,
    latest_status,
    node_status_job,
    numbered_messages_job,
    pattern_lines_job,
    run_until_caught_up,
    running_count_job,
    stream_pattern_next,
    watermarked_fence_counts_job,
)
from fencepost.sources.topic import follow_topic
from fencepost.streaming.overstays import overstays_job
from fencepost.streaming.periods import current_periods, online_periods_job
from fencepost.streaming.state import pattern_job

#: The event fields that patterns of positions read.
POSITION = ["node_id", "lat", "lon"]


def topic_capture(tables: str) -> str:
    """The node topic capture of a tables folder, as a path the file stream source accepts."""
    return f"{tables.rstrip('/')}/node_messages.parquet*"


def _starts(work: str | None) -> range:
    # Started twice: the second start resumes from the checkpoint, state included, and adds
    # only what arrived in between.  Who names the work folder resumes the job with the next call.
    return range(1 if work else 2)


def _pattern_table(
    spark: SparkSession, tables: str, name: str, pattern, columns: list, fields: list[str],
    source: str | None = None, work: str | None = None, source_options: dict | None = None,
) -> DataFrame:
    starts, work = _starts(work), work or work_path(spark, name)
    for _ in starts:
        messages = follow_topic(spark, source or topic_capture(tables), **(source_options or {}))
        run_until_caught_up(pattern_job(messages, pattern, columns, f"{work}/out", f"{work}/checkpoint", fields=fields))
    return spark.read.parquet(f"{work}/out").drop("batch")


def stream_geofence_next(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The live pattern on the stream: per partition, in-fence events after another event."""
    return _pattern_table(
        spark, tables, "stream_geofence_next", geofence_next_stream(), ["partition", "offset", *NODE_FIELDS], NODE_FIELDS, **where
    )


def stream_geofence_next_by_node(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The live pattern per node on the stream (state: each node's last event)."""
    return _pattern_table(
        spark, tables, "stream_geofence_next_by_node", geofence_next_stream(by="node"),
        ["partition", "offset", "node_id", "lat", "lon"], POSITION, **where,
    )


def stream_footprint_intersect_prev(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The footprint-overlap pattern on the stream, matching across micro-batches."""
    return _pattern_table(
        spark, tables, "stream_footprint_intersect_prev", footprint_prev_stream(),
        ["partition", "offset", F.col("prev1.offset").alias("prev_offset"), "node_id", "lat", "lon"], POSITION, **where,
    )


def stream_footprint_intersect_any_2_of_3(spark: SparkSession, tables: str, **where) -> DataFrame:
    """On the stream: events whose footprint intersects at least two of the three events before them."""
    return _pattern_table(
        spark, tables, "stream_footprint_intersect_any_2_of_3",
        footprint_hits_stream(3, at_least=2),
        ["partition", "offset", "node_id", "lat", "lon", "hits"], POSITION, **where,
    )


def stream_geofence_match_pairs(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The match table of the live pattern from the streaming general pattern: start and within event."""
    stages = [("start", lambda e: F.lit(True)), ("within", lambda e: inside_fence(LIVE_FENCE, e("lat"), e("lon")))]
    cols = ("offset", "node_id", "lat", "lon")
    return _pattern_table(
        spark, tables, "stream_geofence_match_pairs",
        stream_pattern_next(stages, "partition", ["node_id", "lat", "lon"]),
        [F.col("within.partition").alias("partition")]
        + [F.col(f"start.{c}").alias(f"start_{c}") for c in cols]
        + [F.col(f"within.{c}").alias(f"within_{c}") for c in cols], POSITION, **where,
    )


def _lines(
    spark: SparkSession, tables: str, name: str, pattern,
    source: str | None = None, work: str | None = None, source_options: dict | None = None,
) -> DataFrame:
    # Malformed messages go to a quarantine table beside the sink topic.
    starts, work = _starts(work), work or work_path(spark, name)
    source = source or topic_capture(tables)
    for _ in starts:
        run_until_caught_up(
            pattern_lines_job(
                spark, source, f"{work}/sink_topic", f"{work}/checkpoint", pattern, source_options=source_options,
                quarantined=f"{work}/quarantine",
            )
        )
    return spark.read.parquet(f"{work}/sink_topic").select("partition", "offset", "line")


def geofence_next_topic_job(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The live job end to end: node topic in, rendered match lines out to a sink topic."""
    return _lines(spark, tables, "geofence_next_topic_job", geofence_next_stream(), **where)


def footprint_overlap_topic_job(spark: SparkSession, tables: str, **where) -> DataFrame:
    """The footprint-overlap job end to end, topic to topic."""
    return _lines(spark, tables, "footprint_overlap_topic_job", footprint_prev_stream(), **where)


def stream_fence_overstays(
    spark: SparkSession, tables: str, source: str | None = None, work: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Each node that enters the 20 km fence and hasn't left it within an hour, reported once."""
    work = work or work_path(spark, "stream_fence_overstays")
    run_until_caught_up(
        overstays_job(spark, source or topic_capture(tables), f"{work}/alerts", f"{work}/checkpoint", source_options=source_options)
    )
    return spark.read.parquet(f"{work}/alerts").select("partition", "node_id", "entry_offset", "entry_ts", "alert_offset")


def stream_decode_with_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the topic continuously into a record table; malformed messages go to quarantine."""
    work = work_path(spark, "stream_decode_with_quarantine")
    for writer in decode_with_quarantine_jobs(
        spark, topic_capture(tables), f"{work}/records", f"{work}/quarantine", f"{work}/checkpoint"
    ):
        run_until_caught_up(writer)
    return spark.read.parquet(f"{work}/records").select("partition", "offset", "msg_ts", *NODE_FIELDS)


def resume_topic_after_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the topic from its earliest offset into a table, each message exactly once."""
    work = work_path(spark, "resume_topic_after_restart")
    run_until_caught_up(copy_topic_job(spark, topic_capture(tables), f"{work}/table", f"{work}/checkpoint"))
    # A second start resumes from the checkpoint and finds nothing new to add.
    run_until_caught_up(copy_topic_job(spark, topic_capture(tables), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select("topic", "partition", "offset", "msg_ts", "value")


def stream_running_count(spark: SparkSession, tables: str) -> DataFrame:
    """The running total of distinct messages, reported after every micro-batch; the last total."""
    work = work_path(spark, "stream_running_count")
    run_until_caught_up(running_count_job(spark, topic_capture(tables), f"{work}/report", f"{work}/checkpoint"))
    report = spark.read.parquet(f"{work}/report")
    last = report.agg(F.max("batch_id").alias("batch_id"))
    return report.join(last, "batch_id").select(F.col("messages").cast("bigint"))


def stream_fence_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Inside-fence events and distinct nodes per UTC hour of msg_ts, late messages included."""
    work = work_path(spark, "stream_fence_counts_hourly")
    run_until_caught_up(hourly_fence_counts_job(spark, topic_capture(tables), f"{work}/counts", f"{work}/checkpoint"))
    return hourly_counts(spark.read.parquet(f"{work}/counts"))


def stream_fence_counts_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    """Inside-fence events per UTC hour with a one-hour watermark (later messages dropped)."""
    work = work_path(spark, "stream_fence_counts_watermarked")
    run_until_caught_up(watermarked_fence_counts_job(spark, topic_capture(tables), f"{work}/counts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/counts")


def stream_node_status_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The node status table after the stream: each node's last event and message count."""
    work = work_path(spark, "stream_node_status_upsert")
    run_until_caught_up(node_status_job(spark, topic_capture(tables), f"{work}/status", f"{work}/checkpoint"))
    return latest_status(spark, f"{work}/status").select(
        "node_id", "partition", "offset", "msg_ts", "lat", "lon", F.col("messages").cast("bigint")
    )


def watch_result_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Follow a topic, print each value and the running count, and number messages as received."""
    work = work_path(spark, "watch_result_topic")
    run_until_caught_up(numbered_messages_job(spark, topic_capture(tables), f"{work}/numbered", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/numbered").select("partition", "offset", "value", "received")


def echo_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Print every message value of the topic to the console; return the echoed messages."""
    work = work_path(spark, "echo_topic")
    run_until_caught_up(echo_job(spark, topic_capture(tables), f"{work}/echo_checkpoint"))
    run_until_caught_up(copy_topic_job(spark, topic_capture(tables), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select("partition", "offset", "value")


def stream_online_periods(
    spark: SparkSession, tables: str, source: str | None = None, work: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Each node's online periods: stretches of messages without a silence of more than an hour."""
    work = work or work_path(spark, "stream_online_periods")
    source = source or topic_capture(tables)
    run_until_caught_up(online_periods_job(spark, source, f"{work}/out", f"{work}/checkpoint", source_options=source_options))
    return current_periods(spark, f"{work}/out")
