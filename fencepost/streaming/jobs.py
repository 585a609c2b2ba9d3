"""Streaming jobs over the node topic and the reading archive folder.

Every job is a Structured Streaming query with a checkpoint folder, so it
resumes after a stop exactly where it left off.  File and table sinks are
exactly-once through Spark's commit log; the Kafka sink is at-least-once.
The patterns run on the batch operators, micro-batch by micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fencepost.functions.geometry import FOOTPRINT_DIAMETER_M, LIVE_FENCE, Fence, inside_fence
from fencepost.functions.records import decode, quarantine, render_line
from fencepost.operators.patterns import Condition, follows_another, footprint_hits, pattern_next
from fencepost.operators.registry import locate_readings
from fencepost.operators.sequence import head_rows, running_position
from fencepost.sources.files import READING_SCHEMA, TIMESTAMP_FORMAT
from fencepost.sources.topic import follow_positions, follow_topic, write_topic
from fencepost.streaming.state import NEW, StreamPattern, pattern_job, stream_distinct_messages

EVENT_KEEP = ["topic", "partition", "offset", "msg_ts"]

#: Bytes of captured files in one micro-batch of a copy, at most, unless one file is larger.
BATCH_BYTES = 128 << 20


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes everything available now, in micro-batches, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _messages_once(
    spark: SparkSession, source: str, fmt: str, options: dict | None, starting: str = "earliest", checkpoint: str | None = None
) -> DataFrame:
    # A live topic delivers each offset once per query; a captured folder may hold a message twice.
    messages = follow_topic(spark, source, fmt, starting, checkpoint, **(options or {}))
    return messages if fmt == "kafka" else stream_distinct_messages(messages)


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Well-formed streamed messages as node records (malformed ones set aside)."""
    return decode(messages, keep=EVENT_KEEP)


def geofence_next_stream(fence: Fence = LIVE_FENCE, by: str = "partition") -> StreamPattern:
    """Events inside ``fence`` that follow an earlier event of their sequence."""
    return StreamPattern(lambda events: follows_another(events, inside_fence(fence), by), by)


def stream_pattern_next(stages: Sequence[tuple[str, Condition]], by: str, fields: Sequence[str]) -> StreamPattern:
    """``pattern_next`` on a stream; a match may span micro-batches."""
    last = stages[-1][0]
    return StreamPattern(
        lambda events: pattern_next(events, stages, by, [*fields, NEW]).withColumn(NEW, F.col(f"{last}.{NEW}")), by, len(stages) - 1
    )


def footprint_hits_stream(
    k: int, at_least: int = 0, by: str = "partition", diameter_m: float = FOOTPRINT_DIAMETER_M
) -> StreamPattern:
    """Events whose footprint intersects ``at_least`` of the k events before them; adds ``hits``, their number.

    Events with fewer than k earlier ones never match.
    """
    return StreamPattern(lambda events: footprint_hits(events, k, by, diameter_m).where(F.col("hits") >= at_least), by, k)


def footprint_prev_stream(by: str = "partition", diameter_m: float = FOOTPRINT_DIAMETER_M) -> StreamPattern:
    """Events whose footprint intersects that of the event before them; ``prev1`` holds that event's offset."""
    return footprint_hits_stream(1, 1, by, diameter_m)


def pattern_lines_job(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: StreamPattern,
    fmt_in: str = "parquet",
    fmt_out: str = "parquet",
    source_options: dict | None = None,
    sink_options: dict | None = None,
    quarantined: str | None = None,
) -> DataStreamWriter:
    """Topic to topic: decode, match ``pattern``, render each matched event as a line.

    Rows written carry partition, offset and line; a Kafka sink gets the line
    as the message value.  Malformed messages go to the table ``quarantined``,
    if given.  Returns the writer; start it, or use
    ``run_until_caught_up``.
    """
    messages = follow_topic(spark, source, fmt_in, "earliest", **(source_options or {}))
    lines = ["partition", "offset", render_line().alias("line"), render_line().alias("value")]
    return pattern_job(messages, pattern, lines, sink, checkpoint, fmt_out, quarantined=quarantined, **(sink_options or {}))


def position_lines_job(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fence: Fence = LIVE_FENCE, fmt_in: str = "parquet",
    fmt_out: str = "parquet", source_options: dict | None = None, sink_options: dict | None = None,
) -> DataStreamWriter:
    """Topic to topic for a published table: lines of events inside ``fence`` that follow another by position.

    All messages form one sequence, however they are spread over partitions.
    An event follows another unless it is the first, so the earliest event so
    far is the only one to hold back.  It is written once an earlier one
    arrives.  Messages may therefore arrive in any order, and the state is one
    event.  It is kept beside ``checkpoint``, under the id of its micro-batch.
    """
    state = f"{checkpoint.rstrip('/')}-earliest"

    def run(batch: DataFrame, batch_id: int) -> None:
        events = decode(batch, keep=["seq"]).where(F.col("seq").isNotNull())
        if batch_id:
            events = events.unionByName(batch.sparkSession.read.schema(events.schema).parquet(f"{state}/batch={batch_id - 1}"))
        events = events.dropDuplicates(["seq"]).persist()
        try:
            head_rows(events, ["seq"], 1).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
            first = events.agg(F.min("seq")).first()[0]
            line = render_line()
            lines = events.where(inside_fence(fence) & (F.col("seq") > F.lit(first))).select(
                F.col("seq").alias("position"), line.alias("line"), line.alias("value")
            )
            if fmt_out == "kafka":
                write_topic(lines, sink, fmt_out, **(sink_options or {}))
            else:
                lines.write.mode("overwrite").format(fmt_out).options(**(sink_options or {})).save(f"{sink}/batch={batch_id}")
        finally:
            events.unpersist()

    messages = follow_positions(spark, source, fmt_in, **(source_options or {}))
    return messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def quarantine_job(
    spark: SparkSession,
    source: str,
    quarantined: str,
    checkpoint: str,
    fmt_in: str = "parquet",
    source_options: dict | None = None,
) -> DataStreamWriter:
    """Malformed messages of a topic, unchanged and with the rule they break, into a table.

    Copies are identical, so only the keys of malformed messages are remembered to tell them.
    """
    bad = quarantine(follow_topic(spark, source, fmt_in, **(source_options or {})), keep=["topic", "partition", "offset", "msg_ts"])
    bad = bad if fmt_in == "kafka" else bad.dropDuplicates(["topic", "partition", "offset"])
    return bad.drop("topic").writeStream.format("parquet").option("path", quarantined).option("checkpointLocation", checkpoint)


def decode_with_quarantine_jobs(
    spark: SparkSession,
    source: str,
    records: str,
    quarantined: str,
    checkpoint: str,
    fmt_in: str = "parquet",
    source_options: dict | None = None,
) -> list[DataStreamWriter]:
    """Two queries over one topic: decoded records to one table, malformed messages to another."""
    messages = _messages_once(spark, source, fmt_in, source_options)
    good = decoded_stream(messages).drop("topic")
    return [
        good.writeStream.format("parquet").option("path", records).option("checkpointLocation", f"{checkpoint}/records"),
        quarantine_job(spark, source, quarantined, f"{checkpoint}/quarantine", fmt_in, source_options),
    ]


def copy_topic_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fmt_in: str = "parquet", starting: str = "earliest",
    source_options: dict | None = None,
) -> DataStreamWriter:
    """Copy a topic into a table, each message once, resumable from its checkpoint.

    A captured folder is taken in micro-batches of bounded size, so that a large one doesn't make large tasks.
    """
    options = dict(source_options or {})
    if fmt_in != "kafka" and "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
    messages = _messages_once(spark, source, fmt_in, options, starting, checkpoint)
    return messages.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)


def hourly_fence_counts_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fence: Fence = LIVE_FENCE, fmt_in: str = "parquet",
    source_options: dict | None = None,
) -> DataStreamWriter:
    """Per UTC hour of msg_ts and node, inside-fence events; late messages still count.

    No watermark: every hour stays open, so late messages update their hour.
    The per (hour, node) counts are the state; each micro-batch rewrites the
    small result table with the complete state (an idempotent overwrite).
    ``hourly_counts`` turns that table into events and distinct nodes per hour.
    """
    messages = _messages_once(spark, source, fmt_in, source_options)
    inside = decoded_stream(messages).where(inside_fence(fence))
    counts = inside.groupBy(F.window("msg_ts", "1 hour").alias("w"), "node_id").agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)


def hourly_counts(per_node: DataFrame) -> DataFrame:
    """Events and distinct non-null nodes per hour from the per (hour, node) count table."""
    return per_node.groupBy("w").agg(F.sum("events").alias("events"), F.count("node_id").alias("nodes")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "nodes"
    )


def watermarked_fence_counts_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fence: Fence = LIVE_FENCE, fmt_in: str = "parquet",
    delay: str = "1 hour", source_options: dict | None = None,
) -> DataStreamWriter:
    """Per UTC hour of msg_ts, inside-fence events with a watermark; later messages are dropped.

    An hour is final once the watermark passes its end and is then appended
    to the table; state for closed hours is released.  Distinct nodes are
    estimated with a mergeable sketch, which streaming state supports.
    """
    messages = follow_topic(spark, source, fmt_in, "earliest", **(source_options or {}))
    inside = decoded_stream(messages).where(inside_fence(fence))
    counts = (
        inside.withWatermark("msg_ts", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .groupBy(F.window("msg_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("node_id").alias("nodes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "nodes")
    )
    return counts.writeStream.outputMode("append").format("parquet").option("path", table).option(
        "checkpointLocation", checkpoint
    )


def node_status_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fmt_in: str = "parquet", source_options: dict | None = None
) -> DataStreamWriter:
    """Keep a node status table: each node's last decoded event and its message count.

    A streaming aggregate per node (state: one row per node) emits the nodes
    that changed in each micro-batch; the batch is merged into the table by
    node_id -- changed nodes replaced, the rest kept -- and the merged table
    is written under the batch id, so a replayed batch rewrites the same
    version instead of counting twice.
    """
    messages = _messages_once(spark, source, fmt_in, source_options)
    events = decoded_stream(messages).where(F.col("node_id").isNotNull())
    last = F.max_by(F.struct("partition", "offset", "msg_ts", "lat", "lon"), F.struct("partition", "offset"))
    status = events.groupBy("node_id").agg(last.alias("last"), F.count(F.lit(1)).alias("messages")).select(
        "node_id", "last.partition", "last.offset", "last.msg_ts", "last.lat", "last.lon", "messages"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        previous = _latest_version(spark_, table, batch_id)
        merged = batch if previous is None else previous.join(batch.select("node_id"), "node_id", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    return status.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)


def _read_if_present(spark: SparkSession, folder: str) -> DataFrame | None:
    # A folder of Parquet sub-folders written by earlier micro-batches, if any exist yet.
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def _latest_version(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    # The newest version written by an earlier batch, if any (partition discovery on version=N).
    versions = _read_if_present(spark, table)
    if versions is None:
        return None
    newest = versions.where(F.col("version") < before).agg(F.max("version")).first()[0]
    return None if newest is None else spark.read.parquet(f"{table}/version={newest}")


def latest_status(spark: SparkSession, table: str) -> DataFrame:
    """The current node status table (the newest version)."""
    current = _latest_version(spark, table, 1 << 62)
    if current is None:
        raise FileNotFoundError(table)
    return current


def numbered_messages_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fmt_in: str = "parquet", echo: bool = True,
    source_options: dict | None = None,
) -> DataStreamWriter:
    """Number messages as they are received, continuing across micro-batches and restarts.

    Within a micro-batch messages are numbered in (partition, offset) order,
    after the total of all earlier batches.  Each batch is written under its
    batch id, with its closing total in a one-row side table, so a replay
    rewrites the same numbers and finding the earlier total reads one row
    per batch, not the messages.  With ``echo`` each value and the running
    count are also printed to the console of the task that reads them.
    """
    messages = _messages_once(spark, source, fmt_in, source_options)
    totals = f"{table}/_totals"

    def number(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        before = _total_before(spark_, totals, batch_id)
        numbered = running_position(batch.select("partition", "offset", "value"), [], ["partition", "offset"], "received")
        numbered = numbered.withColumn("received", F.col("received") + F.lit(before))
        numbered.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        written = spark_.read.parquet(f"{table}/batch={batch_id}")
        closing = written.agg(F.coalesce(F.max("received"), F.lit(before)).alias("total"))
        closing.write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")
        if echo:
            written.select("value", "received").sortWithinPartitions("received").foreach(print_numbered)

    return messages.writeStream.foreachBatch(number).option("checkpointLocation", checkpoint)


def _total_before(spark: SparkSession, totals: str, batch_id: int) -> int:
    # Closing total of the batches before ``batch_id`` (one row per batch).
    earlier = _read_if_present(spark, totals)
    if earlier is None:
        return 0
    return earlier.where(F.col("batch") < batch_id).agg(F.max("total")).first()[0] or 0


def running_count_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, fmt_in: str = "parquet", source_options: dict | None = None
) -> DataStreamWriter:
    """Report the total of distinct messages received so far after every micro-batch.

    A global streaming count (one state row) in complete mode; each
    micro-batch appends (batch_id, messages) to the report table, written
    under its batch id so replays do not repeat it.  Totals never decrease.
    """
    messages = _messages_once(spark, source, fmt_in, source_options)
    total = messages.groupBy().agg(F.count(F.lit(1)).alias("messages"))

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return total.writeStream.outputMode("complete").foreachBatch(report).option("checkpointLocation", checkpoint)


def print_value(row: Row) -> None:
    """One message value on its own line, unchanged."""
    print(row["value"], flush=True)


def print_numbered(row: Row) -> None:
    """One message value, unchanged, and the running count after it."""
    print(f"{row['value']}\nreceived {row['received']}", flush=True)


def echo_job(
    spark: SparkSession, source: str, checkpoint: str, fmt_in: str = "parquet", source_options: dict | None = None
) -> DataStreamWriter:
    """Print every message value of a topic, untruncated, to the console of the task that reads it."""
    messages = _messages_once(spark, source, fmt_in, source_options)
    return messages.select("value").writeStream.foreach(print_value).option("checkpointLocation", checkpoint)


def follow_archives(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The rows of reading archive files as the files land."""
    reader = (
        spark.readStream.schema(READING_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.json(folder)


def archive_ingest_job(
    spark: SparkSession, folder: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Append the rows of reading archive files to a table as the files land, each file once."""
    rows = follow_archives(spark, folder, files_per_batch)
    return rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)


def readings_in_fence_job(
    spark: SparkSession, folder: str, nodes: DataFrame, table: str, checkpoint: str, fence: Fence = LIVE_FENCE,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Place readings by the node registry as their archive files land, and keep those inside ``fence``.

    A reading is placed by the time it was taken, so late ones need no state.
    Each micro-batch is written below ``batch=N`` of ``table``; one that is
    repeated after a failure replaces its own rows.
    """

    def place(batch: DataFrame, batch_id: int) -> None:
        inside = locate_readings(batch, nodes).where(inside_fence(fence))
        inside.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return follow_archives(spark, folder, files_per_batch).writeStream.foreachBatch(place).option("checkpointLocation", checkpoint)
