"""Message topics: read, follow and write message values.

In production the topic is Kafka (``fmt="kafka"``, options such as
``kafka.bootstrap.servers`` and ``subscribe`` / ``topic``).  A captured
topic -- a folder of Parquet files with topic, partition, offset, msg_ts and
value -- reads and writes through the same functions with ``fmt="parquet"``,
which is how the jobs run without a broker.  Either way the jobs see the
same columns: topic, partition, offset, msg_ts, value (text).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fencepost.functions.records import cell_texts, message_value
from fencepost.operators.sequence import running_position

CAPTURE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
    ]
)
MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_ts", "value"]


def _normalise_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every message of a topic as a bounded table (earliest to latest)."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").options(**options)
        return _normalise_kafka(reader.load())
    return spark.read.schema(CAPTURE_SCHEMA).format(fmt).options(**options).load(source).select(*MESSAGE_COLUMNS)


def follow_topic(
    spark: SparkSession, source: str, fmt: str = "parquet", starting: str = "earliest", checkpoint: str | None = None, **options
) -> DataFrame:
    """The topic as an unbounded stream.

    ``starting="earliest"`` reads from the start on the first run; after that
    the query's checkpoint decides where to resume.  ``starting="latest"``
    follows only messages that arrive after the first start: Kafka does this
    itself; for a captured folder the offsets present at the first start are
    saved beside ``checkpoint`` (one row per partition) and only later offsets
    pass, also those that arrive while the query is stopped.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting).options(**options)
        return _normalise_kafka(reader.load())
    stream = spark.readStream.schema(CAPTURE_SCHEMA).format(fmt).options(**options).load(source)
    stream = stream.select(*MESSAGE_COLUMNS)
    if starting == "latest":
        if checkpoint is None:
            raise ValueError('starting="latest" on a captured folder needs the checkpoint that keeps its start')
        ends = _start_offsets(spark, source, fmt, f"{checkpoint.rstrip('/')}-start", options)
        stream = stream.join(F.broadcast(ends), ["topic", "partition"], "left").where(
            F.col("_start_end").isNull() | (F.col("offset") > F.col("_start_end"))
        ).drop("_start_end")
    return stream


def follow_positions(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """A published table as an unbounded stream from its start: ``seq``, each message's position, and ``value``.

    ``publish`` sends the position as a header, as parallel writers don't keep
    order and a topic with several partitions has none.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").option("includeHeaders", "true")
        return positions_from_headers(reader.options(**options).load())
    return spark.readStream.schema("seq bigint, value string").format(fmt).options(**options).load(source)


def positions_from_headers(messages: DataFrame) -> DataFrame:
    """``seq`` and ``value`` of Kafka messages that carry their position as a header; null without one."""
    position = F.get(F.filter("headers", lambda h: h["key"] == "seq"), F.lit(0))["value"]
    return messages.select(position.cast("string").cast("bigint").alias("seq"), F.col("value").cast("string").alias("value"))


def _start_offsets(spark: SparkSession, source: str, fmt: str, saved: str, options: dict) -> DataFrame:
    # The last offset of each partition when the query first started: one row per topic partition.
    schema = "topic string, partition int, _start_end bigint"
    try:
        return spark.read.schema(schema).parquet(saved)
    except AnalysisException:
        present = spark.read.schema(CAPTURE_SCHEMA).format(fmt).options(**options).load(source)
        present.groupBy("topic", "partition").agg(F.max("offset").alias("_start_end")).write.parquet(saved)
        return spark.read.schema(schema).parquet(saved)


def message_frame(value: Column, key: Column | None = None, headers: dict[str, Column] | None = None) -> list[Column]:
    """Columns of an outgoing message: value text, optional key and headers."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if headers:
        cols.append(
            F.array(
                *[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value")) for k, v in headers.items()]
            ).alias("headers")
        )
    return cols


def publish_table(
    df: DataFrame, target: str, order_by: list[str], fmt: str = "parquet", columns: list[str] | None = None, **options
) -> None:
    """Publish every row of a table as one message, in ``order_by`` order.

    The value is the row encoded as a message (cells joined by commas, missing
    as nan, JSON-quoted).  Parallel writers do not keep order, so each message
    carries ``seq``, its 1-based position, as a header (and column).
    """
    numbered = running_position(df, [], list(order_by), "seq")
    value = message_value(cell_texts(numbered, list(columns or df.columns)))
    write_topic(numbered.select(*message_frame(value, headers={"seq": F.col("seq")}), "seq"), target, fmt, **options)


def write_topic(df: DataFrame, target: str, fmt: str = "parquet", **options) -> None:
    """Write message rows (``value`` and optional key, headers, extra columns) to a topic.

    Kafka gets value, key and headers; a message folder keeps every column.
    """
    if fmt == "kafka":
        keep = [c for c in ("key", "value", "headers") if c in df.columns]
        df.select(*keep).write.format("kafka").option("topic", target).options(**options).save()
        return
    df.write.mode("append").format(fmt).options(**options).save(target)
