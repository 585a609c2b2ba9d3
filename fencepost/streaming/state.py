"""State of streaming patterns: the last events of every sequence.

A pattern looks back a fixed number of events.  So each micro-batch runs
through the batch operators, with the last events of the micro-batches before
it put in front.  Everything stays in DataFrame operators, and a busy
partition or node is cut into buckets as in batch.

Matches and last events are written under the id of their micro-batch.  One
that is repeated after a failure reads the same last events and replaces its
own rows, so nothing is lost or doubled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampType

from fencepost.functions.records import NODE_FIELDS, decode
from fencepost.operators.patterns import MESSAGE_KEY, SEQUENCES, sequence_input
from fencepost.operators.sequence import tasks_for
from fencepost.session import each_batch, setting, stored
from fencepost.sources.topic import write_topic

#: Tells the events of the current micro-batch from those carried over.
NEW = "is_new"

#: Rows that make a task of its own worth while.
LEAST_TASK_ROWS = 25_000


@dataclass(frozen=True)
class StreamPattern:
    """A batch operator for streams: it looks back ``k`` events in sequences of kind ``by``.

    ``match`` gets events with the column ``is_new`` and returns its matches
    with that column of the event that completes each.
    """

    match: Callable[[DataFrame], DataFrame]
    by: str = "partition"
    k: int = 1


def last_events(events: DataFrame, by: str, k: int) -> DataFrame:
    """The last ``k`` events of every sequence, copies counted once.

    Only keys are put in order, and each task first keeps only its own last
    ones; a single last one is a plain maximum.  The events themselves are
    compared with where those begin.
    """
    key, order = SEQUENCES[by]
    if k == 1:
        begin = events.groupBy(*key).agg(F.max(F.struct(*order)).alias("_from"))
    else:
        latest = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order])
        keys = events.select(*key, F.struct(*order).alias("_from"), F.dense_rank().over(latest).alias("_rank")).where(F.col("_rank") <= k)
        begin = keys.groupBy(*key).agg(F.min("_from").alias("_from"))
    return events.join(begin, key).where(F.struct(*order) >= F.col("_from")).select(*events.columns).distinct()


def beyond(events: DataFrame, seen: DataFrame, by: str) -> DataFrame:
    """``events`` that come after those of their sequence in ``seen``; the others are copies or replays."""
    key, order = SEQUENCES[by]
    last = seen.groupBy(*key).agg(F.max(F.struct(*order)).alias("_last"))
    later = F.col("_last").isNull() | (F.struct(*order) > F.col("_last"))
    return events.join(last, key, "left").where(later).select(*events.columns)


@contextmanager
def fitted_shuffles(events: DataFrame) -> Iterator[None]:
    """Shuffle over as many tasks as ``events``, a stored table, are worth.

    Most micro-batches are small, and each task costs time and writes a file.
    """
    n = events.count()
    with setting(events.sparkSession, "spark.sql.shuffle.partitions", min(tasks_for(events, n), 1 + n // LEAST_TASK_ROWS)):
        yield


def set_aside(bad: DataFrame, table: str, state: str, batch_id: int) -> None:
    """Write the malformed messages of a micro-batch below ``batch=N`` of ``table``, each once.

    Partitions arrive in order, so ``state`` holds the last offset set aside of each.
    """
    bad, last = bad.dropDuplicates(MESSAGE_KEY), bad.select(*MESSAGE_KEY)
    if batch_id:
        known = bad.sparkSession.read.schema(last.schema).parquet(f"{state}/batch={batch_id - 1}")
        bad, last = beyond(bad, known, "partition"), last.unionByName(known)
    bad.drop("topic").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    last.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")


def pattern_job(
    messages: DataFrame, pattern: StreamPattern, columns: Sequence[str | Column], sink: str, checkpoint: str,
    fmt: str = "parquet", fields: Sequence[str] = ("msg_ts", *NODE_FIELDS), quarantined: str | None = None, **options,
) -> DataStreamWriter:
    """Write ``columns`` of the matches of ``pattern`` on streamed messages to a topic or folder.

    Each sequence must arrive in order, as a topic partition does.  A folder
    gets every match once, below ``batch=N``; a Kafka topic may get a match
    again after a failure.  The last events are kept beside ``checkpoint``.
    Copies of a message are left to ``pattern``, which drops them where it
    groups events anyway.  ``fields`` names those that ``pattern`` and
    ``columns`` read, besides the message key.  Malformed messages go to the
    table ``quarantined``, if given, out of the same pass over the messages.
    """
    state = f"{checkpoint.rstrip('/')}-events"
    marks = ["value", "reason"] if quarantined else []
    kept = dict.fromkeys([*MESSAGE_KEY, *(["msg_ts"] if quarantined else []), *(["node_id"] if pattern.by == "node" else []), *fields])

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decode(batch, keep=[*MESSAGE_KEY, "msg_ts"], on_error="mark" if quarantined else "drop").select(*kept, *marks)
        if batch_id:
            seen = spark.read.schema(rows.drop(*marks).schema).parquet(f"{state}/batch={batch_id - 1}").withColumn(NEW, F.lit(False))
            rows = beyond(rows, seen, pattern.by).withColumn(NEW, F.lit(True)).unionByName(seen, allowMissingColumns=True)
        else:
            rows = rows.withColumn(NEW, F.lit(True))
        # Written rather than cached: steps that run side by side would each decode the messages.
        rows = stored(rows, "micro-batch")
        if quarantined:
            bad = rows.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "msg_ts", *marks)
            set_aside(bad, quarantined, f"{checkpoint.rstrip('/')}-malformed", batch_id)
            rows = rows.where(F.col("reason").isNull()).drop(*marks)
        events = sequence_input(rows, pattern.by)
        with fitted_shuffles(events):
            matches = pattern.match(events).where(NEW).select(*columns)
            if fmt == "kafka":
                write_topic(matches, sink, fmt, **options)
            else:
                matches.write.mode("overwrite").format(fmt).options(**options).save(f"{sink}/batch={batch_id}")
            last_events(events.drop(NEW), pattern.by, pattern.k).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    return messages.writeStream.foreachBatch(each_batch(run)).option("checkpointLocation", checkpoint)


#: Offsets of a topic partition whose arrival is remembered in one bitmap.
BLOCK_BITS = 16


def _unseen(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first copy of each message of one block of offsets; ``state`` holds the block's compressed bitmap."""
    bitmap = zlib.decompress(state.get[0]) if state.exists else bytes(1 << BLOCK_BITS - 3)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    for part in parts:
        at = part["_bit"].to_numpy()
        new = ~seen[at] & ~part["_bit"].duplicated().to_numpy()
        seen[at] = True
        yield part.loc[new].drop(columns="_bit")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def stream_distinct_messages(sdf: DataFrame) -> DataFrame:
    """Streamed messages of a captured folder, each (topic, partition, offset) once.

    Files of a capture may arrive in any order, so a message is dropped only
    if its own offset was seen before, never for being low.  The state is one
    bit per offset, and next to nothing for blocks that are complete.  Blocks
    of a busy partition are spread over the tasks.  A missing offset counts
    as one more offset of its partition.  A live topic delivers each offset
    once per query and needs no such step.
    """
    # Whole numbers and times cross to Python as text: pandas would turn columns with nulls into floats.
    times = {f.name for f in sdf.schema if isinstance(f.dataType, TimestampType)}
    texts = [(F.unix_micros(c) if c in times else F.col(c)).cast("string").alias(c) for c in sdf.columns]
    offset = F.coalesce(F.col("offset"), F.lit(-1))
    rows = sdf.select(
        *texts,
        F.shiftright(offset, BLOCK_BITS).alias("_block"),
        offset.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int").alias("_bit"),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
    )
    names = sdf.columns
    schema = ", ".join(f"`{c}` string" for c in names)
    first = rows.groupBy("_topic", "_partition", "_block").applyInPandasWithState(
        lambda key, parts, state: _unseen(key, (p[[*names, "_bit"]] for p in parts), state),
        schema, "seen binary", "append", GroupStateTimeout.NoTimeout,
    )
    return first.select(
        *[(F.timestamp_micros(F.col(f.name).cast("long")) if f.name in times else F.col(f.name).cast(f.dataType)).alias(f.name) for f in sdf.schema]
    )
