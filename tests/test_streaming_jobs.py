"""Streaming jobs over several micro-batches and restarts, against batch results."""

from __future__ import annotations

import os

import pytest
from compare import same_rows
from pyspark.sql import functions as F
from test_streaming import _made_up_topic, _write_parts

from fencepost.functions.geometry import LIVE_FENCE, inside_fence
from fencepost.functions.records import decode, quarantine
from fencepost.operators.patterns import distinct_messages
from fencepost.streaming import jobs
from fencepost.streaming.jobs import (
    decode_with_quarantine_jobs,
    hourly_counts,
    hourly_fence_counts_job,
    latest_status,
    node_status_job,
    numbered_messages_job,
    run_until_caught_up,
    running_count_job,
)


@pytest.fixture()
def landed(spark, scratch):
    """A made-up topic landing in four parts; yields (all rows, topic folder, land-next callback)."""
    rows = _made_up_topic(seed=31)
    df, written = _write_parts(spark, rows, os.path.join(scratch, "staging"), 4)
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    pending = list(written)

    def land_next() -> bool:
        if not pending:
            return False
        path = pending.pop(0)
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        return True

    return df, f"{topic}/*/*.parquet", land_next


def test_numbered_follower_counts_one_to_n(spark, scratch, landed):
    df, source, land_next = landed
    table, ck = os.path.join(scratch, "numbered"), os.path.join(scratch, "ck")
    while land_next():
        run_until_caught_up(numbered_messages_job(spark, source, table, ck, echo=False))
    got = spark.read.parquet(table).collect()
    n = df.dropDuplicates(["topic", "partition", "offset"]).count()
    assert sorted(r.received for r in got) == list(range(1, n + 1))
    by_partition = {}
    for r in sorted(got, key=lambda r: r.received):
        by_partition.setdefault(r.partition, []).append(r.offset)
    assert all(offsets == sorted(offsets) for offsets in by_partition.values())


def test_numbered_messages_are_printed_where_they_are_read(spark, scratch, landed, capsys):
    _, source, land_next = landed
    land_next()
    table = os.path.join(scratch, "numbered")
    run_until_caught_up(numbered_messages_job(spark, source, table, os.path.join(scratch, "ck")))
    assert "received" not in capsys.readouterr().out
    jobs.print_numbered(spark.read.parquet(table).where("received = 1").first())
    assert capsys.readouterr().out.endswith("\nreceived 1\n")


def test_running_count_never_decreases(spark, scratch, landed):
    df, source, land_next = landed
    table, ck = os.path.join(scratch, "report"), os.path.join(scratch, "ck")
    while land_next():
        run_until_caught_up(running_count_job(spark, source, table, ck))
    report = sorted((r.batch_id, r.messages) for r in spark.read.parquet(table).collect())
    totals = [m for _, m in report]
    assert totals == sorted(totals) and totals[-1] == df.dropDuplicates(["topic", "partition", "offset"]).count()


def test_hourly_counts_and_status_match_batch(spark, scratch, landed):
    df, source, land_next = landed
    counts, status = os.path.join(scratch, "counts"), os.path.join(scratch, "status")
    while land_next():
        run_until_caught_up(hourly_fence_counts_job(spark, source, counts, os.path.join(scratch, "ck1")))
        run_until_caught_up(node_status_job(spark, source, status, os.path.join(scratch, "ck2")))
    events = distinct_messages(decode(df, keep=["topic", "partition", "offset", "msg_ts"]))
    inside = events.where(inside_fence(LIVE_FENCE))
    expect = inside.groupBy(F.window("msg_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("node_id").alias("nodes")
    ).select("w.start", "w.end", "events", "nodes")
    ok, msg = same_rows(hourly_counts(spark.read.parquet(counts)).collect(), expect.collect())
    assert ok, msg
    last = events.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(
        F.max_by(F.struct("partition", "offset", "msg_ts", "lat", "lon"), F.struct("partition", "offset")).alias("l"),
        F.count(F.lit(1)).alias("messages"),
    ).select("node_id", "l.*", "messages")
    cols = ["node_id", "partition", "offset", "msg_ts", "lat", "lon", "messages"]
    ok, msg = same_rows(latest_status(spark, status).select(*cols).collect(), last.select(*cols).collect())
    assert ok, msg


def test_decode_and_quarantine_split_every_message_once(spark, scratch, landed):
    df, source, land_next = landed
    records, bad = os.path.join(scratch, "records"), os.path.join(scratch, "bad")
    while land_next():
        for writer in decode_with_quarantine_jobs(spark, source, records, bad, os.path.join(scratch, "ck")):
            run_until_caught_up(writer)
    msgs = df.dropDuplicates(["topic", "partition", "offset"])
    ok, msg = same_rows(
        spark.read.parquet(records).drop("topic").collect(),
        decode(msgs, keep=["partition", "offset", "msg_ts"]).collect(),
    )
    assert ok, msg
    ok, msg = same_rows(spark.read.parquet(bad).collect(), quarantine(msgs, keep=["partition", "offset", "msg_ts"]).collect())
    assert ok, msg


def test_pattern_lines_set_malformed_messages_aside_once(spark, scratch, landed):
    df, source, land_next = landed
    lines, bad, ck = os.path.join(scratch, "lines"), os.path.join(scratch, "bad"), os.path.join(scratch, "ck")

    def run():
        run_until_caught_up(jobs.pattern_lines_job(spark, source, lines, ck, jobs.geofence_next_stream(), quarantined=bad))

    while land_next():
        run()
    # The newest messages of every partition arrive once more.
    df.where(F.col("offset") > 60).write.parquet(os.path.join(scratch, "topic", "again"))
    run()
    msgs = df.dropDuplicates(["topic", "partition", "offset"])
    expect = quarantine(msgs, keep=["partition", "offset", "msg_ts"])
    ok, msg = same_rows(spark.read.parquet(bad).drop("batch").collect(), expect.collect())
    assert ok, msg
