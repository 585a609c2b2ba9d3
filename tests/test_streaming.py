"""Streaming jobs equal the batch jobs for any split into micro-batches and across restarts."""

from __future__ import annotations

import os
import random

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from fencepost.functions.records import decode
from fencepost.plans.messages import geofence_next
from fencepost.sources.topic import CAPTURE_SCHEMA
from fencepost.streaming.jobs import (
    copy_topic_job,
    footprint_prev_stream,
    geofence_next_stream,
    run_until_caught_up,
)
from fencepost.sources.topic import follow_topic
from fencepost.streaming.state import pattern_job


def _value(node, lat, lon):
    return f'"{node},demo,007,1 Test St,{lat},{lon},unit (S),2020/01/02 00:00:00,nan"'


def _made_up_topic(n=300, seed=3):
    # Made-up node messages: three partitions, a few malformed values and stored copies.
    # As on the real topic, each node sends on one partition only.
    random.seed(seed)
    rows = []
    for p in range(3):
        for off in range(n // 3):
            node = random.choice([f"n{p}a", f"n{p}b"])
            lat = round(random.uniform(41.70, 41.88), 5)
            lon = round(random.uniform(-87.72, -87.48), 5)
            value = _value(node, lat, lon) if random.random() > 0.05 else "bad,value"
            rows.append(("topic", p, off, None, value))
            if random.random() < 0.03:
                rows.append(("topic", p, off, None, value))
    return rows


def _write_parts(spark, rows, folder, parts):
    # Each part holds a later offset range of every partition, so each partition arrives in order.
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_ts timestamp, value string")
    df = df.withColumn("msg_ts", F.timestamp_seconds(F.col("offset") * 60))
    bounds = sorted(random.sample(range(1, 100), parts - 1))
    edges = [0, *bounds, 10**9]
    written = []
    for i in range(parts):
        part = df.where((F.col("offset") >= edges[i]) & (F.col("offset") < edges[i + 1]))
        path = os.path.join(folder, f"part-{i:02d}")
        part.select(*[f.name for f in CAPTURE_SCHEMA.fields]).write.parquet(path)
        written.append(path)
    return df, written


@pytest.mark.parametrize("parts", [1, 3])
def test_live_pattern_stream_equals_batch_across_restarts(spark, scratch, parts):
    rows = _made_up_topic()
    staging = os.path.join(scratch, "staging")
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    df, written = _write_parts(spark, rows, staging, parts)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        messages = follow_topic(spark, f"{topic}/*/*.parquet")
        run_until_caught_up(pattern_job(messages, geofence_next_stream(), ["partition", "offset"], out, ck))
    got = spark.read.parquet(out).drop("batch").collect()
    batch = geofence_next(decode(df, keep=["topic", "partition", "offset", "msg_ts"])).select("partition", "offset")
    ok, msg = same_rows(got, batch.collect())
    assert ok, msg


def test_footprint_stream_by_node_equals_batch(spark, scratch):
    from fencepost.operators.patterns import footprint_hits

    rows = _made_up_topic(seed=11)
    topic = os.path.join(scratch, "topic")
    df, written = _write_parts(spark, rows, os.path.join(scratch, "staging"), 4)
    os.makedirs(topic)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        messages = follow_topic(spark, f"{topic}/*/*.parquet")
        columns = ["partition", "offset", F.col("prev1.offset").alias("prev_offset")]
        run_until_caught_up(pattern_job(messages, footprint_prev_stream(by="node"), columns, out, ck))
    events = decode(df, keep=["topic", "partition", "offset", "msg_ts"])
    batch = footprint_hits(events, 1, "node", 20000.0).where(F.col("hits") == 1)
    ok, msg = same_rows(spark.read.parquet(out).drop("batch").collect(), batch.select("partition", "offset", "prev1.offset").collect())
    assert ok, msg


def test_copy_lands_every_message_once(spark, scratch):
    rows = _made_up_topic(seed=5)
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    df, written = _write_parts(spark, rows, os.path.join(scratch, "staging"), 3)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        run_until_caught_up(copy_topic_job(spark, f"{topic}/*/*.parquet", table, ck))
        run_until_caught_up(copy_topic_job(spark, f"{topic}/*/*.parquet", table, ck))
    got = spark.read.parquet(table).select("topic", "partition", "offset", "value").collect()
    expect = df.dropDuplicates(["topic", "partition", "offset"]).select("topic", "partition", "offset", "value").collect()
    ok, msg = same_rows(got, expect)
    assert ok, msg


@pytest.mark.parametrize("k,n", [(3, 1), (3, 2), (3, 3), (2, 1)])
def test_footprint_k_predecessors_stream_equals_batch(spark, scratch, k, n):
    from fencepost.operators.patterns import footprint_hits
    from fencepost.streaming.jobs import footprint_hits_stream

    rows = _made_up_topic(seed=17)
    topic = os.path.join(scratch, "topic")
    df, written = _write_parts(spark, rows, os.path.join(scratch, "staging"), 4)
    os.makedirs(topic)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        messages = follow_topic(spark, f"{topic}/*/*.parquet")
        run_until_caught_up(pattern_job(messages, footprint_hits_stream(k, n), ["partition", "offset", "hits"], out, ck))
    events = decode(df, keep=["topic", "partition", "offset", "msg_ts"])
    batch = footprint_hits(events, k, "partition", 20000.0).where(F.col("hits") >= n).select("partition", "offset", "hits")
    ok, msg = same_rows(spark.read.parquet(out).drop("batch").collect(), batch.collect())
    assert ok, msg


def test_stream_pattern_next_equals_batch(spark, scratch):
    from fencepost.functions.geometry import LIVE_FENCE, inside_fence
    from fencepost.operators.patterns import pattern_next
    from fencepost.streaming.jobs import stream_pattern_next

    stages = [
        ("a", lambda e: ~inside_fence(LIVE_FENCE, e("lat"), e("lon"))),
        ("b", lambda e: F.lit(True)),
        ("c", lambda e: inside_fence(LIVE_FENCE, e("lat"), e("lon"))),
    ]
    rows = _made_up_topic(seed=23)
    topic = os.path.join(scratch, "topic")
    df, written = _write_parts(spark, rows, os.path.join(scratch, "staging"), 3)
    os.makedirs(topic)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        pattern = stream_pattern_next(stages, "partition", ["node_id", "lat", "lon"])
        columns = [F.col("a.offset").alias("a"), F.col("b.offset").alias("b"), F.col("c.offset").alias("c"), "c.partition"]
        run_until_caught_up(pattern_job(follow_topic(spark, f"{topic}/*/*.parquet"), pattern, columns, out, ck))
    events = decode(df, keep=["topic", "partition", "offset", "msg_ts"])
    batch = pattern_next(events, stages, "partition", ["node_id", "lat", "lon"]).select(
        F.col("a.offset").alias("a"), F.col("b.offset").alias("b"), F.col("c.offset").alias("c"), "c.partition"
    )
    ok, msg = same_rows(spark.read.parquet(out).drop("batch").collect(), batch.collect())
    assert ok, msg


def test_a_repeated_micro_batch_replaces_its_own_matches(spark, scratch):
    df, written = _write_parts(spark, _made_up_topic(seed=29), os.path.join(scratch, "staging"), 3)
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        messages = follow_topic(spark, f"{topic}/*/*.parquet")
        run_until_caught_up(pattern_job(messages, geofence_next_stream(by="node"), ["partition", "offset"], out, ck))

    for path in written:
        os.rename(path, os.path.join(topic, os.path.basename(path)))
        run()
        # As after a failure between the write and its commit: the last micro-batch runs again.
        last = max((name for name in os.listdir(f"{ck}/commits") if name.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(f"{ck}/commits/{name}")
        run()
    batch = geofence_next(decode(df, keep=["topic", "partition", "offset", "msg_ts"]), by="node").select("partition", "offset")
    ok, msg = same_rows(spark.read.parquet(out).drop("batch").collect(), batch.collect())
    assert ok, msg


def test_a_small_micro_batch_is_matched_by_one_task(spark, scratch):
    _, written = _write_parts(spark, _made_up_topic(seed=37), os.path.join(scratch, "staging"), 1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    job = pattern_job(follow_topic(spark, written[0]), geofence_next_stream(), ["partition", "offset"], out, ck, fields=["lat", "lon"])
    run_until_caught_up(job)
    assert len([name for name in os.listdir(f"{out}/batch=0") if name.endswith(".parquet")]) == 1
    assert spark.read.parquet(out).count() > 100
