"""Captured topics whose files land in any order lose no message and repeat none."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F
from test_streaming import _made_up_topic, _write_parts

from fencepost.functions.geometry import LIVE_FENCE, inside_fence
from fencepost.functions.records import decode
from fencepost.session import each_batch
from fencepost.streaming import jobs
from fencepost.streaming.jobs import copy_topic_job, hourly_fence_counts_job, run_until_caught_up, running_count_job

KEY = ["topic", "partition", "offset"]


def _landed_by_hash(spark, scratch):
    df, _ = _write_parts(spark, _made_up_topic(seed=5), os.path.join(scratch, "staging"), 1)
    topic = os.path.join(scratch, "topic")

    def land(part: int) -> None:
        df.where(F.pmod(F.hash("offset"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(topic)

    return df, topic, land


def test_copy_and_counts_keep_messages_of_low_offsets_that_land_late(spark, scratch):
    df, topic, land = _landed_by_hash(spark, scratch)
    for part in range(4):
        land(part)
        run_until_caught_up(copy_topic_job(spark, topic, f"{scratch}/table", f"{scratch}/ck"))
        run_until_caught_up(running_count_job(spark, topic, f"{scratch}/totals", f"{scratch}/ck-count"))
        run_until_caught_up(hourly_fence_counts_job(spark, topic, f"{scratch}/hours", f"{scratch}/ck-hours"))
    expect = df.dropDuplicates(KEY)
    got = spark.read.parquet(f"{scratch}/table")
    assert sorted(map(tuple, got.select(KEY).collect())) == sorted(map(tuple, expect.select(KEY).collect()))
    assert spark.read.parquet(f"{scratch}/totals").agg(F.max("messages")).first()[0] == expect.count()
    inside = decode(expect, keep=[*KEY, "msg_ts"]).where(inside_fence(LIVE_FENCE)).count()
    assert spark.read.parquet(f"{scratch}/hours").agg(F.sum("events")).first()[0] == inside


def test_a_follower_of_new_messages_keeps_those_that_arrive_while_it_is_stopped(spark, scratch):
    df, topic, _ = _landed_by_hash(spark, scratch)
    last = df.agg(F.max("offset")).first()[0]
    for part in range(3):
        low, high = last * part // 3, last * (part + 1) // 3
        df.where((F.col("offset") > low - (part == 0)) & (F.col("offset") <= high)).write.mode("append").parquet(topic)
        run_until_caught_up(copy_topic_job(spark, topic, f"{scratch}/new", f"{scratch}/ck-new", starting="latest"))
    firsts = df.where(F.col("offset") <= last // 3).groupBy("topic", "partition").agg(F.max("offset").alias("seen"))
    expect = df.join(firsts, ["topic", "partition"], "left").where("seen is null or offset > seen").dropDuplicates(KEY)
    assert spark.read.parquet(f"{scratch}/new").count() == expect.count() > 0


def test_queries_on_a_micro_batch_fit_their_tasks_to_the_data(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/in")
    seen = []

    def run(batch, _batch_id):
        batch.groupBy("id").count().write.parquet(f"{scratch}/out")
        seen.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    rows = spark.readStream.schema("id long").parquet(f"{scratch}/in")
    run_until_caught_up(rows.writeStream.foreachBatch(each_batch(run)).option("checkpointLocation", f"{scratch}/state"))
    assert seen == ["true"]
    assert len(glob.glob(f"{scratch}/out/*.parquet")) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_large_capture_is_copied_in_several_micro_batches(spark, scratch, monkeypatch):
    df, topic, land = _landed_by_hash(spark, scratch)
    for part in range(3):
        land(part)
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    query = run_until_caught_up(copy_topic_job(spark, topic, f"{scratch}/table", f"{scratch}/ck"))
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 3
    expect = df.where(F.pmod(F.hash("offset"), F.lit(4)) < 3).dropDuplicates(KEY)
    assert spark.read.parquet(f"{scratch}/table").count() == expect.count()
