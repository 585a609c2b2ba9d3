"""Overstay alerts on a stream, in several parts and across restarts, against plain SQL over the whole topic."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
from compare import same_rows

from fencepost.plans.messages_sql import STREAM_FENCE_OVERSTAYS
from fencepost.plans.streams import stream_fence_overstays
from fencepost.sources.topic import CAPTURE_SCHEMA
from fencepost.streaming.state import fitted_shuffles


def made_up_messages() -> list[tuple]:
    """Nodes that move in and out of the fence, with late messages, copies and long silences; made up for the test."""
    chance, rows = random.Random(5), []
    for partition in (0, 1):
        time = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
        for offset in range(0, 600, 2):
            time += dt.timedelta(seconds=chance.choice((0, 60, 600, 1800)))
            late = dt.timedelta(seconds=chance.choice((0, 0, 0, 5000)))
            lat = 41.79 if chance.random() < 0.85 else 45.0
            value = f'"n{chance.randrange(5)},p,v,a,{lat},-87.6,d,s,e"' if chance.random() < 0.95 else "broken"
            rows += [(partition, offset, time - late, value, "t")] * chance.choice((1, 1, 2))
    return rows


def test_alerts_do_not_depend_on_micro_batches_or_restarts(spark, scratch):
    rows, landing = made_up_messages(), os.path.join(scratch, "topic")
    whole = os.path.join(scratch, "whole.parquet")
    spark.createDataFrame(rows, CAPTURE_SCHEMA).toPandas().to_parquet(whole)
    for part in range(3):
        # Every start takes what has landed since the last one.
        now = [r for r in rows if part * 200 <= r[1] < (part + 1) * 200]
        spark.createDataFrame(now, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = stream_fence_overstays(spark, "", source=landing, work=os.path.join(scratch, "work"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW node_messages AS SELECT * REPLACE (CAST(msg_ts AS TIMESTAMPTZ) AS msg_ts) FROM '{whole}'")
    expected = con.execute(STREAM_FENCE_OVERSTAYS).fetchall()
    ok, message = same_rows(got.collect(), expected)
    assert ok, message
    assert len(expected) > 5


def test_shuffles_fit_the_rows_of_a_micro_batch(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with fitted_shuffles(spark.range(100)):
        assert spark.conf.get(name) == "1"
    with fitted_shuffles(spark.range(10_000_000)):
        assert spark.conf.get(name) == "40"
    assert spark.conf.get(name) == before
