"""Online periods on a stream whose files land in any order, against plain SQL over the whole topic."""

from __future__ import annotations

import os

import duckdb
from compare import same_rows
from test_overstays import made_up_messages

from fencepost.plans.messages_sql import STREAM_ONLINE_PERIODS
from fencepost.plans.streams import stream_online_periods
from fencepost.sources.topic import CAPTURE_SCHEMA


def test_late_messages_extend_and_join_periods(spark, scratch):
    rows, landing = made_up_messages(), os.path.join(scratch, "topic")
    whole = os.path.join(scratch, "whole.parquet")
    spark.createDataFrame(rows, CAPTURE_SCHEMA).toPandas().to_parquet(whole)
    for part in (2, 0, 1):
        # Copies of a message land in different parts, too.
        now = [r for k, r in enumerate(rows) if k % 3 == part]
        spark.createDataFrame(now, CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = stream_online_periods(spark, "", source=landing, work=os.path.join(scratch, "work"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW node_messages AS SELECT * REPLACE (CAST(msg_ts AS TIMESTAMPTZ) AS msg_ts) FROM '{whole}'")
    expected = con.execute(STREAM_ONLINE_PERIODS).fetchall()
    ok, message = same_rows(got.collect(), expected)
    assert ok, message
    assert len(expected) > 20
