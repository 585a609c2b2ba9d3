"""Generic operators: event filters, prefixes, publishing, record counts, decode modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fencepost.functions.geometry import LIVE_FENCE, Fence, circle, inside_fence
from fencepost.functions.records import decode, encode_messages
from fencepost.operators.patterns import filter_events, filter_geofence
from fencepost.operators.sequence import head_rows
from fencepost.plans.files import count_records
from fencepost.sources.topic import publish_table, read_topic


@pytest.fixture()
def points(spark):
    # Made-up positions around the live fence.
    rows = [(1, 41.79, -87.60), (2, 41.89, -87.60), (3, 41.79, -87.70), (4, None, None), (5, 42.5, -88.5)]
    return spark.createDataFrame(rows, "id int, lat double, lon double")


def test_filter_geofence_points_and_footprints(points):
    fence = LIVE_FENCE.column()
    assert sorted(r.id for r in filter_geofence(points, fence).collect()) == [1, 3]
    wide = filter_geofence(points, fence, circle("lat", "lon", 20000.0))
    assert sorted(r.id for r in wide.collect()) == [1, 2, 3]
    same = filter_events(points, lambda e: inside_fence(LIVE_FENCE, e("lat"), e("lon")))
    assert sorted(r.id for r in same.collect()) == [1, 3]
    swapped = filter_events(points, lambda e: inside_fence(Fence.swapped(LIVE_FENCE), e("lat"), e("lon")))
    assert sorted(r.id for r in swapped.collect()) == [1, 2]


def test_head_rows_is_an_ordered_prefix(spark):
    df = spark.createDataFrame([(i % 7, None if i % 5 == 0 else i) for i in range(50)], "a int, b int")
    got = [(r.a, r.b) for r in head_rows(df, ["a", "b"], 6).collect()]
    expect = sorted(((r.a, r.b) for r in df.collect()), key=lambda t: (t[0], -1 if t[1] is None else t[1]))[:6]
    assert got == expect


def test_publish_table_numbers_rows_in_order(spark, scratch):
    df = spark.createDataFrame([(3, "c", 1.5), (1, "a", None), (2, 'b"q', 1e-5)], "k int, s string, x double")
    target = os.path.join(scratch, "topic")
    publish_table(df, target, ["k"])
    got = sorted((r.seq, r.value) for r in spark.read.parquet(target).collect())
    assert got == [(1, '"1,a,nan"'), (2, '"2,b\\"q,0.00001"'), (3, '"3,c,1.5"')]
    encoded = sorted(r.value for r in encode_messages(df, ["s", "x"]).collect())
    assert encoded == ['"a,nan"', '"b\\"q,0.00001"', '"c,1.5"']


def test_count_records_per_file(spark, scratch):
    for i in range(3):
        spark.range(i + 1).coalesce(1).write.parquet(os.path.join(scratch, "t", f"f{i}"))
    df = spark.read.parquet(os.path.join(scratch, "t", "*"))
    counts = {r.file: r.records for r in count_records(df).collect()}
    assert counts[None] == 6 and sorted(v for k, v in counts.items() if k) == [1, 2, 3]


def test_decode_fail_mode_stops_on_malformed(spark):
    # Made-up messages: one well-formed, one with only two fields.
    good = '"00aa,demo,007,1 Test St,41.8,-87.6,unit,2020/01/02 00:00:00,nan"'
    df = spark.createDataFrame([(0, good), (1, "a,b")], "offset int, value string")
    assert decode(df.where(F.col("offset") == 0), on_error="fail").count() == 1
    with pytest.raises(Exception, match="malformed node message"):
        decode(df, on_error="fail").collect()
    assert decode(df, on_error="drop").count() == 1


def test_read_topic_from_a_captured_folder(spark, small):
    msgs = read_topic(spark, f"{small}/node_messages.parquet")
    assert msgs.columns == ["topic", "partition", "offset", "msg_ts", "value"]
    assert msgs.count() == spark.read.parquet(f"{small}/node_messages.parquet").count()
