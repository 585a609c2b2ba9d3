"""The nine-event sequence: fence filter, live pattern and footprint patterns.

Events are made up for the test.  Expected sequence numbers follow the
planar intersection test in degrees with the boundary included.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fencepost.functions.geometry import LIVE_FENCE, Fence, geom, inside_fence, intersects, point
from fencepost.operators.patterns import footprint_hits, match_select, pattern_next
from fencepost.plans.messages import geofence_next

EVENTS = [
    (0, "a", 41.79, -87.60),
    (1, "a", 41.80, -87.60),
    (2, "b", 41.80, -87.60),
    (3, "a", 41.89, -87.60),
    (4, "b", 41.79, -87.70),
    (5, "a", 41.96, -87.60),
    (6, "b", 42.50, -88.50),
    (7, "b", 41.78, -87.59),
    (8, "a", 41.86, -87.70),
]


@pytest.fixture()
def events(spark):
    rows = [("t", 0, seq, k, lat, lon) for seq, k, lat, lon in EVENTS]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, node_id string, lat double, lon double")
    for c in ["project_id", "vsn", "address", "description", "start_timestamp", "end_timestamp"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("msg_ts", F.current_timestamp())


def _offsets(df) -> list[int]:
    return sorted(r.offset for r in df.select("offset").collect())


def test_fence_filter(events):
    assert _offsets(events.where(inside_fence(LIVE_FENCE))) == [0, 1, 2, 4, 7]


def test_live_pattern_unkeyed_and_keyed(events):
    assert _offsets(geofence_next(events, LIVE_FENCE, "partition")) == [1, 2, 4, 7]
    assert _offsets(geofence_next(events, LIVE_FENCE, "node")) == [1, 4, 7]


def test_alternative_fence_readings(events):
    assert _offsets(geofence_next(events, LIVE_FENCE.swapped(), "partition")) == [1, 2, 3, 7]
    radius = Fence.circle(41.788979, -87.597995, 40000.0)
    assert _offsets(geofence_next(events, radius, "partition")) == [1, 2, 3, 4, 5, 7, 8]


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 16])
def test_footprint_patterns(spark, events, width):
    spark.conf.set("fencepost.sequence.bucketWidth", str(width))
    try:
        one = footprint_hits(events, 1, "partition", 20000.0)
        assert _offsets(one.where(F.col("hits") >= 1)) == [1, 2, 3, 4, 8]
        three = footprint_hits(events, 3, "partition", 20000.0)
        assert _offsets(three.where(F.col("hits") == 3)) == [3, 4]
        assert _offsets(three.where(F.col("hits") >= 1)) == [3, 4, 5, 7, 8]
        assert _offsets(three.where(F.col("hits") >= 2)) == [3, 4, 5, 8]
    finally:
        spark.conf.unset("fencepost.sequence.bucketWidth")


def test_pattern_next_match_table(events):
    stages = [("start", lambda e: F.lit(True)), ("within", lambda e: inside_fence(LIVE_FENCE, e("lat"), e("lon")))]
    matches = pattern_next(events, stages, "partition", ["lat", "lon"])
    pairs = sorted((r.start.offset, r.within.offset) for r in matches.collect())
    assert pairs == [(0, 1), (1, 2), (3, 4), (6, 7)]
    assert _offsets(match_select(matches, "within")) == [1, 2, 4, 7]


def test_boundary_is_inside(spark):
    fence = Fence(0.0, 0.0, 1.0, 2.0)
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 2.0), (1.0, 2.0), (None, None)], "lat double, lon double")
    got = [r.i for r in df.select(inside_fence(fence).alias("i")).collect()]
    assert got == [True, True, False, False]


def test_intersects_is_symmetric_and_points_need_equality(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1e-9)], "a double, b double, c double, d double")
    p, q = point("a", "b"), point("c", "d")
    got = [(r.x, r.y) for r in df.select(intersects(p, q).alias("x"), intersects(q, p).alias("y")).collect()]
    assert got == [(True, True), (False, False)]
    c1 = geom(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(1.0))
    c2 = geom(F.lit(2.0), F.lit(0.0), F.lit(1.0), F.lit(1.0))
    assert df.select(intersects(c1, c2).alias("t")).first().t is True
