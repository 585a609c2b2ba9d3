"""Registry positions in force, clusters, file round trips and the approximate jobs."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest
from compare import same_rows
from pyspark.sql import functions as F

from fencepost.functions.records import NODE_FIELDS
from fencepost.operators.components import connected_components
from fencepost.operators.registry import locate_readings
from fencepost.plans import files, messages, readings, registry
from fencepost.session import checkpoint_root

NODE_DDL = ", ".join(f"{f} {'double' if f in ('lat', 'lon') else 'string'}" for f in NODE_FIELDS)


def _node(node_id, start, end, lat):
    return (node_id, "p", "001", "addr", lat, -87.0, None, start, end)


def test_position_in_force_takes_latest_start(spark):
    # Made-up registrations: A moves on day 5 without ending the first row;
    # B's second row ends on day 6, after which the first is in force again.
    nodes = spark.createDataFrame(
        [
            _node("A", "2026/03/01 00:00:00", None, 1.0),
            _node("A", "2026/03/05 00:00:00", None, 2.0),
            _node("B", "2026/03/01 00:00:00", None, 3.0),
            _node("B", "2026/03/04 00:00:00", "2026/03/06 00:00:00", 4.0),
            _node("C", "2026/03/02 00:00:00", "2026/03/03 00:00:00", 5.0),
        ],
        NODE_DDL,
    )

    def ts(d, h=12):
        return dt.datetime(2026, 3, d, h)

    reads = spark.createDataFrame(
        [("A", ts(4)), ("A", ts(5, 0)), ("A", ts(7)), ("B", ts(2)), ("B", ts(5)), ("B", ts(6, 0)), ("C", ts(1)),
         ("C", ts(2)), ("C", ts(3, 0)), ("Z", ts(2)), ("A", ts(7))],
        "node_id string, reading_ts timestamp",
    )
    got = sorted((r.node_id, r.reading_ts, r.lat) for r in locate_readings(reads, nodes).collect())
    expect = sorted(
        [("A", ts(4), 1.0), ("A", ts(5, 0), 2.0), ("A", ts(7), 2.0), ("A", ts(7), 2.0), ("B", ts(2), 3.0),
         ("B", ts(5), 4.0), ("B", ts(6, 0), 3.0), ("C", ts(1), None), ("C", ts(2), 5.0), ("C", ts(3, 0), None),
         ("Z", ts(2), None)]
    )
    assert got == expect


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (9, 10), (10, 11), (11, 12), (12, 13)]
    vertices = spark.createDataFrame([(i,) for i in range(1, 15)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.label for r in connected_components(vertices, e).collect()}
    parent = {i: i for i in range(1, 15)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: find(i) for i in range(1, 15)}


def test_components_of_a_long_chain_take_few_rounds(spark):
    # Ids jump along the chain, so small ones are found everywhere and have to win everywhere.
    n = 1500
    links = spark.range(n - 1).selectExpr("(id * 389) % 1500 as src", "((id + 1) * 389) % 1500 as dst")
    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file://')}/fencepost/labels-*"))
    labels = connected_components(spark.range(n), links)
    assert labels.where("label = 0").count() == labels.count() == n
    rounds = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file://')}/fencepost/labels-*")) - before
    assert 2 <= len(rounds) <= 12


def _exact(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["node_messages", "sensor_readings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_jobs_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = dict(
        _exact(folder, "SELECT date_trunc('hour', timezone('UTC', reading_ts)), count(DISTINCT node_id) FROM sensor_readings GROUP BY 1")
    )
    est = {r.hour: r.nodes_estimate for r in readings.approx_distinct_nodes_per_hour(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[h] - exact[h]) / exact[h] for h in exact)
    assert errors[-1] <= 0.15 and errors[int(0.95 * (len(errors) - 1))] <= 0.05
    shares = {r.node_id: r.share_estimate for r in messages.approx_top_nodes(spark, folder).collect()}
    decoded = messages.decode_node_messages(spark, folder).where(F.col("node_id").isNotNull())
    counts = {r.node_id: r["count"] for r in decoded.groupBy("node_id").count().collect()}
    total = sum(counts.values())
    for node, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert node in shares and abs(shares[node] - share) <= 0.001
        if share < 0.005:
            assert node not in shares


def test_quantiles_are_values_with_the_right_rank(spark, small):
    got = readings.approx_parameter_quantiles(spark, small).collect()
    rows = spark.read.parquet(f"{small}/sensor_readings.parquet").dropDuplicates()
    values = rows.withColumn("v", readings.numeric_value()).where(F.col("v").isNotNull())
    by_group = {}
    for r in values.select("subsystem", "sensor", "parameter", "v").collect():
        by_group.setdefault((r.subsystem, r.sensor, r.parameter), []).append(r.v)
    for r in got:
        vs = sorted(by_group[(r.subsystem, r.sensor, r.parameter)])
        n = len(vs)
        assert r.readings == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
