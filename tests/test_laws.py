"""Laws that relate the jobs to each other, on the small and the odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fencepost.plans import messages


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _keys(df):
    return {(r.partition, r.offset) for r in df.select("partition", "offset").collect()}


def test_all_equals_any_with_every_hit(spark, folder):
    any1 = messages.footprint_intersect_any_1_of_3(spark, folder)
    any2 = messages.footprint_intersect_any_2_of_3(spark, folder)
    all3 = messages.footprint_intersect_all_3(spark, folder)
    assert _keys(all3) == _keys(any1.where(F.col("hits") == 3))
    assert _keys(all3) <= _keys(any2) <= _keys(any1)


def test_runs_account_for_every_overlap(spark, folder):
    runs = messages.footprint_overlap_runs(spark, folder)
    extra = runs.agg(F.sum(F.col("events") - 1)).first()[0] or 0
    assert extra == messages.footprint_intersect_prev(spark, folder).count()


def test_entries_and_exits_alternate(spark, folder):
    entries = Counter(r.node_id for r in messages.fence_entries_by_node(spark, folder).collect())
    exits = Counter(r.node_id for r in messages.fence_exits_by_node(spark, folder).collect())
    assert all(abs(entries[n] - exits[n]) <= 1 for n in set(entries) | set(exits))


def test_match_table_within_events_are_the_flagship(spark, folder):
    pairs = messages.geofence_match_pairs(spark, folder)
    within = {(r.partition, r.within_offset) for r in pairs.collect()}
    assert within == _keys(messages.geofence_next_batch(spark, folder))


def test_adjacent_pairs_cover_all_but_first_events(spark, folder):
    pairs = messages.adjacent_event_pairs(spark, folder).count()
    events = messages.decode_node_messages(spark, folder)
    partitions = events.select("partition").distinct().count()
    assert pairs == events.count() - partitions
