"""Registrations in force: the segment builder against a brute-force rule."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fencepost.functions.records import NODE_FIELDS
from fencepost.operators.segments import position_segments

NODE_DDL = ", ".join(f"{f} {'double' if f in ('lat', 'lon') else 'string'}" for f in NODE_FIELDS)
BASE = dt.datetime(2026, 3, 1)


def _text(day: int) -> str:
    return (BASE + dt.timedelta(days=day)).strftime("%Y/%m/%d %H:%M:%S")


REGISTRATIONS = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40), st.one_of(st.none(), st.integers(1, 30))),
    min_size=1,
    max_size=14,
)


def _winner(regs, node, t):
    # Brute force: the latest start among registrations in force at t.
    live = [(s, lat) for n, s, e, lat in regs if n == node and s <= t and (e is None or t < e)]
    return max(live)[1] if live else None


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(regs=REGISTRATIONS, small_node=st.sampled_from([0, 3, 64]))
def test_segments_pick_the_latest_start_in_force(spark, regs, small_node):
    # small_node=0 sends every node through the chain search, 64 through direct comparison.
    seen, rows, table = set(), [], []
    for i, (node, start, length) in enumerate(regs):
        if (node, start) in seen:
            continue
        seen.add((node, start))
        end = None if length is None else start + length
        lat = float(i)
        # Made-up registrations: one position per row, as day offsets.
        rows.append((node, "p", "001", "a", lat, -87.0, None, _text(start), None if end is None else _text(end)))
        table.append((node, start, end, lat))
    segs = position_segments(spark.createDataFrame(rows, NODE_DDL), small_node=small_node).collect()
    for node in ("A", "B"):
        for half_day in range(0, 2 * 75):
            t = half_day / 2
            when = BASE + dt.timedelta(days=t)
            hits = [s.lat for s in segs if s.node_id == node and s.seg_start <= when and (s.seg_end is None or when < s.seg_end)]
            assert len(hits) <= 1
            assert (hits[0] if hits else None) == _winner(table, node, t), (node, t)
