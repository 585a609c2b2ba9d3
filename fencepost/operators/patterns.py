"""Sequence patterns over decoded node events.

A pattern is a list of stage conditions matched by adjacent events of one
sequence (strict contiguity: nothing may come between).  Matches overlap and
nothing is deduplicated, so every event whose predecessors satisfy the earlier
stages starts or extends its own match.  Two sequence kinds are used:

* per topic partition, in offset order (the unkeyed stream of the live job);
* per node, in (partition, offset) order (one sequence per entity).

Conditions are plain Column expressions, shared with the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.functions.geometry import circles_intersect, intersects, point
from fencepost.operators.sequence import dealt, predecessors

MESSAGE_KEY = ["topic", "partition", "offset"]

# Sequence kinds: key columns and order columns.
BY_PARTITION = (["topic", "partition"], ["offset"])
BY_NODE = (["node_id"], ["partition", "offset"])

SEQUENCES = {"partition": BY_PARTITION, "node": BY_NODE}

# A stage condition reads fields of the event at its position through an
# accessor, e.g. ``lambda e: inside_fence(FENCE, e("lat"), e("lon"))``.
Condition = Callable[[Callable[[str], Column]], Column]


def along_node() -> Column:
    """A number that never falls along a node's events; rounding only makes near offsets equal."""
    return F.col("partition") * F.lit(2.0**63) + F.col("offset")


def distinct_messages(df: DataFrame) -> DataFrame:
    """Rows of ``df`` with stored copies of one message counted once.

    Copies of a message (equal topic, partition, offset) are identical in
    every column, so a plain ``distinct`` removes them.  Hashing on the
    message key first lets that aggregate hash whole rows without a sort, and
    leaves the rows partitioned by the message key for a join on it.
    """
    return dealt(df, MESSAGE_KEY).distinct()


def _sequence(by: str) -> tuple[list[str], list[str]]:
    try:
        return SEQUENCES[by]
    except KeyError:
        raise ValueError(f"unknown sequence kind {by!r}; use one of {sorted(SEQUENCES)}") from None


def sequence_input(events: DataFrame, by: str) -> DataFrame:
    """Events eligible for a sequence: node sequences leave out events without a node_id."""
    return events.where(F.col("node_id").isNotNull()) if by == "node" else events


def with_predecessors(
    events: DataFrame,
    by: str,
    carry: Sequence[str],
    k: int = 1,
    bucket_width: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Events with ``prev1`` .. ``prevk``: structs of ``carry`` fields of the k events before.

    Stored copies of one message (identical rows) count once.  ``keep`` names
    the event columns needed afterwards (besides the message key and the
    carried fields); only those travel through the shuffle.  ``None`` keeps all.
    The events are counted, and node sequences are cut evenly, which reads
    ``events`` several times: pass a stored table.
    """
    key, order = _sequence(by)
    if keep is not None:
        events = events.select(*dict.fromkeys([*MESSAGE_KEY, *key, *order, *carry, *keep]))
    events = sequence_input(events, by)
    return predecessors(
        events, key, order, list(carry), k=k, bucket_width=bucket_width, drop_copies=True,
        along=along_node() if by == "node" else None, rows=events.count(),
    )


def filter_events(events: DataFrame, predicate: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """Events that satisfy a stage condition on their own fields (null counts as false)."""
    return events.where(F.coalesce(predicate(lambda name: F.col(name)), F.lit(False)))


def filter_geofence(events: DataFrame, fence: Column, geom: Column | None = None) -> DataFrame:
    """Events whose geometry intersects the constant geometry ``fence``, boundary included.

    ``geom`` defaults to each event's point; pass a footprint to test circles.
    """
    g = point("lat", "lon") if geom is None else geom
    return events.where(F.coalesce(intersects(g, fence), F.lit(False)))


def first_events(events: DataFrame, by: str) -> DataFrame:
    """The message key of the first event of every sequence (one row per sequence).

    A partial aggregate: each task reduces its rows to one minimum per key
    before anything is shuffled, so a hot key costs nothing extra.
    """
    key, order = _sequence(by)
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in MESSAGE_KEY if c not in order]))
    return (
        sequence_input(events, by)
        .groupBy(*key)
        .agg(first.alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in MESSAGE_KEY])
    )


def follows_another(events: DataFrame, condition: Column, by: str) -> DataFrame:
    """Events that satisfy ``condition`` and have a predecessor in their sequence.

    The two-stage pattern whose first stage always holds: an event matches
    unless it is the first of its sequence.  So no window is needed -- the
    (usually selective) matching events are deduplicated and anti-joined with
    the one-row-per-sequence table of first events, both on the message key,
    so the two share one hash partitioning.
    """
    hits = distinct_messages(sequence_input(events, by).where(condition))
    return hits.join(first_events(events, by), on=MESSAGE_KEY, how="left_anti")


def pattern_next(
    events: DataFrame,
    stages: Sequence[tuple[str, Condition]],
    by: str,
    fields: Sequence[str],
    bucket_width: int | None = None,
) -> DataFrame:
    """Matches of ``begin(s1).next(s2)...next(sL)``: one row per match.

    Each stage name becomes a struct column holding the ``fields`` of the
    event at that position; the last stage is the event that completes the
    match.  ``fields`` must include every field the conditions read.
    Adjacency is computed before any condition filters rows.
    """
    if len(stages) < 2:
        raise ValueError("a pattern needs at least two stages")
    L = len(stages)
    fields = list(dict.fromkeys(["topic", "partition", "offset", *fields]))
    seq = with_predecessors(events, by, fields, k=L - 1, bucket_width=bucket_width, keep=fields)

    def accessor(pos: int) -> Callable[[str], Column]:
        back = L - 1 - pos
        return (lambda name: F.col(name)) if back == 0 else (lambda name: F.col(f"prev{back}")[name])

    cond = F.col(f"prev{L - 1}").isNotNull()
    for pos, (_, condition) in enumerate(stages):
        cond = cond & F.coalesce(condition(accessor(pos)), F.lit(False))
    out = []
    for pos, (name, _) in enumerate(stages):
        back = L - 1 - pos
        src = F.struct(*[F.col(f) for f in fields]) if back == 0 else F.col(f"prev{back}")
        out.append(src.alias(name))
    return seq.where(cond).select(*out)


def match_select(matches: DataFrame, stage: str) -> DataFrame:
    """One row per event of the chosen stage of each match, with its fields as columns."""
    return matches.select(f"{stage}.*")


def footprint_hits(
    events: DataFrame,
    k: int,
    by: str,
    diameter_m: float,
    carry: Sequence[str] = (),
    bucket_width: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Events with ``hits``: how many of the k events before them their footprint intersects.

    Null ``hits`` when the event has fewer than k predecessors.  The k tests
    are unrolled into one generated sum rather than a lambda over an array.
    ``keep`` is as in ``with_predecessors``.
    """
    fields = list(dict.fromkeys(["offset", "lat", "lon", *carry]))
    seq = with_predecessors(events, by, fields, k=k, bucket_width=bucket_width, keep=keep)
    tests = [
        F.coalesce(
            circles_intersect("lat", "lon", F.col(f"prev{j}.lat"), F.col(f"prev{j}.lon"), diameter_m), F.lit(False)
        ).cast("int")
        for j in range(1, k + 1)
    ]
    total = tests[0]
    for t in tests[1:]:
        total = total + t
    return seq.withColumn("hits", F.when(F.col(f"prev{k}").isNotNull(), total).cast("int"))
