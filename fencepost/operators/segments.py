"""Registrations in force over time, without comparing a node's registrations pairwise.

A registration is in force from its start up to (not including) its end, or
forever without one; when several are in force the latest start wins.  For
each node the winner can change only at a start or an end, so those cut
points split time into segments with one winner each.

Finding the winner at a cut point p: let j be the latest registration that
started at or before p.  If j is still in force at p, it wins.  Otherwise
the winner is the latest-started earlier registration still in force, found
along a chain: nxt(i) is the nearest earlier-started registration whose end
is later than i's end.  Ends rise strictly along i -> nxt(i) -> ..., and
every registration between two links ends no later than the nearer link,
so the winner at p is the first link on j's chain whose end is after p.

Both steps are joins on (node_id, index), one row to one row, repeated a
logarithmic number of rounds: nxt by pointer jumping, the chain search by
binary lifting.  No step lists a node's registrations against each other,
so a node holding a large share of the registry costs rounds, not pairs.
Each round's table is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.functions.times import utc_time
from fencepost.operators.sequence import predecessors, running_max, running_position
from fencepost.session import checkpoint_root

# Nodes with at most this many registrations compare each cut point with
# each of their registrations directly: at most 2 * 64 * 64 tests per node.
# Nodes with more take the chain search, whose cost does not grow that way.
SMALL_NODE_REGISTRATIONS = 64
# Time buckets for the ordered passes over one node's starts and cut points, in microseconds.
DAY_MICROS = 86_400_000_000
# An open end, as a time after every real one.
OPEN_END = (1 << 62)


def _settle(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def previous_outliving(regs: DataFrame) -> DataFrame:
    """Add ``nxt``: the nearest earlier-started registration of the node whose end is later.

    ``regs`` has node_id, idx (1-based in start order) and end (micros; open as OPEN_END).
    Pointer jumping: each pointer starts at the previous registration and, while
    that one ends no later, jumps to the pointer of the one it points to.
    """
    cur = regs.select("node_id", "idx", "end", F.when(F.col("idx") > 1, F.col("idx") - 1).alias("nxt"))
    cur = _settle(cur)
    while True:
        look = cur.select("node_id", F.col("idx").alias("nxt"), F.col("end").alias("n_end"), F.col("nxt").alias("n_nxt"))
        joined = cur.join(look, ["node_id", "nxt"], "left")
        moving = F.col("nxt").isNotNull() & (F.col("n_end") <= F.col("end"))
        step = _settle(
            joined.select("node_id", "idx", "end", F.when(moving, F.col("n_nxt")).otherwise(F.col("nxt")).alias("nxt"), moving.alias("moved"))
        )
        cur = step.drop("moved")
        if step.where("moved").limit(1).count() == 0:
            return cur


def lifting_levels(chain: DataFrame) -> list[DataFrame]:
    """Jump tables: level k maps (node_id, idx) to the link 2^k steps along the chain, with its end."""
    ends = chain.select("node_id", F.col("idx").alias("up"), F.col("end").alias("up_end"))
    level = _settle(chain.select("node_id", "idx", F.col("nxt").alias("up")).join(ends, ["node_id", "up"], "left"))
    levels = [level]
    while True:
        if level.where(F.col("up").isNotNull()).limit(1).count() == 0:
            return levels
        hop = level.select("node_id", F.col("idx").alias("up"), F.col("up").alias("up2"), F.col("up_end").alias("up2_end"))
        level = _settle(
            level.join(hop, ["node_id", "up"], "left").select(
                "node_id", "idx", F.col("up2").alias("up"), F.col("up2_end").alias("up_end")
            )
        )
        levels.append(level)


def position_segments(
    nodes: DataFrame, time_format: str = "yyyy/MM/dd HH:mm:ss", small_node: int = SMALL_NODE_REGISTRATIONS
) -> DataFrame:
    """Disjoint segments per node with the position of the registration in force.

    Returns node_id, seg_start, seg_end (null: open), lat, lon; times with no
    registration in force have no segment.  Nodes with up to ``small_node``
    registrations are resolved by direct comparison, the rest by the chain
    search (skipped entirely when no node is that large).
    """
    start = utc_time("start_timestamp", time_format)
    end = utc_time("end_timestamp", time_format)
    regs = (
        nodes.select("node_id", start.alias("r_start"), end.alias("r_end"), "lat", "lon")
        .where(F.col("r_start").isNotNull() & (F.col("r_end").isNull() | (F.col("r_end") > F.col("r_start"))))
        .withColumn("s", F.unix_micros("r_start"))
        .withColumn("end", F.coalesce(F.unix_micros("r_end"), F.lit(OPEN_END)))
    )
    sizes = regs.groupBy("node_id").agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > small_node).select("node_id")
    small_regs = regs.join(large, "node_id", "left_anti")
    segments = _segments_by_comparison(small_regs)
    if large.limit(1).count() > 0:
        segments = segments.unionByName(_segments_by_chain(regs.join(large, "node_id", "left_semi")))
    return segments


def _segments_by_comparison(regs: DataFrame) -> DataFrame:
    # Each cut point of a node against that node's (few) registrations.
    cut_times = regs.select("node_id", F.col("s").alias("p")).unionByName(
        regs.where(F.col("end") < OPEN_END).select("node_id", F.col("end").alias("p"))
    ).distinct()
    ahead = predecessors(
        cut_times.withColumn("neg", -F.col("p")), ["node_id"], ["neg"], ["p"], bucket_width=DAY_MICROS
    ).select("node_id", "p", F.col("prev1.p").alias("p_next"))
    in_force = (F.col("s") <= F.col("p")) & (F.col("p") < F.col("end"))
    winner = F.max_by(F.struct("lat", "lon"), F.col("s"))
    return (
        ahead.join(regs.select("node_id", "s", "end", "lat", "lon"), "node_id")
        .where(in_force)
        .groupBy("node_id", "p", "p_next")
        .agg(winner.alias("_w"))
        .select(
            "node_id",
            F.timestamp_micros("p").alias("seg_start"),
            F.timestamp_micros("p_next").alias("seg_end"),
            F.col("_w.lat").alias("lat"),
            F.col("_w.lon").alias("lon"),
        )
    )


def _segments_by_chain(regs: DataFrame) -> DataFrame:
    checkpoint_root(regs.sparkSession)
    regs = _settle(running_position(regs, ["node_id"], ["s"], "idx", bucket_width=DAY_MICROS))
    chain = previous_outliving(regs.select("node_id", "idx", "end"))
    levels = lifting_levels(chain)

    # Cut points, each with j: the latest registration started at or before it.
    # Starts sort before cuts at the same instant (the order key is 2t or 2t + 1).
    starts = regs.select("node_id", (F.col("s") * 2).alias("o"), F.col("idx").alias("j"))
    cut_times = regs.select("node_id", F.col("s").alias("p")).unionByName(
        regs.where(F.col("end") < OPEN_END).select("node_id", F.col("end").alias("p"))
    ).distinct()
    cuts = cut_times.select("node_id", (F.col("p") * 2 + 1).alias("o"), F.lit(None).cast("bigint").alias("j"))
    ranked = running_max(starts.unionByName(cuts), ["node_id"], ["o"], F.col("j"), "jmax", bucket_width=2 * DAY_MICROS)
    at = ranked.where(F.col("o") % 2 == 1).select("node_id", ((F.col("o") - 1) / 2).cast("bigint").alias("p"), F.col("jmax").alias("x"))

    # Walk j's chain: jump while the link 2^k ahead still ends at or before p.
    ends = regs.select("node_id", F.col("idx").alias("x"), F.col("end").alias("x_end"))
    walk = at.join(ends, ["node_id", "x"], "left")
    for level in reversed(levels):
        jump = level.select("node_id", F.col("idx").alias("x"), F.col("up").alias("y"), F.col("up_end").alias("y_end"))
        walk = walk.join(jump, ["node_id", "x"], "left")
        go = (F.col("x_end") <= F.col("p")) & F.col("y").isNotNull() & (F.col("y_end") <= F.col("p"))
        walk = _settle(
            walk.select(
                "node_id",
                "p",
                F.when(go, F.col("y")).otherwise(F.col("x")).alias("x"),
                F.when(go, F.col("y_end")).otherwise(F.col("x_end")).alias("x_end"),
            )
        )
    first = levels[0].select("node_id", F.col("idx").alias("x"), F.col("up").alias("y"))
    winner = walk.join(first, ["node_id", "x"], "left").select(
        "node_id", "p", F.when(F.col("x_end") > F.col("p"), F.col("x")).otherwise(F.col("y")).alias("w")
    )

    # Each cut's segment runs to the node's next cut point (a bucketed look-ahead).
    ahead = predecessors(
        winner.withColumn("neg", -F.col("p")), ["node_id"], ["neg"], ["p"], bucket_width=DAY_MICROS
    ).select("node_id", "p", "w", F.col("prev1.p").alias("p_next"))
    pos = regs.select("node_id", F.col("idx").alias("w"), "lat", "lon")
    return ahead.where(F.col("w").isNotNull()).join(pos, ["node_id", "w"]).select(
        "node_id",
        F.timestamp_micros("p").alias("seg_start"),
        F.timestamp_micros("p_next").alias("seg_end"),
        "lat",
        "lon",
    )
