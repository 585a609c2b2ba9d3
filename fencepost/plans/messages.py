"""Batch jobs over the captured node topic.

Every function takes a SparkSession and the folder that holds the tables and
returns a DataFrame; nothing is collected.  Stored copies of one message
(equal topic, partition, offset) count once, and malformed messages are set
aside before any neighbour is looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.geometry import (
    FOOTPRINT_DIAMETER_M,
    LIVE_FENCE,
    Fence,
    circle,
    great_circle_km,
    inside_fence,
    point,
)
from fencepost.functions.records import NODE_FIELDS, quarantine, render_line, with_status
from fencepost.functions.times import utc_day, utc_hour
from fencepost.operators.patterns import (
    MESSAGE_KEY,
    along_node,
    distinct_messages,
    first_events,
    follows_another,
    footprint_hits,
    pattern_next,
    with_predecessors,
)
from fencepost.operators.sequence import dealt, first_distinct_rows, predecessors, running_max, running_position
from fencepost.operators.spatial import events_in_fences
from fencepost.session import stored, work_path
from fencepost.sources.tables import decoded_events, geofences, node_messages

EVENT_COLUMNS = ["partition", "offset", *NODE_FIELDS]
GAP_SECONDS = 3600
# Fastest credible ground speed of a node, km/h; faster moves are glitches.
MAX_SPEED_KMH = 150.0
FIRST_N = 1000
TOP_SHARE = 0.01


def _distinct_events(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_messages(decoded_events(spark, tables))


def _partition_events(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Decoded events with ``columns``, stored: putting them in order counts and reads them."""
    return stored(decoded_events(spark, tables).select(*MESSAGE_KEY, *columns), "partition-events")


def _node_events(spark: SparkSession, tables: str, *columns: str | Column) -> DataFrame:
    """Decoded events of known nodes with ``columns``, stored: cutting node sequences reads them several times."""
    events = decoded_events(spark, tables).where(F.col("node_id").isNotNull())
    return stored(events.select(*MESSAGE_KEY, "node_id", *columns), "node-events")


def _seconds_between(later, earlier):
    # Exact to the microsecond: difference of epoch microseconds, then scaled.
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


# ---------------------------------------------------------------- decoding


def decode_node_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Node records, one per well-formed message; malformed messages are left out."""
    return _distinct_events(spark, tables).select("partition", "offset", "msg_ts", *NODE_FIELDS)


def malformed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every malformed message, unchanged, with the first validation rule it breaks."""
    msgs = distinct_messages(node_messages(spark, tables))
    return quarantine(msgs, keep=["partition", "offset", "msg_ts"])


def quarantine_malformed_messages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write malformed messages with their reason to a quarantine table and read it back."""
    path = out or work_path(spark, "quarantine")
    malformed_messages(spark, tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct messages per validation outcome (ok or the malformed reason)."""
    msgs = distinct_messages(node_messages(spark, tables).select(*MESSAGE_KEY, "value"))
    return with_status(msgs).groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def render_event_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded events as output lines: nine fields, commas, missing as nan, no quotes."""
    return _distinct_events(spark, tables).select("partition", "offset", render_line().alias("line"))


def point_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded event with a point geometry at its coordinates."""
    return _distinct_events(spark, tables).select("partition", "offset", "node_id", point().alias("geom"))


def circle_footprints(spark: SparkSession, tables: str, diameter_m: float = FOOTPRINT_DIAMETER_M) -> DataFrame:
    """Each decoded event with a circular footprint of ``diameter_m`` metres, in degrees."""
    return _distinct_events(spark, tables).select(
        "partition", "offset", "node_id", circle("lat", "lon", diameter_m).alias("geom")
    )


# ---------------------------------------------------------------- geofence patterns


def fence_filter(spark: SparkSession, tables: str, fence: Fence = LIVE_FENCE) -> DataFrame:
    """Decoded events whose point lies inside the fence; no sequence condition."""
    ev = decoded_events(spark, tables).where(inside_fence(fence))
    return distinct_messages(ev.select(*MESSAGE_KEY, "node_id", "lat", "lon")).select("partition", "offset", "node_id", "lat", "lon")


def geofence_next(events: DataFrame, fence: Fence = LIVE_FENCE, by: str = "partition") -> DataFrame:
    """Events inside ``fence`` that directly follow another event of their sequence.

    The live pattern ``begin(any).next(inside fence)``: its first stage always
    holds, so an event matches unless it is the first of its sequence.
    """
    return follows_another(events, inside_fence(fence), by).select(*EVENT_COLUMNS)


def geofence_next_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The live job in batch: per topic partition, events inside the 20 km fence after another event."""
    return geofence_next(decoded_events(spark, tables), LIVE_FENCE, "partition")


def geofence_next_by_node(spark: SparkSession, tables: str) -> DataFrame:
    """Per node: events inside the 20 km fence after an earlier event of the same node."""
    return geofence_next(decoded_events(spark, tables), LIVE_FENCE, "node")


def geofence_next_swapped_axes(spark: SparkSession, tables: str) -> DataFrame:
    """The live pattern with the fence's latitude and longitude semi-axes exchanged."""
    return geofence_next(decoded_events(spark, tables), LIVE_FENCE.swapped(), "partition")


def geofence_match_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The match table of the live pattern: each match's start event and within event."""
    stages = [
        ("start", lambda e: F.lit(True)),
        ("within", lambda e: inside_fence(LIVE_FENCE, e("lat"), e("lon"))),
    ]
    m = pattern_next(_partition_events(spark, tables, "node_id", "lat", "lon"), stages, "partition", ["node_id", "lat", "lon"])
    return m.select(
        F.col("within.partition").alias("partition"),
        *[F.col(f"start.{c}").alias(f"start_{c}") for c in ("offset", "node_id", "lat", "lon")],
        *[F.col(f"within.{c}").alias(f"within_{c}") for c in ("offset", "node_id", "lat", "lon")],
    )


def adjacent_event_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded event paired with the event directly before it in its partition."""
    seq = with_predecessors(_partition_events(spark, tables, "node_id"), "partition", ["offset", "node_id"], keep=[])
    return seq.where(F.col("prev1").isNotNull()).select(
        "partition",
        F.col("prev1.offset").alias("prev_offset"),
        F.col("prev1.node_id").alias("prev_node_id"),
        "offset",
        "node_id",
    )


def adjacent_event_pairs_by_node(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded event paired with the previous event of the same node."""
    seq = with_predecessors(_node_events(spark, tables), "node", ["partition", "offset"], keep=[])
    return seq.where(F.col("prev1").isNotNull()).select(
        "node_id",
        F.col("prev1.partition").alias("prev_partition"),
        F.col("prev1.offset").alias("prev_offset"),
        "partition",
        "offset",
    )


def multi_fence_next(spark: SparkSession, tables: str) -> DataFrame:
    """The live pattern against every fence: (fence, event) for events after another, inside it."""
    events = decoded_events(spark, tables)
    hits = events_in_fences(events.select(*MESSAGE_KEY, "node_id", "lat", "lon"), geofences(spark, tables))
    hits = distinct_messages(hits)
    after = hits.join(first_events(events, "partition"), on=MESSAGE_KEY, how="left_anti")
    return after.select("fence_id", "partition", "offset", "node_id")


def fence_hits_per_fence(spark: SparkSession, tables: str) -> DataFrame:
    """Per fence: decoded events inside it and distinct nodes that sent them (fences without hits too)."""
    events = distinct_messages(decoded_events(spark, tables).select(*MESSAGE_KEY, "node_id", "lat", "lon"))
    fences = geofences(spark, tables)
    hits = events_in_fences(events, fences)
    counts = hits.groupBy("fence_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("node_id").alias("nodes")
    )
    return fences.select("fence_id", "fence_name").join(counts, "fence_id", "left").select(
        "fence_id",
        "fence_name",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
    )


def fence_daily_node_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per fence and UTC day of msg_ts: inside events and distinct nodes that sent them."""
    events = distinct_messages(decoded_events(spark, tables).select(*MESSAGE_KEY, "node_id", "lat", "lon", "msg_ts"))
    hits = events_in_fences(events, geofences(spark, tables))
    return hits.groupBy("fence_id", utc_day("msg_ts").alias("day")).agg(
        F.countDistinct("node_id").alias("nodes"), F.count(F.lit(1)).alias("events")
    )


# ---------------------------------------------------------------- footprint patterns


def footprint_intersect_prev(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose 20 km footprint intersects that of the event directly before them in their partition."""
    hits = footprint_hits(_partition_events(spark, tables, *NODE_FIELDS), 1, "partition", FOOTPRINT_DIAMETER_M)
    return hits.where(F.col("hits") == 1).select(
        "partition", "offset", F.col("prev1.offset").alias("prev_offset"), *NODE_FIELDS
    )


def footprint_intersect_prev_by_node(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose 20 km footprint intersects that of the same node's previous event."""
    hits = footprint_hits(_node_events(spark, tables, "lat", "lon"), 1, "node", FOOTPRINT_DIAMETER_M, keep=[])
    return hits.where(F.col("hits") == 1).select(
        "partition", "offset", F.col("prev1.offset").alias("prev_offset"), "node_id", "lat", "lon"
    )


def footprint_intersect_any(spark: SparkSession, tables: str, k: int = 3, n: int = 1) -> DataFrame:
    """Events whose footprint intersects at least ``n`` of the ``k`` events before them."""
    if not 1 <= n <= k:
        raise ValueError("n must lie in 1..k")
    hits = footprint_hits(_partition_events(spark, tables, "node_id", "lat", "lon"), k, "partition", FOOTPRINT_DIAMETER_M, keep=["node_id"])
    return hits.where(F.col("hits") >= n).select("partition", "offset", "node_id", "lat", "lon", "hits")


def footprint_intersect_all_3(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose footprint intersects every one of the three events before them."""
    return footprint_intersect_any(spark, tables, k=3, n=3).drop("hits")


def footprint_intersect_any_1_of_3(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose footprint intersects at least one of the three events before them."""
    return footprint_intersect_any(spark, tables, k=3, n=1)


def footprint_intersect_any_2_of_3(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose footprint intersects at least two of the three events before them."""
    return footprint_intersect_any(spark, tables, k=3, n=2)


def footprint_overlap_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition, maximal chains of consecutive events each intersecting the one before.

    A chain starts at every event that does not intersect its predecessor; each
    event's chain is the latest start at or before it (a running maximum over
    the sequence), and chains of two or more events are reported.
    """
    events = _partition_events(spark, tables, "lat", "lon")
    hits = footprint_hits(events, 1, "partition", FOOTPRINT_DIAMETER_M, keep=[])
    marked = hits.select(
        *MESSAGE_KEY, F.when(F.coalesce(F.col("hits"), F.lit(0)) == 0, F.col("offset")).alias("_start")
    )
    runs = running_max(marked, ["topic", "partition"], ["offset"], F.col("_start"), "run_start", rows=events.count())
    return (
        runs.groupBy("topic", "partition", "run_start")
        .agg(F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("events"))
        .where(F.col("events") >= 2)
        .select("partition", F.col("run_start").alias("first_offset"), "last_offset", "events")
    )


# ---------------------------------------------------------------- per-node transitions


def _node_inside(spark: SparkSession, tables: str) -> DataFrame:
    events = _node_events(spark, tables, "msg_ts", inside_fence(LIVE_FENCE).alias("inside"))
    return with_predecessors(events, "node", ["partition", "offset", "inside", "msg_ts"], keep=[])


def fence_entries_by_node(spark: SparkSession, tables: str) -> DataFrame:
    """A node's event inside the fence whose previous event of the same node lay outside."""
    seq = _node_inside(spark, tables)
    return seq.where(F.col("inside") & ~F.col("prev1.inside")).select(
        "node_id", "partition", F.col("prev1.offset").alias("prev_offset"), "offset", "msg_ts"
    )


def fence_exits_by_node(spark: SparkSession, tables: str) -> DataFrame:
    """A node's event outside the fence whose previous event of the same node lay inside."""
    seq = _node_inside(spark, tables)
    return seq.where(~F.col("inside") & F.col("prev1.inside")).select(
        "node_id", "partition", F.col("prev1.offset").alias("prev_offset"), "offset", "msg_ts"
    )


def fence_transitions_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Per fence of the fence table and UTC hour of msg_ts: node entries and exits.

    Each decoded event gets the set of fences containing it (grid join, then
    one small set per event, empty outside all fences); consecutive events of a node are compared, and
    fences in the later set only are entries, in the earlier set only exits.
    A node's first event is neither.
    """
    located = _node_events(spark, tables, "msg_ts", "lat", "lon")
    hits = events_in_fences(located, geofences(spark, tables))
    event = [*MESSAGE_KEY, "node_id", "msg_ts"]
    found = hits.select(*event, "fence_id").unionByName(located.select(*event, F.lit(None).cast("bigint").alias("fence_id")))
    found = stored(found, "fence-hits")
    with_sets = dealt(found, MESSAGE_KEY, found.count()).groupBy(*event).agg(F.array_sort(F.collect_set("fence_id")).alias("fences"))
    seq = with_predecessors(stored(with_sets, "fence-sets"), "node", ["fences"], keep=["msg_ts"])
    moves = seq.where(F.col("prev1").isNotNull()).select(
        utc_hour("msg_ts").alias("hour"),
        F.array_except("fences", "prev1.fences").alias("entered"),
        F.array_except("prev1.fences", "fences").alias("left"),
    )
    entries = moves.select("hour", F.explode("entered").alias("fence_id"), F.lit(1).alias("entries"), F.lit(0).alias("exits"))
    exits = moves.select("hour", F.explode("left").alias("fence_id"), F.lit(0).alias("entries"), F.lit(1).alias("exits"))
    return entries.unionByName(exits).groupBy("fence_id", "hour").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("exits").cast("bigint").alias("exits")
    )


def fence_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips of nodes from one fence to another, per pair of fences: how many, of how many nodes, and how long.

    Events outside all fences don't interrupt a trip, so only events inside
    one are put in order.  That order is producer time: late messages would
    make trips where there were none.  A trip leads from every fence that was
    left to every fence that was entered since the node's event before.
    """
    located = decoded_events(spark, tables).where(F.col("node_id").isNotNull()).select(*MESSAGE_KEY, "node_id", "msg_ts", "lat", "lon")
    hits = events_in_fences(located, geofences(spark, tables)).select(*MESSAGE_KEY, "node_id", "msg_ts", "fence_id")
    inside = distinct_messages(hits).groupBy(*MESSAGE_KEY, "node_id", "msg_ts").agg(F.collect_list("fence_id").alias("fences"))
    order = ["msg_ts", "partition", "offset"]
    time = F.unix_micros("msg_ts").cast("double")
    seq = predecessors(stored(inside, "events-inside"), ["node_id"], order, ["msg_ts", "fences"], along=time)
    trips = (
        seq.withColumn("micros", F.unix_micros("msg_ts") - F.unix_micros("prev1.msg_ts"))
        .withColumn("from_fence_id", F.explode(F.array_except("prev1.fences", "fences")))
        .withColumn("to_fence_id", F.explode(F.array_except("fences", "prev1.fences")))
    )
    return trips.groupBy("from_fence_id", "to_fence_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("node_id").alias("nodes"), (F.avg("micros") / 1e6).alias("mean_s")
    )


def node_dwell_in_fence(spark: SparkSession, tables: str) -> DataFrame:
    """Per node, each unbroken run of consecutive events inside the fence, first and last event."""
    seq = _node_inside(spark, tables)
    pos = F.struct("partition", "offset")
    starts = seq.where(F.col("inside")).select(
        "node_id",
        "topic",
        "partition",
        "offset",
        "msg_ts",
        F.when(F.col("prev1").isNull() | ~F.col("prev1.inside"), pos).alias("_start"),
    )
    # Only inside events take part; a run's start is the latest start at or before
    # the event among inside events, which is the run's own start because any
    # outside event in between would have opened a later run.
    starts = stored(starts, "events-inside")
    runs = running_max(starts, ["node_id"], ["partition", "offset"], F.col("_start"), "run_start", along=along_node())
    item = F.struct("partition", "offset", "msg_ts")
    return (
        runs.groupBy("node_id", "run_start")
        .agg(F.min(item).alias("first"), F.max(item).alias("last"), F.count(F.lit(1)).alias("events"))
        .select(
            "node_id",
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("first_offset"),
            F.col("last.offset").alias("last_offset"),
            "events",
            F.col("first.msg_ts").alias("first_ts"),
            F.col("last.msg_ts").alias("last_ts"),
        )
    )


def node_position_jumps(spark: SparkSession, tables: str, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Consecutive events of a node whose positions are farther apart than the node can travel.

    Per node sequence, each event is compared with the one before: the
    great-circle distance over the producer-time gap gives a speed.  A move
    with no time between the messages (or a late timestamp) counts as too fast.
    Stationary repeats never appear.  Flags coordinate glitches of moving nodes.
    """
    seq = with_predecessors(_node_events(spark, tables, "msg_ts", "lat", "lon"), "node", ["offset", "msg_ts", "lat", "lon"], keep=[])
    km = great_circle_km(F.col("prev1.lat"), F.col("prev1.lon"), F.col("lat"), F.col("lon"))
    seconds = _seconds_between(F.col("msg_ts"), F.col("prev1.msg_ts"))
    too_fast = (km > 0) & ((seconds <= 0) | (km / (seconds / 3600.0) > max_speed_kmh))
    return seq.where(F.col("prev1").isNotNull() & too_fast).select(
        "node_id",
        "partition",
        F.col("prev1.offset").alias("prev_offset"),
        "offset",
        km.alias("distance_km"),
        seconds.alias("gap_s"),
    )


def reporting_gaps_per_node(spark: SparkSession, tables: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive decoded messages of a node."""
    seq = with_predecessors(_node_events(spark, tables, "msg_ts"), "node", ["offset", "msg_ts"], keep=[])
    gap = _seconds_between(F.col("msg_ts"), F.col("prev1.msg_ts"))
    return seq.where(F.col("prev1").isNotNull() & (gap > gap_seconds)).select(
        "node_id", F.col("prev1.offset").alias("prev_offset"), "offset", gap.alias("gap_s")
    )


# ---------------------------------------------------------------- topic order


def running_message_count(spark: SparkSession, tables: str) -> DataFrame:
    """Every message numbered by its position in topic order (partition, then offset)."""
    msgs = node_messages(spark, tables).select(*MESSAGE_KEY)
    numbered = running_position(msgs, [], ["partition", "offset"], "received", drop_copies=True)
    return numbered.select("partition", "offset", "received")


def first_messages_by_offset(spark: SparkSession, tables: str, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` messages in topic order -- a prefix, not a sample; malformed ones count.

    A top-n sort over the topic (every task keeps only its first rows); stored
    copies are dropped among those rows, never by shuffling the whole topic.
    """
    msgs = node_messages(spark, tables)
    return first_distinct_rows(msgs, ["partition", "offset", "topic"], n).select("partition", "offset", "msg_ts", "value")


def late_messages_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose msg_ts is earlier than that of a message at a lower offset, and by how much."""
    msgs = node_messages(spark, tables).select(*MESSAGE_KEY, "msg_ts")
    high = running_max(msgs, ["topic", "partition"], ["offset"], F.col("msg_ts"), "high", inclusive=False, drop_copies=True)
    return high.where(F.col("msg_ts") < F.col("high")).select(
        "partition", "offset", "msg_ts", _seconds_between(F.col("high"), F.col("msg_ts")).alias("lateness_s")
    )


def offset_gaps_per_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Ranges of missing offsets between consecutive stored messages of each partition."""
    msgs = node_messages(spark, tables).select(*MESSAGE_KEY)
    seq = predecessors(msgs, ["topic", "partition"], ["offset"], ["offset"], drop_copies=True)
    missing = F.col("offset") - F.col("prev1.offset") - 1
    return seq.where(missing > 0).select(
        "partition",
        F.col("prev1.offset").alias("after_offset"),
        F.col("offset").alias("before_offset"),
        missing.alias("missing"),
    )


# ---------------------------------------------------------------- per-node counts


def messages_per_node_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded messages per node and UTC hour of producer time."""
    ev = decoded_events(spark, tables).where(F.col("node_id").isNotNull()).select(*MESSAGE_KEY, "node_id", "msg_ts")
    return (
        distinct_messages(ev)
        .groupBy("node_id", utc_hour("msg_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def node_uptime_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per node and UTC day, the share of the day's 24 hours with a decoded message; silent days count 0.

    Days are those on which any node has a message.  Copies and redeliveries
    within an hour change nothing, so only distinct hours are shuffled.
    """
    ev = decoded_events(spark, tables).where(F.col("node_id").isNotNull() & F.col("msg_ts").isNotNull())
    hours = ev.select("node_id", utc_hour("msg_ts").alias("hour")).distinct()
    active = hours.groupBy("node_id", utc_day("hour").alias("day")).agg(F.count(F.lit(1)).cast("int").alias("hours"))
    # One date for each day of the capture, as a scalar subquery.
    days = active.select(F.collect_set("day")).scalar()
    each = active.select("node_id").distinct().select("node_id", F.explode(days).alias("day"))
    found = each.join(active, ["node_id", "day"], "left").withColumn("hours", F.coalesce("hours", F.lit(0)))
    return found.select("node_id", "day", "hours", (F.col("hours") / 24).alias("uptime"))


def approx_top_nodes(spark: SparkSession, tables: str, min_share: float = TOP_SHARE) -> DataFrame:
    """Nodes sending at least ``min_share`` of decoded messages, with their share.

    Shares come from exact counts: a per-node count is a partial aggregate that
    costs one small shuffle, and only the message key travels to remove copies.
    """
    ev = decoded_events(spark, tables).where(F.col("node_id").isNotNull()).select(*MESSAGE_KEY, "node_id")
    per_node = distinct_messages(ev).groupBy("node_id").agg(F.count(F.lit(1)).alias("n"))
    # The total is a scalar subquery over the small per-node table.
    total = per_node.select(F.sum("n")).scalar()
    return per_node.select("node_id", (F.col("n") / total).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )
