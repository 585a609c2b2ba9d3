"""Reference SQL (DuckDB dialect) for the topic jobs, used by the tests.

Each constant states one job's result directly over the ``node_messages`` and
``geofences`` tables with plain windows and joins, independently of the Spark
plans in ``messages.py``.
"""

# Timestamps are naive UTC, as Spark returns them.
# Decoded events: copies of one message count once; a value is malformed when
# null or empty, when it has fewer than nine comma-separated fields after one
# leading and one trailing quote come off, or when field 5 or 6 is not a
# finite decimal number.  Empty and "nan" text cells become null.
DECODED_EVENTS_CTE = r"""
msgs AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', msg_ts) AS msg_ts, value FROM node_messages),
unq AS (
  SELECT *, CASE WHEN v1 LIKE '%"' THEN substr(v1, 1, length(v1) - 1) ELSE v1 END AS v2
  FROM (SELECT *, CASE WHEN value LIKE '"%' THEN substr(value, 2) ELSE value END AS v1 FROM msgs)
),
split AS (SELECT *, string_split(v2, ',') AS parts FROM unq),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(parts[5] AS DOUBLE) END AS lat_v,
    CASE WHEN regexp_full_match(parts[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(parts[6] AS DOUBLE) END AS lon_v
  FROM split
),
status AS (
  SELECT *,
    CASE WHEN value IS NULL OR value = '' THEN 'null_or_empty'
         WHEN len(parts) < 9 THEN 'too_few_fields'
         WHEN lat_v IS NULL OR lon_v IS NULL OR NOT isfinite(lat_v) OR NOT isfinite(lon_v) THEN 'bad_coordinate'
         ELSE 'ok' END AS status
  FROM checked
),
events AS (
  SELECT topic, "partition", "offset", msg_ts,
    CASE WHEN parts[1] IN ('', 'nan') THEN NULL ELSE parts[1] END AS node_id,
    CASE WHEN parts[2] IN ('', 'nan') THEN NULL ELSE parts[2] END AS project_id,
    CASE WHEN parts[3] IN ('', 'nan') THEN NULL ELSE parts[3] END AS vsn,
    CASE WHEN parts[4] IN ('', 'nan') THEN NULL ELSE parts[4] END AS address,
    lat_v AS lat, lon_v AS lon,
    CASE WHEN parts[7] IN ('', 'nan') THEN NULL ELSE parts[7] END AS description,
    CASE WHEN parts[8] IN ('', 'nan') THEN NULL ELSE parts[8] END AS start_timestamp,
    CASE WHEN parts[9] IN ('', 'nan') THEN NULL ELSE parts[9] END AS end_timestamp
  FROM status WHERE status = 'ok'
)
"""

# The live fence: centre (41.788979, -87.597995), 20 km across.
FENCE_CTE = r"""
fence AS (
  SELECT 41.788979e0 AS f_lat, -87.597995e0 AS f_lon,
         10000e0 / 111320e0 AS s_lat,
         10000e0 / (40075000e0 * cos(radians(41.788979e0)) / 360e0) AS s_lon
)
"""

_INSIDE = "((lat - f_lat) / s_lat) ^ 2 + ((lon - f_lon) / s_lon) ^ 2 <= 1"
_NINE = "node_id, project_id, vsn, address, lat, lon, description, start_timestamp, end_timestamp"

DECODE_NODE_MESSAGES_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT "partition", "offset", msg_ts, {_NINE} FROM events
"""

QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT "partition", "offset", msg_ts, value, status AS reason FROM status WHERE status <> 'ok'
"""

MESSAGE_VALIDATION_SUMMARY_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT status, count(*) AS messages FROM status GROUP BY status
"""

GEOFENCE_NEXT_BATCH_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE},
seq AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM events)
SELECT "partition", "offset", {_NINE}
FROM seq, fence WHERE rn > 1 AND {_INSIDE}
"""

GEOFENCE_NEXT_SWAPPED_AXES_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE},
seq AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM events)
SELECT "partition", "offset", {_NINE}
FROM seq, fence WHERE rn > 1 AND ((lat - f_lat) / s_lon) ^ 2 + ((lon - f_lon) / s_lat) ^ 2 <= 1
"""

GEOFENCE_NEXT_BY_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE},
seq AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY "partition", "offset") AS rn
        FROM events WHERE node_id IS NOT NULL)
SELECT "partition", "offset", {_NINE}
FROM seq, fence WHERE rn > 1 AND {_INSIDE}
"""

GEOFENCE_MATCH_PAIRS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE},
seq AS (
  SELECT *,
    lag("offset") OVER w AS p_offset, lag(node_id) OVER w AS p_node_id,
    lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT "partition", p_offset AS start_offset, p_node_id AS start_node_id, p_lat AS start_lat, p_lon AS start_lon,
       "offset" AS within_offset, node_id AS within_node_id, lat AS within_lat, lon AS within_lon
FROM seq, fence WHERE rn > 1 AND {_INSIDE}
"""

ADJACENT_EVENT_PAIRS_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(node_id) OVER w AS prev_node_id, row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT "partition", prev_offset, prev_node_id, "offset", node_id FROM seq WHERE rn > 1
"""

ADJACENT_EVENT_PAIRS_BY_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("partition") OVER w AS prev_partition, lag("offset") OVER w AS prev_offset, row_number() OVER w AS rn
  FROM events WHERE node_id IS NOT NULL WINDOW w AS (PARTITION BY node_id ORDER BY "partition", "offset")
)
SELECT node_id, prev_partition, prev_offset, "partition", "offset" FROM seq WHERE rn > 1
"""

FENCE_FILTER_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE}
SELECT "partition", "offset", node_id, lat, lon FROM events, fence WHERE {_INSIDE}
"""

# Fences of the fence table: semi-axes from each fence's diameter and latitude.
FENCE_TABLE_CTE = r"""
fences AS (
  SELECT fence_id, fence_name, lat AS f_lat, lon AS f_lon,
         (diameter_m / 2) / 111320e0 AS s_lat,
         (diameter_m / 2) / (40075000e0 * cos(radians(lat)) / 360e0) AS s_lon
  FROM geofences
)
"""

MULTI_FENCE_NEXT_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_TABLE_CTE},
seq AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM events)
SELECT fence_id, "partition", "offset", node_id FROM seq JOIN fences ON {_INSIDE} WHERE rn > 1
"""

FENCE_HITS_PER_FENCE_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_TABLE_CTE}
SELECT f.fence_id, f.fence_name, count(e.lat) AS events, count(DISTINCT e.node_id) AS nodes
FROM fences f LEFT JOIN events e ON ((e.lat - f.f_lat) / f.s_lat) ^ 2 + ((e.lon - f.f_lon) / f.s_lon) ^ 2 <= 1
GROUP BY f.fence_id, f.fence_name
"""

FENCE_DAILY_NODE_COUNTS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_TABLE_CTE}
SELECT fence_id, CAST(msg_ts AS DATE) AS day, count(DISTINCT node_id) AS nodes, count(*) AS events
FROM events JOIN fences ON {_INSIDE}
GROUP BY ALL
"""

# Circular footprints 20 km across and the pairwise intersection test.
_FP = "(10000e0 / 111320e0)"


def _fp_lon(lat: str) -> str:
    return f"(10000e0 / (40075000e0 * cos(radians({lat})) / 360e0))"


def _fp_hit(a: str, b: str) -> str:
    return (
        f"((({a}lat - {b}lat) / (2 * {_FP})) ^ 2 + "
        f"(({a}lon - {b}lon) / ({_fp_lon(a + 'lat')} + {_fp_lon(b + 'lat')})) ^ 2 <= 1)"
    )


FOOTPRINT_INTERSECT_PREV_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
         row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT "partition", "offset", prev_offset, {_NINE} FROM seq
WHERE rn > 1 AND {_fp_hit('', 'p_')}
"""

FOOTPRINT_INTERSECT_PREV_BY_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
         row_number() OVER w AS rn
  FROM events WHERE node_id IS NOT NULL WINDOW w AS (PARTITION BY node_id ORDER BY "partition", "offset")
)
SELECT "partition", "offset", prev_offset, node_id, lat, lon FROM seq
WHERE rn > 1 AND {_fp_hit('', 'p_')}
"""

_HITS3_CTE = f"""
seq AS (
  SELECT *,
    lag(lat, 1) OVER w AS a_lat, lag(lon, 1) OVER w AS a_lon,
    lag(lat, 2) OVER w AS b_lat, lag(lon, 2) OVER w AS b_lon,
    lag(lat, 3) OVER w AS c_lat, lag(lon, 3) OVER w AS c_lon,
    row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
),
hits AS (
  SELECT *, CAST({_fp_hit('', 'a_')} AS INT) + CAST({_fp_hit('', 'b_')} AS INT)
            + CAST({_fp_hit('', 'c_')} AS INT) AS hits
  FROM seq WHERE rn > 3
)
"""

FOOTPRINT_INTERSECT_ALL_3_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {_HITS3_CTE}
SELECT "partition", "offset", node_id, lat, lon FROM hits WHERE hits = 3
"""

FOOTPRINT_INTERSECT_ANY_1_OF_3_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {_HITS3_CTE}
SELECT "partition", "offset", node_id, lat, lon, hits FROM hits WHERE hits >= 1
"""

FOOTPRINT_INTERSECT_ANY_2_OF_3_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {_HITS3_CTE}
SELECT "partition", "offset", node_id, lat, lon, hits FROM hits WHERE hits >= 2
"""

FOOTPRINT_OVERLAP_RUNS_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
),
marked AS (
  SELECT *, CASE WHEN rn > 1 AND {_fp_hit('', 'p_')} THEN 0 ELSE 1 END AS is_start FROM seq
),
runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run_no FROM marked
)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS events
FROM runs GROUP BY topic, "partition", run_no HAVING count(*) >= 2
"""

_NODE_INSIDE_CTE = f"""
seq AS (
  SELECT *, {_INSIDE} AS inside
  FROM events, fence WHERE node_id IS NOT NULL
),
nseq AS (
  SELECT *, lag(inside) OVER w AS p_inside, lag("offset") OVER w AS prev_offset, row_number() OVER w AS rn
  FROM seq WINDOW w AS (PARTITION BY node_id ORDER BY "partition", "offset")
)
"""

FENCE_ENTRIES_BY_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE}, {_NODE_INSIDE_CTE}
SELECT node_id, "partition", prev_offset, "offset", msg_ts FROM nseq WHERE rn > 1 AND inside AND NOT p_inside
"""

FENCE_EXITS_BY_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE}, {_NODE_INSIDE_CTE}
SELECT node_id, "partition", prev_offset, "offset", msg_ts FROM nseq WHERE rn > 1 AND NOT inside AND p_inside
"""

NODE_DWELL_IN_FENCE_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE}, {_NODE_INSIDE_CTE},
runs AS (
  SELECT *, sum(CASE WHEN inside AND (rn = 1 OR NOT p_inside) THEN 1 ELSE 0 END)
              OVER (PARTITION BY node_id ORDER BY "partition", "offset") AS run_no
  FROM nseq
)
SELECT node_id, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS first_offset,
       arg_max("offset", ("partition", "offset")) AS last_offset,
       count(*) AS events,
       arg_min(msg_ts, ("partition", "offset")) AS first_ts,
       arg_max(msg_ts, ("partition", "offset")) AS last_ts
FROM runs WHERE inside GROUP BY node_id, run_no
"""

REPORTING_GAPS_PER_NODE_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(msg_ts) OVER w AS prev_ts, row_number() OVER w AS rn
  FROM events WHERE node_id IS NOT NULL WINDOW w AS (PARTITION BY node_id ORDER BY "partition", "offset")
)
SELECT node_id, prev_offset, "offset", (epoch_us(msg_ts) - epoch_us(prev_ts)) / 1e6 AS gap_s
FROM seq WHERE rn > 1 AND epoch_us(msg_ts) - epoch_us(prev_ts) > 3600000000
"""

RUNNING_MESSAGE_COUNT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM node_messages)
SELECT "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") AS received FROM msgs
"""

FIRST_MESSAGES_BY_OFFSET_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', msg_ts) AS msg_ts, value FROM node_messages)
SELECT "partition", "offset", msg_ts, value FROM msgs ORDER BY "partition", "offset" LIMIT 1000
"""

LATE_MESSAGES_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', msg_ts) AS msg_ts FROM node_messages),
hi AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM msgs
)
SELECT "partition", "offset", msg_ts, (epoch_us(high) - epoch_us(msg_ts)) / 1e6 AS lateness_s
FROM hi WHERE msg_ts < high
"""

OFFSET_GAPS_PER_PARTITION_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM node_messages),
s AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev AS after_offset, "offset" AS before_offset, "offset" - prev - 1 AS missing
FROM s WHERE "offset" - prev > 1
"""

MESSAGES_PER_NODE_HOURLY_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT node_id, date_trunc('hour', msg_ts) AS hour, count(*) AS messages
FROM events WHERE node_id IS NOT NULL GROUP BY ALL
"""

NODE_UPTIME_DAILY_SQL = f"""
WITH {DECODED_EVENTS_CTE},
active AS (
  SELECT node_id, CAST(msg_ts AS DATE) AS day, count(DISTINCT hour(msg_ts)) AS hours
  FROM events WHERE node_id IS NOT NULL AND msg_ts IS NOT NULL GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT node_id FROM active), (SELECT DISTINCT day FROM active))
SELECT node_id, day, CAST(coalesce(hours, 0) AS INTEGER) AS hours, coalesce(hours, 0) / 24 AS uptime
FROM grid LEFT JOIN active USING (node_id, day)
"""

NODE_POSITION_JUMPS_SQL = f"""
WITH {DECODED_EVENTS_CTE},
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(msg_ts) OVER w AS prev_ts,
         lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, row_number() OVER w AS rn
  FROM events WHERE node_id IS NOT NULL WINDOW w AS (PARTITION BY node_id ORDER BY "partition", "offset")
),
moves AS (
  SELECT *,
    2 * 6371.0088e0 * asin(sqrt(least(1e0,
      pow(sin((radians(lat) - radians(p_lat)) / 2), 2)
      + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(p_lon)) / 2), 2)))) AS distance_km,
    (epoch_us(msg_ts) - epoch_us(prev_ts)) / 1e6 AS gap_s
  FROM seq WHERE rn > 1
)
SELECT node_id, "partition", prev_offset, "offset", distance_km, gap_s FROM moves
WHERE distance_km > 0 AND (gap_s <= 0 OR distance_km / (gap_s / 3600e0) > 150e0)
"""

FENCE_TRANSITIONS_HOURLY_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_TABLE_CTE},
located AS (SELECT * FROM events WHERE node_id IS NOT NULL),
per_fence AS (
  SELECT f.fence_id, e.node_id, e."partition", e."offset", e.msg_ts,
         coalesce(((e.lat - f.f_lat) / f.s_lat) ^ 2 + ((e.lon - f.f_lon) / f.s_lon) ^ 2 <= 1, false) AS inside
  FROM located e, fences f
),
seq AS (
  SELECT *, lag(inside) OVER (PARTITION BY fence_id, node_id ORDER BY "partition", "offset") AS was_inside
  FROM per_fence
)
SELECT fence_id, date_trunc('hour', msg_ts) AS hour,
       count(*) FILTER (WHERE inside AND NOT was_inside) AS entries,
       count(*) FILTER (WHERE was_inside AND NOT inside) AS exits
FROM seq WHERE was_inside IS NOT NULL AND inside <> was_inside
GROUP BY ALL
"""

FENCE_TRIPS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_TABLE_CTE},
inside AS (
  SELECT e.node_id, e.msg_ts, e."partition", e."offset", list(f.fence_id) AS held
  FROM events e JOIN fences f ON ((e.lat - f.f_lat) / f.s_lat) ^ 2 + ((e.lon - f.f_lon) / f.s_lon) ^ 2 <= 1
  WHERE e.node_id IS NOT NULL GROUP BY ALL
),
seq AS (
  SELECT *, lag(held) OVER w AS before, lag(msg_ts) OVER w AS since FROM inside
  WINDOW w AS (PARTITION BY node_id ORDER BY msg_ts, "partition", "offset")
)
SELECT a.fence_id AS from_fence_id, b.fence_id AS to_fence_id, count(*) AS trips, count(DISTINCT node_id) AS nodes,
       avg(epoch_us(msg_ts) - epoch_us(since)) / 1e6 AS mean_s
FROM seq, fences a, fences b
WHERE list_contains(before, a.fence_id) AND NOT list_contains(held, a.fence_id)
  AND list_contains(held, b.fence_id) AND NOT list_contains(before, b.fence_id)
GROUP BY ALL
"""

# A stream's final result; times are compared on each partition's clock.
STREAM_FENCE_OVERSTAYS = f"""
WITH {DECODED_EVENTS_CTE}, {FENCE_CTE},
timed AS (
  SELECT topic, "partition", "offset", msg_ts, node_id, {_INSIDE} AS inside,
         max(msg_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS clock
  FROM events, fence WHERE node_id IS NOT NULL
),
seq AS (
  SELECT *, lag(inside) OVER (PARTITION BY topic, "partition", node_id ORDER BY "offset") AS was_inside FROM timed
),
due AS (
  SELECT e.topic, e."partition", e.node_id, e."offset", e.msg_ts, min(d."offset") AS alert_offset
  FROM seq e JOIN timed d ON d.topic = e.topic AND d."partition" = e."partition" AND d.clock > e.clock + INTERVAL 3600 SECOND
  WHERE e.inside AND NOT e.was_inside GROUP BY ALL
)
SELECT "partition", node_id, "offset" AS entry_offset, msg_ts AS entry_ts, alert_offset FROM due
WHERE NOT EXISTS (
  SELECT 1 FROM timed x WHERE x.topic = due.topic AND x."partition" = due."partition" AND x.node_id = due.node_id
    AND NOT x.inside AND x."offset" > due."offset" AND x."offset" < due.alert_offset
)
"""

# Online periods: a node's messages in order of time, cut where it was silent for more than an hour.
STREAM_ONLINE_PERIODS = f"""
WITH {DECODED_EVENTS_CTE},
cut AS (
  SELECT *, CASE WHEN msg_ts - lag(msg_ts) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
  FROM events WHERE node_id IS NOT NULL WINDOW w AS (PARTITION BY node_id ORDER BY msg_ts)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY node_id ORDER BY msg_ts, begins DESC ROWS UNBOUNDED PRECEDING) AS period FROM cut)
SELECT node_id, min(msg_ts) AS start_ts, max(msg_ts) AS end_ts, count(*) AS messages FROM numbered GROUP BY node_id, period
"""
