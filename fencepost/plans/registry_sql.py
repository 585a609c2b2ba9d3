"""Reference SQL (DuckDB dialect) for the registry jobs, used by the tests."""

from fencepost.plans.messages_sql import DECODED_EVENTS_CTE, FENCE_CTE

_NINE = "node_id, project_id, vsn, address, lat, lon, description, start_timestamp, end_timestamp"

# The current registry: per node_id the row with the greatest start_timestamp text.
CURRENT_CTE = f"""
current AS (
  SELECT {_NINE} FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY start_timestamp DESC) AS rn FROM sensor_nodes
  ) WHERE rn = 1
)
"""

_INSIDE = "((lat - f_lat) / s_lat) ^ 2 + ((lon - f_lon) / s_lon) ^ 2 <= 1"

LATEST_NODE_REGISTRY_SQL = f"""
WITH {CURRENT_CTE} SELECT * FROM current
"""

REGISTRY_NODES_IN_FENCE_SQL = f"""
WITH {FENCE_CTE}
SELECT node_id, start_timestamp, lat, lon FROM sensor_nodes, fence WHERE {_INSIDE}
"""

NODES_PER_PROJECT_IN_FENCE_SQL = f"""
WITH {CURRENT_CTE}, {FENCE_CTE}
SELECT project_id, count(*) AS nodes,
       count(*) FILTER (WHERE coalesce({_INSIDE}, false)) AS in_fence,
       count(end_timestamp) AS ended
FROM current, fence GROUP BY project_id
"""

COLOCATED_NODES_SQL = f"""
WITH {CURRENT_CTE}
SELECT lat, lon, count(*) AS nodes, list_sort(list(node_id)) AS node_ids
FROM current WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(*) >= 2
"""

# 500 m footprints and the pairwise test, brute force over all pairs.
_S_LAT = "(250e0 / 111320e0)"


def _s_lon(lat: str) -> str:
    return f"(250e0 / (40075000e0 * cos(radians({lat})) / 360e0))"


NODE_FOOTPRINT_NEIGHBOURS_SQL = f"""
WITH {CURRENT_CTE},
loc AS (SELECT node_id, lat, lon FROM current WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.node_id, count(b.node_id) AS neighbours
FROM loc a LEFT JOIN loc b ON a.node_id <> b.node_id
  AND ((a.lat - b.lat) / (2 * {_S_LAT})) ^ 2 + ((a.lon - b.lon) / ({_s_lon('a.lat')} + {_s_lon('b.lat')})) ^ 2 <= 1
GROUP BY a.node_id
"""

REGISTRY_MERGE_FROM_MESSAGES_SQL = f"""
WITH {CURRENT_CTE}, {DECODED_EVENTS_CTE},
last AS (
  SELECT {_NINE} FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM events WHERE node_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT {_NINE}, 'message' AS source FROM last
UNION ALL
SELECT {_NINE}, 'registry' AS source FROM current WHERE node_id NOT IN (SELECT node_id FROM last)
"""

REGISTRY_HISTORY_CONFLICTS_SQL = """
WITH regs AS (
  SELECT DISTINCT node_id, start_timestamp AS text, try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS s,
         try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS e
  FROM sensor_nodes
),
held AS (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY s, e NULLS LAST, text) AS k
  FROM regs WHERE s IS NOT NULL AND (e IS NULL OR e > s)
)
SELECT a.node_id, a.text AS earlier_start, b.text AS later_start, b.s AS overlap_start, least(a.e, b.e) AS overlap_end
FROM held a JOIN held b ON a.node_id = b.node_id AND a.k < b.k AND (a.e IS NULL OR a.e > b.s)
"""

NODE_REPORTING_AUDIT_SQL = f"""
WITH {DECODED_EVENTS_CTE},
m AS (SELECT node_id, count(*) AS n, max(msg_ts) AS t FROM events GROUP BY node_id),
r AS (SELECT node_id, count(*) AS n, max(timezone('UTC', reading_ts)) AS t FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY node_id),
ids AS (SELECT node_id FROM sensor_nodes UNION SELECT node_id FROM m UNION SELECT node_id FROM r)
SELECT node_id, node_id IN (SELECT node_id FROM sensor_nodes WHERE node_id IS NOT NULL) AS registered,
       coalesce(m.n, 0) AS messages, m.t AS last_message_ts, coalesce(r.n, 0) AS readings, r.t AS last_reading_ts
FROM ids LEFT JOIN m USING (node_id) LEFT JOIN r USING (node_id) WHERE node_id IS NOT NULL
"""
