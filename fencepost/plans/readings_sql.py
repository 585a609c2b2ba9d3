"""Reference SQL (DuckDB dialect) for the reading jobs, used by the tests.

Timestamps are naive UTC, as Spark returns them.
"""

# Registrations as time intervals; a reading takes the position of the
# in-force registration with the latest start (each stored row kept).
LOCATED_CTE = r"""
regs AS (
  SELECT node_id, lat, lon,
         try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS s,
         try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS e
  FROM sensor_nodes
),
numbered AS (
  SELECT * REPLACE (timezone('UTC', reading_ts) AS reading_ts), row_number() OVER () AS rid FROM READINGS_SOURCE
),
matched AS (
  SELECT r.*, g.lat, g.lon, row_number() OVER (PARTITION BY r.rid ORDER BY g.s DESC) AS k
  FROM numbered r LEFT JOIN regs g
    ON g.node_id = r.node_id AND g.s <= r.reading_ts
   AND (g.e IS NULL OR r.reading_ts < g.e)
),
located AS (
  SELECT reading_ts, node_id, subsystem, sensor, parameter, value_raw, value_hrf, source_file, lat, lon
  FROM matched WHERE k = 1
)
"""

_ALL_ROWS = LOCATED_CTE.replace("READINGS_SOURCE", "sensor_readings")
_DISTINCT_ROWS = LOCATED_CTE.replace("READINGS_SOURCE", "(SELECT DISTINCT * FROM sensor_readings)")

_NUMERIC = r"""CASE WHEN regexp_full_match(value_hrf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(value_hrf AS DOUBLE)) THEN TRY_CAST(value_hrf AS DOUBLE) END"""

_FENCES = r"""
fences AS (
  SELECT fence_id, lat AS f_lat, lon AS f_lon, (diameter_m / 2) / 111320e0 AS s_lat,
         (diameter_m / 2) / (40075000e0 * cos(radians(lat)) / 360e0) AS s_lon
  FROM geofences
)
"""
_INSIDE = "((lat - f_lat) / s_lat) ^ 2 + ((lon - f_lon) / s_lon) ^ 2 <= 1"

READINGS_LOCATED_SQL = f"WITH {_ALL_ROWS} SELECT * FROM located"

READINGS_IN_FENCE_SQL = f"""
WITH {_ALL_ROWS}
SELECT * FROM located
WHERE ((lat - 41.788979e0) / (10000e0 / 111320e0)) ^ 2
    + ((lon + 87.597995e0) / (10000e0 / (40075000e0 * cos(radians(41.788979e0)) / 360e0))) ^ 2 <= 1
"""

FENCE_PARAMETER_STATS_SQL = f"""
WITH {_DISTINCT_ROWS}, {_FENCES},
num AS (SELECT *, {_NUMERIC} AS v FROM located)
SELECT fence_id, subsystem, sensor, parameter, count(*) AS readings, avg(v) AS mean_value,
       min(v) AS min_value, max(v) AS max_value
FROM num JOIN fences ON {_INSIDE} WHERE v IS NOT NULL GROUP BY ALL
"""

FENCE_READING_COVERAGE_DAILY_SQL = f"""
WITH {_DISTINCT_ROWS}, {_FENCES}
SELECT fence_id, CAST(reading_ts AS DATE) AS day, count(*) AS readings,
       count(DISTINCT node_id) AS nodes
FROM located JOIN fences ON {_INSIDE} GROUP BY ALL
"""

HOURLY_PARAMETER_MEANS_PER_NODE_SQL = f"""
WITH num AS (SELECT *, {_NUMERIC} AS v FROM (SELECT DISTINCT * FROM sensor_readings))
SELECT node_id, subsystem, sensor, parameter, date_trunc('hour', timezone('UTC', reading_ts)) AS hour,
       count(*) AS readings, avg(v) AS mean_value
FROM num WHERE v IS NOT NULL GROUP BY ALL
"""

LATE_READINGS_PER_FILE_SQL = r"""
WITH r AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE)
           - CAST(timezone('UTC', reading_ts) AS DATE) AS lag
  FROM sensor_readings
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(greatest(max(lag), 0) AS INT) AS max_days_late
FROM r GROUP BY source_file
"""

RECORDS_PER_FILE_SQL = """
SELECT source_file, count(*) AS records FROM sensor_readings GROUP BY ROLLUP (source_file)
"""

LOAD_READINGS_TABLE_SQL = f"""
SELECT CAST(timezone('UTC', reading_ts) AS DATE) AS day, timezone('UTC', reading_ts) AS reading_ts, node_id, subsystem, sensor, parameter,
       CASE WHEN regexp_full_match(value_raw, '[0-9]+') AND TRY_CAST(value_raw AS INTEGER) <= 65535 THEN TRY_CAST(value_raw AS INTEGER) END AS raw_value,
       {_NUMERIC} AS value, source_file
FROM (SELECT DISTINCT * FROM sensor_readings)
"""

NODE_VS_AREA_MEANS_SQL = f"""
WITH {_DISTINCT_ROWS},
placed AS (
  SELECT node_id, subsystem, sensor, parameter, {_NUMERIC} AS v,
         concat_ws('/', floor(lat * 20), floor(lon * 20), CAST(reading_ts AS DATE)) AS place
  FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL
),
numbers AS (SELECT * FROM placed WHERE v IS NOT NULL),
compared AS (
  SELECT a.node_id, a.subsystem, a.sensor, a.parameter, a.v, (
    SELECT avg(b.v) FROM numbers b
    WHERE b.place = a.place AND b.subsystem IS NOT DISTINCT FROM a.subsystem AND b.sensor IS NOT DISTINCT FROM a.sensor
      AND b.parameter IS NOT DISTINCT FROM a.parameter AND b.node_id IS DISTINCT FROM a.node_id
  ) AS others FROM numbers a
)
SELECT node_id, subsystem, sensor, parameter, count(*) AS readings, avg(v) AS node_mean, avg(others) AS area_mean
FROM compared WHERE others IS NOT NULL GROUP BY ALL
"""

DUST_ALARM_EPISODES_SQL = f"""
WITH series AS (
  SELECT node_id, subsystem, sensor, timezone('UTC', reading_ts) AS ts, max({_NUMERIC}) AS v
  FROM sensor_readings WHERE parameter = 'pm2_5' GROUP BY ALL HAVING v IS NOT NULL
),
marked AS (
  SELECT *, count(*) FILTER (WHERE v < 50) OVER (
    PARTITION BY node_id, subsystem, sensor ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lows
  FROM series
)
SELECT node_id, subsystem, sensor, min(ts) FILTER (WHERE v > 100), max(ts) FILTER (WHERE v > 100),
       count(*) FILTER (WHERE v > 100) AS readings, max(v), min(ts) FILTER (WHERE v < 50)
FROM marked GROUP BY node_id, subsystem, sensor, lows HAVING readings >= 3
"""
