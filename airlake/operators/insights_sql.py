"""Reference SQL (DuckDB dialect) for the trends, episodes and device views, each in its plainest form.

Windows and neighbours are found by joining every pair that may belong together, so these statements
suit small tables only.
"""

from __future__ import annotations

from airlake.operators.analytics_sql import _mean, _pct1
from airlake.operators.quality_sql import _ENTRIES, _TS_SHAPE, SOUND_RUNS, TAGGED, _double, _long
from airlake.operators.warehouse_sql import _LOAD_ORDER, FIRST_OFFERS, OFFERED

# New members get keys below zero from their own ids; only existing keys are stored anywhere.
SENSORS = f"""
  SELECT sensor_id, sensor_key FROM gold_sensors
  UNION ALL SELECT DISTINCT sensor_id, -1 - sensor_id FROM ({OFFERED})
  WHERE sensor_id NOT IN (SELECT sensor_id FROM gold_sensors)
"""

LOCATIONS = f"""
  SELECT location_id, location_key, latitude, longitude, indoor FROM gold_locations
  UNION ALL SELECT location_id, -1 - location_id, f.lat, f.lon, f.indoor FROM (
    SELECT location_id, arg_min(struct_pack(lat := TRY_CAST(latitude AS DECIMAL(9,6)),
             lon := TRY_CAST(longitude AS DECIMAL(9,6)), indoor := indoor), ({_LOAD_ORDER})) AS f
    FROM ({OFFERED}) WHERE location_id NOT IN (SELECT location_id FROM gold_locations) GROUP BY location_id
  )
"""

FACTS = f"""
  SELECT measure_id, local_hour, sensor_key, location_key, pollutant_key, value, ts_utc FROM gold_facts
  UNION ALL
  SELECT o.measure_id, o.local_hour, s.k, l.k, CASE o.pollutant_code WHEN 'P0' THEN 1 WHEN 'P1' THEN 2 ELSE 3 END,
         CAST(o.value AS DECIMAL(18,6)), o.ts_utc
  FROM ({FIRST_OFFERS}) o
  JOIN (SELECT sensor_id, min(sensor_key) AS k FROM ({SENSORS}) GROUP BY sensor_id) s ON s.sensor_id = o.sensor_id
  JOIN (SELECT location_id, min(location_key) AS k FROM ({LOCATIONS}) GROUP BY location_id) l
    ON l.location_id = o.location_id
"""

READINGS = f"""
  facts AS MATERIALIZED ({FACTS}), locations AS MATERIALIZED ({LOCATIONS}),
  readings AS MATERIALIZED (
    SELECT l.location_id, f.* FROM facts f JOIN locations l ON l.location_key = f.location_key
    WHERE f.pollutant_key = 3 AND l.indoor = false
      AND l.latitude BETWEEN 48.5 AND 49.1 AND l.longitude BETWEEN 1.9 AND 2.9
  )
"""

DASHBOARD_HISTORY_SQL = f"""
WITH {READINGS},
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts_utc)), (SELECT max(ts_utc) FROM facts), INTERVAL 1 HOUR)) AS as_of
  FROM readings
),
cards AS (
  SELECT as_of, count(*) AS n, {_mean()} AS pm25_mean,
         {_pct1("count(*) FILTER (value > 15)", "count(*)")} AS pct_above_threshold,
         count(DISTINCT sensor_key) AS active_sensors
  FROM hours JOIN readings ON ts_utc BETWEEN as_of - INTERVAL 24 HOUR AND as_of GROUP BY as_of
),
means AS (
  SELECT as_of, local_hour, CAST(sum(value) AS DOUBLE) / count(*) AS m
  FROM hours JOIN readings ON ts_utc BETWEEN as_of - INTERVAL 7 DAY AND as_of GROUP BY as_of, local_hour
)
SELECT cards.*, best_hour FROM cards
JOIN (SELECT as_of, arg_min(local_hour, (m, local_hour)) AS best_hour FROM means GROUP BY as_of) b
  ON b.as_of = cards.as_of
"""

POLLUTION_EPISODES_SQL = f"""
WITH {READINGS},
polluted AS (
  SELECT location_id, date_trunc('hour', ts_utc) AS h, count(*) AS n, {_mean()} AS m
  FROM readings GROUP BY ALL HAVING sum(value) > 15 * count(*)
),
starts AS (
  SELECT location_id, h FROM polluted p
  WHERE NOT EXISTS (SELECT 1 FROM polluted q WHERE q.location_id = p.location_id AND q.h = p.h - INTERVAL 1 HOUR)
)
SELECT p.location_id, s.h AS start_ts, max(p.h) + INTERVAL 1 HOUR AS end_ts, count(*) AS n_hours,
       CAST(sum(p.n) AS BIGINT) AS n_readings, max(p.m) AS peak_mean
FROM polluted p ASOF JOIN starts s ON s.location_id = p.location_id AND s.h <= p.h
GROUP BY p.location_id, s.h
"""

HUMIDITY_MATCH_SQL = f"""
WITH humid AS MATERIALIZED (
  SELECT * FROM (
    SELECT {_long("lid")} AS location_id, {_double("vvalue")} AS humidity,
           CASE WHEN regexp_full_match(ts_text, '{_TS_SHAPE}') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM ({_ENTRIES}) WHERE vtype = 'humidity' AND run_id IN (SELECT run_id FROM ({SOUND_RUNS}))
  ) WHERE location_id IS NOT NULL AND ts IS NOT NULL AND humidity BETWEEN 0 AND 100
),
rows AS MATERIALIZED (SELECT * FROM ({TAGGED}) WHERE reject_reasons IS NULL AND pollutant_code = 'P2'),
matched AS (
  SELECT r.run_id, r.file_id, r.record_pos, r.value_pos,
         arg_min(struct_pack(h := humidity, ts := ts), (abs(epoch(r.ts_utc) - epoch(ts)), ts, humidity)) AS m
  FROM rows r JOIN humid h ON h.location_id = r.location_id AND abs(epoch(r.ts_utc) - epoch(ts)) <= 900
  GROUP BY ALL
)
SELECT r.run_id, r.file_id, r.record_pos, r.value_pos, r.location_id, r.ts_utc, r.value,
       m.h AS humidity, m.ts AS humidity_ts
FROM rows r LEFT JOIN matched m ON m.run_id = r.run_id AND m.file_id IS NOT DISTINCT FROM r.file_id
  AND m.record_pos = r.record_pos AND m.value_pos = r.value_pos
"""

SENSOR_BIAS_SQL = f"""
WITH facts AS MATERIALIZED ({FACTS}), locations AS MATERIALIZED ({LOCATIONS}), sensors AS MATERIALIZED ({SENSORS}),
hourly AS MATERIALIZED (
  SELECT s.sensor_id, floor(l.latitude * 10) AS a, floor(l.longitude * 10) AS b, date_trunc('hour', f.ts_utc) AS h,
         CAST(sum(f.value) AS DOUBLE) / count(*) AS own
  FROM facts f JOIN sensors s ON s.sensor_key = f.sensor_key JOIN locations l ON l.location_key = f.location_key
  WHERE f.pollutant_key = 3 AND l.indoor = false AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT x.sensor_id, x.own, median(y.own) AS m
  FROM hourly x JOIN hourly y ON y.a = x.a AND y.b = x.b AND y.h = x.h AND y.sensor_id <> x.sensor_id
  GROUP BY x.sensor_id, x.a, x.b, x.h, x.own
)
SELECT sensor_id, count(*) AS n_hours, avg(own) AS own_mean, avg(m) AS others_mean FROM compared GROUP BY sensor_id
"""

SENSOR_SILENCE_SQL = f"""
WITH instants AS MATERIALIZED (SELECT DISTINCT sensor_id, ts_utc AS t FROM ({TAGGED}) WHERE reject_reasons IS NULL),
span AS (SELECT max(run_ts) AS e FROM feed_runs),
gaps AS (
  SELECT sensor_id, t AS a, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS b, false AS o FROM instants
  UNION ALL SELECT sensor_id, max(t), e, true FROM instants, span GROUP BY sensor_id, e HAVING e > max(t)
),
longest AS (
  SELECT sensor_id, arg_max(struct_pack(a := a, b := b, o := o), (b - a, -epoch_us(a))) AS g
  FROM gaps WHERE b IS NOT NULL GROUP BY sensor_id
)
SELECT s.sensor_id, g.a AS gap_start, g.b AS gap_end,
       coalesce((epoch_us(g.b) - epoch_us(g.a)) // 1000000, 0) AS gap_seconds, coalesce(g.o, false) AS is_open
FROM (SELECT DISTINCT sensor_id FROM instants) s LEFT JOIN longest l ON l.sensor_id = s.sensor_id
"""

WAREHOUSE_REPAIR_SQL = """
SELECT measure_id, date_key, local_hour, sensor_key, location_key, pollutant_key, value, ts_utc, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY ts_utc, sensor_key, location_key, pollutant_key,
                               value, date_key, local_hour, run_id NULLS LAST) AS place
  FROM gold_facts
  WHERE sensor_key IN (SELECT sensor_key FROM gold_sensors) AND pollutant_key IN (1, 2, 3)
    AND location_key IN (SELECT location_key FROM gold_locations)
) WHERE place = 1
"""

REFERENCE_SQL = {
    "dashboard_history": DASHBOARD_HISTORY_SQL,
    "pollution_episodes": POLLUTION_EPISODES_SQL,
    "humidity_match": HUMIDITY_MATCH_SQL,
    "sensor_bias": SENSOR_BIAS_SQL,
    "sensor_silence": SENSOR_SILENCE_SQL,
}
