"""Reference SQL (DuckDB dialect) for the load results that do not depend on open key values.

Offered rows are the valid rows of runs that pass the gate; a fact is new when its measure id
is absent from gold_facts, and the first offer in load order (run_ts, run_id, payload position)
of each new id is the one inserted.
"""

from __future__ import annotations

from airlake.operators.quality_sql import QUALITY_GATE_SQL, QUALITY_REPORT_SQL, SOUND_RUNS, TAGGED, _is_array

_LOAD_ORDER = (
    "run_ts, run_id, file_id IS NOT NULL, coalesce(shard, -1), coalesce(file_id, -1), record_pos, value_pos"
)

OFFERED = f"""
  SELECT * FROM ({TAGGED})
  WHERE reject_reasons IS NULL AND run_id IN (SELECT run_id FROM ({QUALITY_GATE_SQL}) WHERE passed)
"""

FIRST_OFFERS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY {_LOAD_ORDER}) AS k
    FROM ({OFFERED}) WHERE measure_id NOT IN (SELECT measure_id FROM gold_facts)
  ) WHERE k = 1
"""

LOAD_COUNTS_SQL = f"""
SELECT g.run_id, coalesce(o.n, 0) AS n_offered, coalesce(i.n, 0) AS n_inserted,
       coalesce(o.n, 0) - coalesce(i.n, 0) AS n_ignored
FROM (SELECT run_id FROM ({QUALITY_GATE_SQL}) WHERE passed) g
LEFT JOIN (SELECT run_id, count(*) AS n FROM ({OFFERED}) GROUP BY run_id) o ON o.run_id = g.run_id
LEFT JOIN (SELECT run_id, count(*) AS n FROM ({FIRST_OFFERS}) GROUP BY run_id) i ON i.run_id = g.run_id
"""

RUN_SUMMARY_SQL = f"""
SELECT q.run_id, CASE WHEN q.conformity_pct >= 50 THEN 'loaded' ELSE 'quality_alert' END AS status,
       q.n_total AS n_fetched, q.n_valid, q.n_rejected,
       CASE WHEN q.conformity_pct >= 50 THEN coalesce(l.n_inserted, 0) ELSE 0 END AS n_inserted,
       CASE WHEN q.conformity_pct >= 50 THEN coalesce(l.n_ignored, 0) ELSE 0 END AS n_ignored
FROM ({QUALITY_REPORT_SQL}) q LEFT JOIN ({LOAD_COUNTS_SQL}) l ON l.run_id = q.run_id
"""

REPLAY_CHECK_SQL = f"""
SELECT run_id, n_offered, n_inserted AS n_inserted_first, 0 AS n_inserted_second, n_offered AS n_ignored_second,
       (SELECT count(*) FROM gold_facts) + (SELECT count(*) FROM ({FIRST_OFFERS})) AS facts_after_first,
       (SELECT count(*) FROM gold_facts) + (SELECT count(*) FROM ({FIRST_OFFERS})) AS facts_after_second
FROM ({LOAD_COUNTS_SQL})
"""

_RECORDS = f"""
  SELECT run_id FROM feed_records
  UNION ALL
  SELECT run_id FROM (
    SELECT run_id, unnest(from_json(payload, '["JSON"]')) AS e FROM landed_payloads WHERE {_is_array("payload")}
  ) WHERE json_type(e) = 'OBJECT'
"""

BRONZE_ARCHIVE_SQL = f"""
SELECT r.run_id, coalesce(r.logical_date, CAST(r.run_ts AS DATE)) AS run_date, coalesce(c.n, 0) AS n_records
FROM ({SOUND_RUNS}) r LEFT JOIN (SELECT run_id, count(*) AS n FROM ({_RECORDS}) GROUP BY run_id) c
  ON c.run_id = r.run_id
"""

SILVER_WRITE_SQL = f"""
SELECT run_id, run_ts, file_id, shard, record_pos, value_pos, measure_id, reading_id, sensor_id, sensor_type,
       manufacturer, location_id, latitude, longitude, altitude, indoor, country, pollutant_code, raw_value,
       value, ts_utc, local_date, local_hour
FROM ({TAGGED}) WHERE reject_reasons IS NULL
"""

QUARANTINE_WRITE_SQL = f"""
SELECT run_id, file_id, record_pos, value_pos, measure_id, sensor_id, location_id, pollutant_code, raw_value,
       value, ts_utc, reject_reasons
FROM ({TAGGED}) WHERE reject_reasons IS NOT NULL
"""

SILVER_SCAN_SQL = f"""
SELECT run_id, file_id, record_pos, value_pos, measure_id, sensor_id, location_id, pollutant_code, value,
       ts_utc, local_date, local_hour
FROM ({TAGGED}) WHERE reject_reasons IS NULL
"""

WAREHOUSE_TABLES_SQL = """
SELECT 'dim_date' AS table_name, 0 AS n_rows
UNION ALL SELECT 'dim_pollutant', 0
UNION ALL SELECT 'dim_sensor', count(*) FROM gold_sensors
UNION ALL SELECT 'dim_location', count(*) FROM gold_locations
UNION ALL SELECT 'fact_measurement', count(*) FROM gold_facts
UNION ALL SELECT 'ingestion_log', count(*) FROM run_log
UNION ALL SELECT 'quality_log', count(*) FROM rule_log
"""

LOCATION_DRIFT_SQL = f"""
WITH dim AS (
  SELECT location_id, arg_min(struct_pack(lat := latitude, lon := longitude), location_key) AS d
  FROM gold_locations GROUP BY location_id
),
rows AS (
  SELECT location_id, run_ts, run_id, file_id, shard, record_pos, value_pos,
         TRY_CAST(latitude AS DECIMAL(9,6)) AS lat6, TRY_CAST(longitude AS DECIMAL(9,6)) AS lon6
  FROM ({TAGGED})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT r.location_id, d.d.lat AS dim_latitude, d.d.lon AS dim_longitude, count(*) AS n_differing,
       arg_max(r.lat6, ({_LOAD_ORDER.replace("run_ts", "r.run_ts")})) AS last_latitude,
       arg_max(r.lon6, ({_LOAD_ORDER.replace("run_ts", "r.run_ts")})) AS last_longitude
FROM rows r JOIN dim d ON d.location_id = r.location_id
WHERE r.lat6 IS DISTINCT FROM d.d.lat OR r.lon6 IS DISTINCT FROM d.d.lon
GROUP BY r.location_id, d.d.lat, d.d.lon
"""

REFERENCE_SQL = {
    "load_counts": LOAD_COUNTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "ingest_batch": RUN_SUMMARY_SQL,
    "replay_check": REPLAY_CHECK_SQL,
    "bronze_archive": BRONZE_ARCHIVE_SQL,
    "silver_write": SILVER_WRITE_SQL,
    "quarantine_write": QUARANTINE_WRITE_SQL,
    "silver_scan": SILVER_SCAN_SQL,
    "warehouse_tables": WAREHOUSE_TABLES_SQL,
    "location_drift": LOCATION_DRIFT_SQL,
}
