"""Reference SQL (DuckDB dialect) for the dashboard figures and the warehouse audits.

Each constant states, over the tables registered as views under their own names, what the
matching Spark job returns. Means are rounded half-up on integers (micro-units) so that the
reference does not depend on floating-point division.
"""

from __future__ import annotations


def _mean(s: str = "sum(value)", n: str = "count(*)") -> str:
    """Half-up mean to one decimal of a decimal sum over n rows, as DOUBLE."""
    micro = f"CAST(({s}) * 1000000 AS HUGEINT)"
    return (
        f"CASE WHEN ({n}) > 0 THEN sign({micro}) * ((2 * abs({micro}) + ({n}) * 100000) "
        f"// (2 * ({n}) * 100000)) / 10.0 END"
    )


def _pct1(part: str, whole: str) -> str:
    """Half-up 100 * part / whole to one decimal, NULL when whole is 0."""
    return f"CASE WHEN ({whole}) > 0 THEN ((2000 * ({part}) + ({whole})) // (2 * ({whole}))) / 10.0 END"


def _scope(hours: int) -> str:
    return f"""
    SELECT f.measure_id, f.sensor_key, f.location_key, l.latitude, l.longitude, f.date_key,
           f.local_hour, f.value, f.ts_utc
    FROM gold_facts f
    JOIN gold_locations l ON f.location_key = l.location_key
    WHERE f.pollutant_key = 3 AND l.indoor = false
      AND l.latitude BETWEEN 48.5 AND 49.1 AND l.longitude BETWEEN 1.9 AND 2.9
      AND f.ts_utc >= (SELECT max(ts_utc) FROM gold_facts) - INTERVAL {hours} HOUR
    """


SCOPE_24H = _scope(24)
SCOPE_7D = _scope(24 * 7)

PM25_SCOPE_SQL = SCOPE_24H

POLLUTION_MAP_SQL = f"""
SELECT latitude, longitude, {_mean()} AS pm25_mean
FROM ({SCOPE_24H}) s GROUP BY latitude, longitude
"""


def _best_hour(scope: str) -> str:
    return f"""
    SELECT local_hour, {_mean()} AS pm25_mean
    FROM ({scope}) s GROUP BY local_hour
    ORDER BY CAST(sum(value) AS DOUBLE) / count(*), local_hour LIMIT 1
    """


BEST_HOUR_SQL = _best_hour(SCOPE_7D)

DASHBOARD_KPIS_SQL = f"""
SELECT
  (SELECT {_pct1("count_if(value > 15)", "count(*)")} FROM ({SCOPE_24H}) s) AS pct_above_threshold,
  (SELECT local_hour FROM ({_best_hour(SCOPE_24H)}) b) AS best_hour,
  (SELECT count(DISTINCT sensor_key) FROM ({SCOPE_24H}) s) AS active_sensors
"""

API_SUMMARY_SQL = f"""
SELECT
  (SELECT {_mean()} FROM ({SCOPE_24H}) s) AS pm25_mean_24h,
  (SELECT {_pct1("count_if(value > 15)", "count(*)")} FROM ({SCOPE_24H}) s) AS pct_above_threshold,
  (SELECT count(DISTINCT sensor_key) FROM ({SCOPE_24H}) s) AS active_sensors,
  (SELECT max(ts_utc) FROM ({SCOPE_24H}) s) AS latest_ts,
  (SELECT local_hour FROM ({_best_hour(SCOPE_7D)}) b) AS best_hour,
  15 AS who_threshold
"""

HOURLY_PROFILE_SQL = f"""
SELECT local_hour, {_mean()} AS pm25_mean
FROM ({SCOPE_7D}) s GROUP BY local_hour ORDER BY local_hour
"""


def _band(m: str) -> str:
    return f"CASE WHEN {m} <= 15 THEN 'good' WHEN {m} <= 30 THEN 'moderate' WHEN {m} IS NOT NULL THEN 'poor' END"


AIR_BANDS_SQL = f"""
SELECT latitude, longitude, pm25_mean, {_band("pm25_mean")} AS band, pm25_mean <= 15 AS within_guideline
FROM ({POLLUTION_MAP_SQL}) m
"""

HEAT_INTENSITY_SQL = f"""
SELECT latitude, longitude, CASE WHEN pm25_mean IS NOT NULL THEN least(pm25_mean / 40, 1.0) END AS weight
FROM ({POLLUTION_MAP_SQL}) m
"""

HOUR_SLOTS_SQL = f"""
SELECT h.local_hour, p.pm25_mean, {_band("p.pm25_mean")} AS band,
       coalesce(h.local_hour = (SELECT local_hour FROM ({BEST_HOUR_SQL}) b), false) AS is_best
FROM (SELECT CAST(range AS SMALLINT) AS local_hour FROM range(24)) h
LEFT JOIN ({HOURLY_PROFILE_SQL}) p ON p.local_hour = h.local_hour
ORDER BY h.local_hour
"""

GRID_MAP_SQL = f"""
WITH pts AS (
  SELECT CAST(floor(CAST(latitude * 1000000 AS BIGINT) / 100000.0) AS BIGINT) AS cy,
         CAST(floor(CAST(longitude * 1000000 AS BIGINT) / 100000.0) AS BIGINT) AS cx,
         CAST(round(pm25_mean * 10) AS BIGINT) AS tenths
  FROM ({POLLUTION_MAP_SQL}) m
)
SELECT cy / 10.0 AS cell_lat, cx / 10.0 AS cell_lon, count(*) AS n_points,
       ((2 * sum(tenths) + count(*)) // (2 * count(*))) / 10.0 AS pm25_mean
FROM pts GROUP BY cy, cx
"""

LOCATION_HOURLY_PROFILE_SQL = f"""
SELECT location_key, local_hour, count(*) AS n, {_mean()} AS pm25_mean,
       row_number() OVER (PARTITION BY location_key
                          ORDER BY CAST(sum(value) AS DOUBLE) / count(*), local_hour) = 1 AS is_best
FROM ({SCOPE_7D}) s GROUP BY location_key, local_hour
"""

WHO_EXCEEDANCE_DAYS_SQL = f"""
SELECT l.location_id, CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS local_date,
       CASE f.pollutant_key WHEN 2 THEN 'P1' ELSE 'P2' END AS pollutant_code,
       count(*) AS n, {_mean("sum(f.value)")} AS daily_mean,
       {_mean("sum(f.value)")} > CASE f.pollutant_key WHEN 2 THEN 45 ELSE 15 END AS exceeds
FROM gold_facts f JOIN gold_locations l ON f.location_key = l.location_key
WHERE f.pollutant_key IN (2, 3)
GROUP BY l.location_id, f.date_key, f.pollutant_key
"""

HOUR_DAY_PIVOT_SQL = f"""
WITH t AS (SELECT CAST(max(ts_utc) AS DATE) AS today FROM gold_facts),
rows AS (
  SELECT f.local_hour, f.value,
         date_diff('day', CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE), t.today) AS off
  FROM gold_facts f JOIN gold_locations l ON f.location_key = l.location_key, t
  WHERE f.pollutant_key = 3 AND l.indoor = false
    AND l.latitude BETWEEN 48.5 AND 49.1 AND l.longitude BETWEEN 1.9 AND 2.9
    AND f.date_key >= CAST(strftime(t.today - INTERVAL 6 DAY, '%Y%m%d') AS INTEGER)
)
SELECT local_hour,
  {", ".join(
      _mean(f"sum(value) FILTER (WHERE off = {k})", f"count(*) FILTER (WHERE off = {k})") + f" AS d{k}"
      for k in range(7)
  )}
FROM rows GROUP BY local_hour ORDER BY local_hour
"""

FACT_COUNT_SQL = "SELECT count(*) AS n_facts FROM gold_facts"

DUPLICATE_KEYS_SQL = """
SELECT measure_id, count(*) AS occurrences FROM gold_facts GROUP BY measure_id HAVING count(*) > 1
"""

DUPLICATE_GRAINS_SQL = """
SELECT sensor_key, ts_utc, pollutant_key, count(*) AS occurrences
FROM gold_facts GROUP BY sensor_key, ts_utc, pollutant_key HAVING count(*) > 1
"""

RECENT_RUNS_SQL = """
SELECT run_id, executed_at, status, n_fetched, n_valid, n_rejected, n_inserted, n_ignored
FROM run_log ORDER BY executed_at DESC, run_id DESC LIMIT 10
"""

LATEST_RUN_QUALITY_SQL = """
SELECT run_id, rule, n_checked, n_rejected, conformity_pct, created_at FROM rule_log
WHERE run_id = (SELECT run_id FROM rule_log ORDER BY created_at DESC, run_id DESC LIMIT 1)
ORDER BY rule
"""

RECENT_RULE_COUNTS_SQL = """
SELECT run_id, rule, n_rejected, conformity_pct, created_at FROM rule_log
ORDER BY created_at DESC, run_id DESC, rule ASC LIMIT 5
"""


def _extra(table: str, keys: str) -> str:
    return f"(SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM {table} GROUP BY {keys}))"


INTEGRITY_AUDIT_SQL = f"""
SELECT 'fact_pk' AS constraint_name, {_extra("gold_facts", "measure_id")} AS n_violations
UNION ALL SELECT 'fact_sensor_fk',
  (SELECT count(*) FROM gold_facts f WHERE NOT EXISTS (SELECT 1 FROM gold_sensors s WHERE s.sensor_key = f.sensor_key))
UNION ALL SELECT 'fact_location_fk',
  (SELECT count(*) FROM gold_facts f
   WHERE NOT EXISTS (SELECT 1 FROM gold_locations l WHERE l.location_key = f.location_key))
UNION ALL SELECT 'fact_pollutant_fk',
  (SELECT count(*) FROM gold_facts WHERE pollutant_key IS NULL OR pollutant_key NOT IN (1, 2, 3))
UNION ALL SELECT 'fact_not_null',
  (SELECT count(*) FROM gold_facts WHERE measure_id IS NULL OR date_key IS NULL OR local_hour IS NULL
     OR sensor_key IS NULL OR location_key IS NULL OR pollutant_key IS NULL OR value IS NULL OR ts_utc IS NULL)
UNION ALL SELECT 'sensor_unique', {_extra("gold_sensors", "sensor_key")} + {_extra("gold_sensors", "sensor_id")}
UNION ALL SELECT 'location_unique',
  {_extra("gold_locations", "location_key")} + {_extra("gold_locations", "location_id")}
UNION ALL SELECT 'ingestion_log_unique', {_extra("run_log", "run_id")}
UNION ALL SELECT 'quality_log_unique', {_extra("rule_log", "run_id, rule")}
"""

RUN_PARTITION_SQL = """
SELECT run_id, coalesce(logical_date, CAST(run_ts AS DATE)) AS run_date,
       strftime(coalesce(logical_date, CAST(run_ts AS DATE)), '%Y') AS year,
       strftime(coalesce(logical_date, CAST(run_ts AS DATE)), '%m') AS month,
       strftime(coalesce(logical_date, CAST(run_ts AS DATE)), '%d') AS day
FROM feed_runs
"""

MISSED_RUNS_SQL = """
WITH slots AS (
  SELECT CAST(strptime(substr(run_id, 12), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS slot_ts
  FROM feed_runs WHERE run_id LIKE 'scheduled\\_\\_%' ESCAPE '\\'
),
grid AS (
  SELECT unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 15 MINUTE)) AS slot_ts FROM slots
)
SELECT g.slot_ts, (SELECT max(run_ts) FROM feed_runs r WHERE r.run_ts < g.slot_ts) AS prev_run_ts
FROM grid g WHERE g.slot_ts NOT IN (SELECT slot_ts FROM slots)
"""

RUN_DELAY_SQL = """
SELECT run_id, slot_ts, run_ts, epoch_us(run_ts - slot_ts) / 1000000.0 AS delay_sec FROM (
  SELECT run_id, run_ts,
         CAST(strptime(substr(run_id, 12), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS slot_ts
  FROM feed_runs WHERE run_id LIKE 'scheduled\\_\\_%' ESCAPE '\\')
"""

LANDING_DELAY_SQL = """
SELECT l.file_id, l.run_id, l.shard, r.run_ts, l.landed_at,
       epoch_us(l.landed_at - r.run_ts) / 1000000.0 AS delay_sec
FROM landed_payloads l JOIN feed_runs r ON r.run_id = l.run_id
"""

REFERENCE_SQL = {
    "run_delay": RUN_DELAY_SQL,
    "landing_delay": LANDING_DELAY_SQL,
    "pm25_scope": PM25_SCOPE_SQL,
    "pollution_map": POLLUTION_MAP_SQL,
    "best_hour": BEST_HOUR_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "api_summary": API_SUMMARY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "air_bands": AIR_BANDS_SQL,
    "heat_intensity": HEAT_INTENSITY_SQL,
    "hour_slots": HOUR_SLOTS_SQL,
    "grid_map": GRID_MAP_SQL,
    "location_hourly_profile": LOCATION_HOURLY_PROFILE_SQL,
    "who_exceedance_days": WHO_EXCEEDANCE_DAYS_SQL,
    "hour_day_pivot": HOUR_DAY_PIVOT_SQL,
    "fact_count": FACT_COUNT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "duplicate_grains": DUPLICATE_GRAINS_SQL,
    "recent_runs": RECENT_RUNS_SQL,
    "latest_run_quality": LATEST_RUN_QUALITY_SQL,
    "recent_rule_counts": RECENT_RULE_COUNTS_SQL,
    "integrity_audit": INTEGRITY_AUDIT_SQL,
    "run_partition": RUN_PARTITION_SQL,
    "missed_runs": MISSED_RUNS_SQL,
}
