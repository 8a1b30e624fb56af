"""Reference SQL (DuckDB dialect) for the check stage: scan, normalise, rules and reports.

It restates the scan of parsed feed rows and raw landed JSON, the typing rules, the five quality
rules and the per-run reports over the tables registered as views under their own names, with
the default parameters (value_max 999, max age 60 minutes, tolerance 5 minutes, gate 50).
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _long(t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') THEN TRY_CAST(trim({t}) AS BIGINT) END"


def _double(t: str) -> str:
    x = f"trim({t})"
    return (
        f"CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), '[+-]?inf(inity)?') THEN "
        f"CASE WHEN starts_with({x}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END"
    )


def _is_array(p: str) -> str:
    return f"CASE WHEN coalesce(json_valid({p}), false) THEN json_type({p}) = 'ARRAY' ELSE false END"


_TS_SHAPE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

SOUND_RUNS = f"""
  SELECT r.* FROM feed_runs r
  WHERE r.run_id NOT IN (SELECT run_id FROM landed_payloads WHERE NOT {_is_array("payload")})
"""

_ENTRIES = f"""
  SELECT run_id, CAST(NULL AS BIGINT) AS file_id, CAST(NULL AS INTEGER) AS shard,
         CAST(record_pos AS BIGINT) AS record_pos, CAST(i - 1 AS INTEGER) AS value_pos,
         id AS rid, "timestamp" AS ts_text,
         sensor.id AS sid, sensor.sensor_type.name AS stype, sensor.sensor_type.manufacturer AS maker,
         location.id AS lid, location.latitude AS lat, location.longitude AS lon,
         location.altitude AS alt, location.indoor AS indoor, location.country AS country,
         sensordatavalues[i].id AS vid, sensordatavalues[i].value_type AS vtype,
         sensordatavalues[i].value AS vvalue
  FROM (SELECT *, generate_subscripts(sensordatavalues, 1) AS i FROM feed_records)
  UNION ALL
  SELECT run_id, file_id, shard, record_pos, CAST(j - 1 AS INTEGER) AS value_pos,
         e->>'id', e->>'timestamp',
         e->'sensor'->>'id', e->'sensor'->'sensor_type'->>'name', e->'sensor'->'sensor_type'->>'manufacturer',
         e->'location'->>'id', e->'location'->>'latitude', e->'location'->>'longitude',
         e->'location'->>'altitude', e->'location'->>'indoor', e->'location'->>'country',
         vals[j]->>'id', vals[j]->>'value_type', vals[j]->>'value'
  FROM (
    SELECT *, generate_subscripts(vals, 1) AS j FROM (
      SELECT run_id, file_id, shard, record_pos, e,
             CASE WHEN json_type(e->'sensordatavalues') = 'ARRAY'
                  THEN from_json(e->'sensordatavalues', '["JSON"]') END AS vals
      FROM (
        SELECT run_id, file_id, shard, CAST(k - 1 AS BIGINT) AS record_pos, elems[k] AS e
        FROM (
          SELECT *, generate_subscripts(elems, 1) AS k FROM (
            SELECT run_id, file_id, shard, from_json(payload, '["JSON"]') AS elems
            FROM landed_payloads
            WHERE {_is_array("payload")}
          )
        )
      ) WHERE json_type(e) = 'OBJECT'
    )
  )
"""

NORMALIZED = f"""
  SELECT x.run_id, r.run_ts, x.file_id, x.shard, x.record_pos, x.value_pos,
         {_long("x.vid")} AS measure_id, {_long("x.rid")} AS reading_id, {_long("x.sid")} AS sensor_id,
         x.stype AS sensor_type, x.maker AS manufacturer, {_long("x.lid")} AS location_id,
         {_double("x.lat")} AS latitude, {_double("x.lon")} AS longitude, {_double("x.alt")} AS altitude,
         coalesce(x.indoor NOT IN ('', '0', '0.0', 'false'), false) AS indoor, x.country,
         x.vtype AS pollutant_code, x.vvalue AS raw_value, {_double("x.vvalue")} AS value,
         CASE WHEN regexp_full_match(x.ts_text, '{_TS_SHAPE}')
              THEN try_strptime(x.ts_text, '%Y-%m-%d %H:%M:%S') END AS ts_utc
  FROM ({_ENTRIES}) x JOIN ({SOUND_RUNS}) r ON r.run_id = x.run_id
  WHERE x.vtype IN ('P0', 'P1', 'P2')
"""

MEASUREMENTS = f"""
  SELECT *, CAST(timezone('Europe/Paris', ts_utc AT TIME ZONE 'UTC') AS DATE) AS local_date,
         CAST(hour(timezone('Europe/Paris', ts_utc AT TIME ZONE 'UTC')) AS SMALLINT) AS local_hour
  FROM ({NORMALIZED})
"""

_SEQ = "file_id IS NOT NULL, coalesce(shard, -1), coalesce(file_id, -1), record_pos, value_pos"

FLAGS = f"""
  SELECT *,
    coalesce(measure_id IS NULL OR sensor_id IS NULL OR location_id IS NULL OR ts_utc IS NULL
      OR latitude IS NULL OR longitude IS NULL OR pollutant_code IS NULL OR raw_value IS NULL OR raw_value = '',
      false) AS rule_completeness,
    coalesce((raw_value IS NOT NULL AND raw_value <> '' AND value IS NULL)
      OR (value IS NOT NULL AND (isnan(value) OR value < 0 OR value > 999)), false) AS rule_value_range,
    coalesce((NOT isnan(latitude) AND abs(latitude) > 90) OR (NOT isnan(longitude) AND abs(longitude) > 180)
      OR (latitude = 0 AND longitude = 0), false) AS rule_coordinates,
    coalesce(ts_utc > run_ts + INTERVAL 5 MINUTE, false) AS rule_future,
    coalesce(
      ((pollutant_code = 'P1' AND value IS NOT NULL AND rn = p1_rn)
        OR (pollutant_code = 'P2' AND value IS NOT NULL AND rn = p2_rn))
      AND NOT isnan(p1_v) AND NOT isnan(p2_v) AND p2_v > p1_v, false) AS rule_pm_pair,
    coalesce(ts_utc < run_ts - INTERVAL 60 MINUTE, false) AS rule_freshness,
    coalesce(measure_id IS NOT NULL AND rn > first_id_rn, false) AS rule_duplicate_id,
    coalesce(sensor_id IS NOT NULL AND ts_utc IS NOT NULL AND rn > first_grain_rn, false) AS rule_duplicate_grain
  FROM (
    SELECT *,
      max(CASE WHEN pollutant_code = 'P1' AND value IS NOT NULL THEN rn END)
        OVER (PARTITION BY run_id, sensor_id, ts_utc) AS p1_rn,
      max(CASE WHEN pollutant_code = 'P2' AND value IS NOT NULL THEN rn END)
        OVER (PARTITION BY run_id, sensor_id, ts_utc) AS p2_rn,
      arg_max(CASE WHEN pollutant_code = 'P1' AND value IS NOT NULL THEN value END,
              CASE WHEN pollutant_code = 'P1' AND value IS NOT NULL THEN rn END)
        OVER (PARTITION BY run_id, sensor_id, ts_utc) AS p1_v,
      arg_max(CASE WHEN pollutant_code = 'P2' AND value IS NOT NULL THEN value END,
              CASE WHEN pollutant_code = 'P2' AND value IS NOT NULL THEN rn END)
        OVER (PARTITION BY run_id, sensor_id, ts_utc) AS p2_v,
      min(rn) OVER (PARTITION BY run_id, measure_id) AS first_id_rn,
      min(rn) OVER (PARTITION BY run_id, sensor_id, ts_utc, pollutant_code) AS first_grain_rn
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY {_SEQ}) AS rn FROM ({MEASUREMENTS}))
  )
"""

TAGGED = f"""
  SELECT *, nullif(concat_ws(',',
      CASE WHEN rule_completeness THEN 'completeness' END,
      CASE WHEN rule_value_range OR rule_coordinates THEN 'accuracy' END,
      CASE WHEN rule_future OR rule_pm_pair THEN 'consistency' END,
      CASE WHEN rule_freshness THEN 'freshness' END,
      CASE WHEN rule_duplicate_id OR rule_duplicate_grain THEN 'uniqueness' END), '') AS reject_reasons
  FROM ({FLAGS})
"""

_MEASUREMENT_COLS = (
    "run_id, run_ts, file_id, shard, record_pos, value_pos, measure_id, reading_id, sensor_id, sensor_type, "
    "manufacturer, location_id, latitude, longitude, altitude, indoor, country, pollutant_code, raw_value, "
    "value, ts_utc, local_date, local_hour"
)
_KEY = "run_id, file_id, record_pos, value_pos"


def _pct2(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) > 0 THEN ((20000 * ({part}) + ({whole})) // (2 * ({whole}))) / 100.0 ELSE 0.0 END"


NORMALIZE_SQL = f"SELECT {_MEASUREMENT_COLS} FROM ({MEASUREMENTS})"

LOCAL_TIME_SQL = f"SELECT DISTINCT ts_utc, local_date, local_hour FROM ({MEASUREMENTS}) WHERE ts_utc IS NOT NULL"

RULE_SQL = {
    name: f"SELECT {_KEY} FROM ({FLAGS}) WHERE {name}"
    for name in (
        "rule_completeness", "rule_value_range", "rule_coordinates", "rule_future", "rule_pm_pair",
        "rule_freshness", "rule_duplicate_id", "rule_duplicate_grain",
    )
}

REJECT_REASONS_SQL = f"SELECT {_KEY}, reject_reasons, reject_reasons IS NULL AS is_valid FROM ({TAGGED})"

QUALITY_SPLIT_SQL = f"""
SELECT run_id, file_id, record_pos, value_pos, measure_id, sensor_id, location_id, latitude, longitude,
       indoor, pollutant_code, value, ts_utc, local_date, local_hour
FROM ({TAGGED}) WHERE reject_reasons IS NULL
"""

_COUNTS = f"""
  SELECT r.run_id, coalesce(t.n_total, 0) AS n_total, coalesce(t.n_valid, 0) AS n_valid,
         coalesce(t.c, 0) AS c, coalesce(t.a, 0) AS a, coalesce(t.k, 0) AS k,
         coalesce(t.f, 0) AS f, coalesce(t.u, 0) AS u
  FROM ({SOUND_RUNS}) r LEFT JOIN (
    SELECT run_id, count(*) AS n_total, count_if(reject_reasons IS NULL) AS n_valid,
      count_if(rule_completeness) AS c, count_if(rule_value_range OR rule_coordinates) AS a,
      count_if(rule_future OR rule_pm_pair) AS k, count_if(rule_freshness) AS f,
      count_if(rule_duplicate_id OR rule_duplicate_grain) AS u
    FROM ({TAGGED}) GROUP BY run_id) t ON t.run_id = r.run_id
"""

QUALITY_REPORT_SQL = f"""
SELECT run_id, n_total, n_valid, n_total - n_valid AS n_rejected, {_pct2("n_valid", "n_total")} AS conformity_pct
FROM ({_COUNTS})
"""

RULE_REPORT_SQL = f"""
SELECT run_id, rule, n_total AS n_checked, n_rejected, {_pct2("n_total - n_rejected", "n_total")} AS conformity_pct
FROM ({_COUNTS}) UNPIVOT (n_rejected FOR rule IN (
  c AS 'completeness', a AS 'accuracy', k AS 'consistency', f AS 'freshness', u AS 'uniqueness'))
"""

QUALITY_GATE_SQL = f"SELECT run_id, conformity_pct, conformity_pct >= 50 AS passed FROM ({QUALITY_REPORT_SQL})"

QUALITY_ALERTS_SQL = f"SELECT run_id, conformity_pct, n_rejected FROM ({QUALITY_REPORT_SQL}) WHERE conformity_pct < 50"

REASON_COMBINATIONS_SQL = f"""
SELECT reject_reasons, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs
FROM ({TAGGED}) WHERE reject_reasons IS NOT NULL GROUP BY reject_reasons
"""

SENSOR_REJECT_PROFILE_SQL = f"""
SELECT sensor_id, rule, n_measurements, n_rejected, {_pct2("n_rejected", "n_measurements")} AS reject_pct
FROM (
  SELECT sensor_id, count(*) AS n_measurements,
    count_if(rule_completeness) AS c, count_if(rule_value_range OR rule_coordinates) AS a,
    count_if(rule_future OR rule_pm_pair) AS k, count_if(rule_freshness) AS f,
    count_if(rule_duplicate_id OR rule_duplicate_grain) AS u
  FROM ({TAGGED}) GROUP BY sensor_id
) UNPIVOT (n_rejected FOR rule IN (
  c AS 'completeness', a AS 'accuracy', k AS 'consistency', f AS 'freshness', u AS 'uniqueness'))
"""

REDELIVERED_IDS_SQL = f"""
SELECT measure_id, count(DISTINCT run_id) AS n_runs, arg_min(run_id, (run_ts, run_id)) AS first_run_id,
       count(*) AS n_rows
FROM ({MEASUREMENTS}) WHERE measure_id IS NOT NULL
GROUP BY measure_id HAVING count(DISTINCT run_id) >= 2
"""

SENSOR_ACTIVITY_SQL = f"""
SELECT sensor_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(DISTINCT run_id) AS n_runs,
       count(*) AS n_measurements
FROM ({TAGGED}) WHERE reject_reasons IS NULL AND sensor_id IS NOT NULL GROUP BY sensor_id
"""

DAILY_CONFORMITY_SQL = f"""
SELECT coalesce(r.logical_date, CAST(r.run_ts AS DATE)) AS run_date, count(*) AS n_runs,
       count_if(q.conformity_pct < 50) AS n_failed, sum(q.n_total) AS n_total, sum(q.n_valid) AS n_valid,
       {_pct2("sum(q.n_valid)", "sum(q.n_total)")} AS conformity_pct
FROM ({QUALITY_REPORT_SQL}) q JOIN feed_runs r ON r.run_id = q.run_id
GROUP BY 1
"""

PAYLOAD_VALIDATION_SQL = f"""
SELECT file_id, run_id, shard,
  CASE WHEN NOT ({_is_array("payload")}) THEN 'corrupt'
       WHEN json_array_length(payload) = 0 THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN {_is_array("payload")} THEN
    CAST(len(list_filter(from_json(payload, '["JSON"]'), lambda e: json_type(e) = 'OBJECT')) AS BIGINT)
  END AS n_records
FROM landed_payloads
"""

DIM_DATE_SQL = f"""
SELECT DISTINCT CAST(strftime(local_date, '%Y%m%d') AS INTEGER) AS date_key, local_date AS date,
  CAST(year(local_date) AS SMALLINT) AS year, CAST(month(local_date) AS SMALLINT) AS month,
  CAST(day(local_date) AS SMALLINT) AS day, CAST(isodow(local_date) AS SMALLINT) AS iso_weekday,
  isodow(local_date) >= 6 AS is_weekend
FROM ({TAGGED}) t
WHERE reject_reasons IS NULL AND run_id IN (SELECT run_id FROM ({QUALITY_GATE_SQL}) WHERE passed)
"""

RULE_TREND_SQL = f"""
SELECT coalesce(r.logical_date, CAST(r.run_ts AS DATE)) AS run_date, q.rule, count(*) AS n_runs,
       sum(q.n_checked) AS n_checked, sum(q.n_rejected) AS n_rejected,
       {_pct2("sum(q.n_checked) - sum(q.n_rejected)", "sum(q.n_checked)")} AS conformity_pct
FROM ({RULE_REPORT_SQL}) q JOIN feed_runs r ON r.run_id = q.run_id
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "rule_trend": RULE_TREND_SQL,
    "normalize": NORMALIZE_SQL,
    "local_time": LOCAL_TIME_SQL,
    **RULE_SQL,
    "reject_reasons": REJECT_REASONS_SQL,
    "quality_split": QUALITY_SPLIT_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "rule_report": RULE_REPORT_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "quality_alerts": QUALITY_ALERTS_SQL,
    "reason_combinations": REASON_COMBINATIONS_SQL,
    "sensor_reject_profile": SENSOR_REJECT_PROFILE_SQL,
    "redelivered_ids": REDELIVERED_IDS_SQL,
    "sensor_activity": SENSOR_ACTIVITY_SQL,
    "daily_conformity": DAILY_CONFORMITY_SQL,
    "payload_validation": PAYLOAD_VALIDATION_SQL,
    "dim_date": DIM_DATE_SQL,
}
