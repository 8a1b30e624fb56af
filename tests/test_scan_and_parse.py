"""Typing of text leaves, local time, and the scan of parsed rows plus raw landed JSON files."""

import datetime as dt
import math

from pyspark.sql import functions as F

from airlake.functions import indoor_flag, local_date, local_hour, parse_double, parse_long, parse_utc_timestamp
from airlake.operators.normalize import normalize
from airlake.sources.payloads import payload_scan, payload_validation, sound_runs
from tests.helpers import feed, record

RUN_TS = dt.datetime(2026, 3, 28, 12, 0, 0)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_double_accepts_plain_forms_only(spark):
    got = _one(spark, parse_double, ["12.5", " 7.50", "1.25e1", "-1.00", ".5", "1.", "nan", "-NaN", "inf", "-Infinity",
                                     "1d", "0x1p3", "1_000", "12,5", "err", "", None, "12.34567890123456789"])
    assert got[:6] == [12.5, 7.5, 12.5, -1.0, 0.5, 1.0]
    assert math.isnan(got[6]) and math.isnan(got[7])
    assert got[8] == math.inf and got[9] == -math.inf
    assert got[10:17] == [None] * 7
    assert got[17] == 12.34567890123456789


def test_parse_long_plain_integers_that_fit(spark):
    got = _one(spark, parse_long, ["42", " 42 ", "+7", "-3", "r-17", "", None, "1.0", "99999999999999999999"])
    assert got == [42, 42, 7, -3, None, None, None, None, None]


def test_timestamps_one_space_utc(spark):
    got = _one(spark, parse_utc_timestamp, ["2026-03-28 10:11:12", "2026-3-28 9:05:07", "2026-03-28  10:11:12",
                                            "2026-03-28T10:11:12Z", "2026-03-28 10:11", "28/03/2026 10:11:12",
                                            "n/a", "", None])
    assert got[:2] == [dt.datetime(2026, 3, 28, 10, 11, 12), dt.datetime(2026, 3, 28, 9, 5, 7)]
    assert got[2:] == [None] * 7


def test_indoor_truthiness(spark):
    got = _one(spark, indoor_flag, ["0", "1", "", "0.0", "false", "true", None, "yes"])
    assert got == [False, True, False, False, False, True, False, True]


def test_paris_wall_clock_across_clock_changes(spark):
    ts = [dt.datetime(2026, 3, 29, 0, 30), dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 3, 28, 23, 30),
          dt.datetime(2026, 10, 25, 0, 30), dt.datetime(2026, 10, 25, 1, 30), dt.datetime(2026, 7, 7, 22, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [(r[0], r[1]) for r in df.select(local_date(F.col("t")), local_hour(F.col("t"))).collect()]
    assert got == [
        (dt.date(2026, 3, 29), 1), (dt.date(2026, 3, 29), 3), (dt.date(2026, 3, 29), 0),
        (dt.date(2026, 10, 25), 2), (dt.date(2026, 10, 25), 2), (dt.date(2026, 7, 8), 0),
    ]


# Raw snapshot files; the JSON texts are made up for the test.
FILE_OK = """[
  {"id": 30000000134, "timestamp": "2026-03-28 11:58:00", "sampling_rate": null,
   "sensor": {"id": 100172, "pin": "1", "sensor_type": {"id": 14, "name": "PX10", "manufacturer": "K\\u00e5re"}},
   "location": {"id": 200059, "latitude": "48.85", "longitude": "2.35", "altitude": "54.9", "indoor": 0,
                "country": "FR", "exact_location": 0},
   "sensordatavalues": [{"value": "12.63", "id": 200000000157, "value_type": "P1"},
                        {"value": "6.29", "id": "200000000159", "value_type": "P2"}]},
  5,
  {"id": 2, "timestamp": "2026-03-28 11:59:00"}
]"""
FILE_SHARD1 = '[{"id": 3, "sensordatavalues": [{"value": "1.5", "id": 9, "value_type": "P0"}]}]'


def test_payload_validation_statuses(spark):
    runs, recs, landed = feed(
        spark, [("a", RUN_TS), ("b", RUN_TS)], {},
        [(1, "a", 0, FILE_OK), (2, "a", 1, "  []  "), (3, "b", 0, '[{"id": 1}, {"id": 2'), (4, "b", 1, '{"id": 1}')],
    )
    got = {r["file_id"]: (r["status"], r["n_records"]) for r in payload_validation(landed).collect()}
    assert got == {1: ("ok", 2), 2: ("empty", 0), 3: ("corrupt", None), 4: ("corrupt", None)}
    assert [r["run_id"] for r in sound_runs(runs, landed).collect()] == ["a"]


def test_scan_keeps_leaves_as_text_and_payload_order(spark):
    runs, recs, landed = feed(
        spark,
        [("a", RUN_TS)],
        {"a": [record(1, 1, "P2", "5.0")]},
        [(7, "a", 1, FILE_SHARD1), (8, "a", 0, FILE_OK)],
    )
    scanned = payload_scan(runs, recs, landed)
    rows = scanned.collect()
    assert sorted((r["file_id"] or 0, r["shard"] or 0, r["record_pos"]) for r in rows) == [
        (0, 0, 0), (7, 1, 0), (8, 0, 0), (8, 0, 2)
    ]
    first = [r for r in rows if r["file_id"] == 8 and r["record_pos"] == 0][0]
    assert first["id"] == "30000000134"
    assert first["location"]["indoor"] == "0"
    assert first["sensor"]["sensor_type"]["manufacturer"] == "Kåre"
    assert first["sensordatavalues"][1]["id"] == "200000000159"
    no_values = [r for r in rows if r["file_id"] == 8 and r["record_pos"] == 2][0]
    assert no_values["sensordatavalues"] is None and no_values["location"] is None
    m = normalize(scanned)
    assert m.count() == 1 + 2 + 1


def test_a_corrupt_file_removes_its_whole_run(spark):
    runs, recs, landed = feed(
        spark,
        [("a", RUN_TS), ("b", RUN_TS)],
        {"a": [record(1, 1, "P2", "5.0")], "b": [record(2, 1, "P2", "5.0")]},
        [(1, "b", 0, "[{\"id\": 1}")],
    )
    assert sorted(r["run_id"] for r in payload_scan(runs, recs, landed).collect()) == ["a"]


def test_normalize_keeps_exact_codes_only(spark):
    rec = record(1, 1, "P1", "10", extra_values=[("2", "p2", "3"), ("3", "P2 ", "3"), ("4", "temperature", "21.5"),
                                                  ("5", "P0", "2")])
    runs, recs, landed = feed(spark, [("a", RUN_TS)], {"a": [rec]})
    m = normalize(payload_scan(runs, recs, landed))
    assert sorted((r["pollutant_code"], r["value_pos"]) for r in m.collect()) == [("P0", 4), ("P1", 0)]
