"""The whole ingestion on a small hand-built feed: outcomes, replay, retry, logs and the lake."""

import datetime as dt
import gzip
import json
import os
import tempfile
import threading

import pytest

from airlake.config import QualityParams
from airlake.operators.normalize import normalize
from airlake.plans.ingest import ingest
from airlake.session import together
from airlake.sources.payloads import payload_scan, records_from_files
from airlake.sources.storage import Lake, Warehouse
from tests.helpers import feed, record

T1 = dt.datetime(2026, 7, 7, 12, 0, 0)
T2 = dt.datetime(2026, 7, 7, 12, 15, 0)
T3 = dt.datetime(2026, 7, 7, 12, 30, 0)


def _setup(spark):
    good = [record(1, 1, "P1", "20.0"), record(2, 1, "P2", "10.0", extra_values=[("9", "temperature", "21.5")])]
    bad = [record(3, 2, "P2", "abc"), record(4, 2, "P2", "-1"), record(5, 3, "P2", "7")]
    again = [record(2, 1, "P2", "10.0"), record(6, 4, "P2", "8", ts="2026-07-07 12:28:00")]
    runs, recs, landed = feed(
        spark,
        [("good", T1), ("bad", T2), ("again", T3), ("broken", T3)],
        {"good": good, "bad": bad, "again": again},
        [(1, "broken", 0, '[{"id": "1"'), (2, "good", 1, "[]")],
    )
    root = tempfile.mkdtemp(prefix="airlake-ingest-")
    lake, wh = Lake(spark, os.path.join(root, "lake")), Warehouse(spark, os.path.join(root, "wh"))
    return runs, recs, landed, lake, wh, root


def _summary(out):
    return {r["run_id"]: tuple(r)[1:] for r in out.summary.collect()}


def test_outcomes_replay_and_retry(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    first = _summary(ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1")))
    assert first == {
        "good": ("loaded", 2, 2, 0, 2, 0),
        "bad": ("quality_alert", 3, 1, 2, 0, 0),
        "again": ("loaded", 2, 2, 0, 1, 1),
    }
    facts = wh.read("fact_measurement")
    assert sorted(r["measure_id"] for r in facts.collect()) == [1, 2, 6]

    retry = _summary(ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1")))
    assert retry == first
    assert wh.read("fact_measurement").count() == 3

    replay = _summary(ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p2")))
    assert replay["good"] == ("loaded", 2, 2, 0, 0, 2)
    assert replay["again"] == ("loaded", 2, 2, 0, 0, 2)
    assert replay["bad"] == first["bad"]
    assert wh.read("fact_measurement").count() == 3

    log = {r["run_id"]: r for r in wh.read("ingestion_log").collect()}
    assert sorted(log) == ["again", "bad", "good"]
    assert log["bad"]["silver_path"] is not None and log["good"]["message"] == ""
    qlog = wh.read("quality_log").collect()
    assert len(qlog) == 15 and len({r["id"] for r in qlog}) == 15
    details = {r["run_id"]: json.loads(r["details"])["overall_pct"] for r in qlog}
    assert details == {"good": 100.0, "bad": 33.33, "again": 100.0}


def test_independent_steps_run_at_the_same_time(spark):
    meeting = threading.Barrier(2)
    ended = []

    def fail():
        meeting.wait(60)
        raise ValueError("made up for the test")

    def count():
        meeting.wait(60)
        ended.append(spark.range(5).count())

    with pytest.raises(ValueError):
        together(spark, fail, count)
    assert ended == [5]


def test_archive_is_compressed_and_reads_as_one_array(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1"))
    files = [os.path.join(at, f) for at, _, fs in os.walk(lake.bronze) for f in fs if f.startswith("part-")]
    assert len(files) == 3
    counts = {}
    for path in files:
        with gzip.open(path, "rt", encoding="utf-8") as f:
            counts[os.path.basename(os.path.dirname(path))] = len(json.load(f))
    assert counts == {"run_id=good": 2, "run_id=bad": 3, "run_id=again": 2}


def test_ingestion_hands_on_all_its_measurements(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    found = ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1")).measurements
    expected = normalize(payload_scan(runs, recs, landed))
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_lake_layout_and_bronze_round_trip(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1"))
    bronze = lake.read_bronze()
    assert sorted(r["run_id"] for r in bronze.collect()) == ["again", "bad", "good"]
    as_files = bronze.selectExpr("CAST(NULL AS BIGINT) AS file_id", "run_id", "0 AS shard", "value AS payload")
    back = records_from_files(as_files).where("run_id = 'good'").orderBy("record_pos").collect()
    original = payload_scan(runs, recs, landed).where("run_id = 'good'").orderBy("record_pos").collect()
    assert [(r["id"], r["sensordatavalues"]) for r in back] == [(r["id"], r["sensordatavalues"]) for r in original]
    silver = lake.read_silver()
    assert sorted(r["run_id"] for r in silver.select("run_id").distinct().collect()) == ["again", "bad", "good"]
    assert {r["month"] for r in silver.select("month").distinct().collect()} == {"07"}
    assert lake.read_quarantine().count() == 2


def test_check_stage_writes_nothing_to_the_warehouse(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    out = ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1"), load=False)
    assert {r["run_id"] for r in out.report.collect()} == {"good", "bad", "again"}
    assert wh.read("fact_measurement").count() == 0
    assert wh.read("quality_log").count() == 15
    alerts = out.alerts.collect()
    assert [a["run_id"] for a in alerts] == ["bad"] and "run_id=bad" in alerts[0]["quarantine_path"]


def test_runs_split_over_jobs_in_load_order_equal_one_job(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    whole = _summary(ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "all")))
    facts_whole = sorted((r["measure_id"], r["run_id"], str(r["value"])) for r in wh.read("fact_measurement").collect())

    _, _, _, lake2, wh2, root2 = _setup(spark)
    split = {}
    for i, chosen in enumerate((["good", "bad"], ["again", "broken"])):
        part = runs.where(runs.run_id.isin(chosen))
        out = ingest(spark, part, recs, landed, lake2, wh2, os.path.join(root2, f"part{i}"))
        split.update(_summary(out))
    facts_split = sorted((r["measure_id"], r["run_id"], str(r["value"])) for r in wh2.read("fact_measurement").collect())
    assert split == whole
    assert facts_split == facts_whole
    keys = {r["sensor_id"]: r["sensor_key"] for r in wh2.read("dim_sensor").collect()}
    assert len(keys) == len(set(keys.values())) == wh2.read("dim_sensor").count()


def test_rerun_replaces_both_layers_of_a_run(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)

    def load(plan, **params):
        ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, plan), QualityParams(**params))
        return [
            {r["run_id"]: r["count"] for r in layer.groupBy("run_id").count().collect()}
            for layer in (lake.read_silver(), lake.read_quarantine())
        ]

    usual = [{"good": 2, "bad": 1, "again": 2}, {"bad": 2}]
    assert load("p1") == usual
    assert load("strict", value_max=1) == [{}, {"good": 2, "bad": 3, "again": 2}]
    assert load("p3") == usual


def test_failed_runs_are_listed_without_log_rows(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    out = ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1"))
    assert [tuple(r) for r in out.failures.collect()] == [("broken", T3, 1, [1])]
    assert wh.read("ingestion_log").where("run_id = 'broken'").count() == 0


def test_prior_facts_stay_where_they_lie(spark):
    runs, recs, landed, lake, wh, root = _setup(spark)
    ingest(spark, runs.where("run_id = 'good'"), recs, landed, lake, wh, os.path.join(root, "p1"))
    later = Warehouse(spark, os.path.join(root, "later"), history=wh.read("fact_measurement"))
    ingest(spark, runs.where("run_id = 'again'"), recs, landed, lake, later, os.path.join(root, "p2"))
    assert sorted(r["measure_id"] for r in later.read("fact_measurement").collect()) == [1, 2, 6]
    assert [r["measure_id"] for r in spark.read.parquet(later.path("fact_measurement")).collect()] == [6]
