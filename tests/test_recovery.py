"""Recovered runs, repaired keys and backfilled history on small made-up tables, and their reruns."""

import datetime as dt
import os
import tempfile
from airlake.plans.ingest import ingest
from airlake.sources.storage import Lake, Warehouse
from tests.helpers import feed, record

T1 = dt.datetime(2026, 7, 7, 12, 0, 0)
T2 = dt.datetime(2026, 7, 7, 12, 15, 0)


def _setup(spark, runs, records, landed=()):
    root = tempfile.mkdtemp(prefix="airlake-recovery-")
    lake, wh = Lake(spark, os.path.join(root, "lake")), Warehouse(spark, os.path.join(root, "wh"))
    return *feed(spark, runs, records, list(landed)), lake, wh, root


def _per_run(layer):
    return {r["run_id"]: r["count"] for r in layer.groupBy("run_id").count().collect()}


def test_a_mended_run_is_no_longer_listed_as_failed(spark):
    runs, recs, landed, lake, wh, root = _setup(
        spark, [("a", T1), ("b", T2)], {"a": [record(1, 1, "P1", "20.0")]}, [(1, "a", 0, "[{"), (2, "b", 0, "{}")]
    )
    first = ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p1"))
    assert {r.run_id for r in first.failures.collect()} == {"a", "b"}
    second = ingest(spark, runs.where("run_id = 'a'"), recs, landed.limit(0), lake, wh, os.path.join(root, "p2"))
    assert second.failures.count() == 0 and [r.run_id for r in lake.read_failures().collect()] == ["b"]


def test_alerts_name_folders_that_exist(spark):
    bad = [record(1, 1, "P2", "abc"), record(2, 2, "P2", "-1")]
    runs, recs, landed, lake, wh, root = _setup(spark, [("scheduled__a:1+00", T1), ("empty", T2)], {"scheduled__a:1+00": bad})
    alerts = {r.run_id: r.quarantine_path for r in ingest(spark, runs, recs, landed, lake, wh, os.path.join(root, "p")).alerts.collect()}
    assert os.path.isdir(alerts["scheduled__a:1+00"].removeprefix("file:")) and alerts["empty"] is None


ARCHIVE = """timestamp,sensor_type,manufacturer,location_id,latitude,longitude,altitude,indoor,country,value_type,value
2026-07-01 08:00:00,SDS011,"a ""maker"", of
two lines",5,48.85,2.35,,0,FR,P1,20
2026-07-01 08:00:00,SDS011,,5,48.85,2.35,,0,FR,P2,7.1234565
2026-07-01 08:00:00,SDS011,,5,48.85,2.35,,0,FR,P2,8
2026-07-01 09:00:00,SDS011,,5,48.85,2.35,,0,FR,P1,3
2026-07-01 09:00:00,SDS011,,5,48.85,2.35,,0,FR,P2,4
2026-07-01 10:00:00,SDS011,,5,0,0,,0,FR,P0,4
2026-07-01 10:00:00,SDS011,,5,48.85,2.35,,0,FR,P1,nan
2026-07-01 11:00:00,SDS011,,5,48.85,2.35,,0,FR,P0,2
"""
