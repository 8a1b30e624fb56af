"""The star load on small hand-built feeds: dimensions, keys, first loads, gate and replays."""

import datetime as dt
from decimal import Decimal
import tempfile

from pyspark.sql import functions as F

from airlake.operators import warehouse
from airlake.plans.feed import CheckedFeed
from airlake.plans.ingest import WarehouseInputs
from airlake.schemas import DIM_LOCATION, DIM_SENSOR, FACT
from airlake.sources.storage import Warehouse
from tests.helpers import feed, record

T1 = dt.datetime(2026, 7, 7, 12, 0, 0)
T2 = dt.datetime(2026, 7, 7, 12, 15, 0)


def _warehouse(spark, sensors=(), locations=(), facts=()):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="airlake-wh-"))
    wh.seed({
        "gold_sensors": spark.createDataFrame(list(sensors), DIM_SENSOR),
        "gold_locations": spark.createDataFrame(list(locations), DIM_LOCATION),
        "gold_facts": spark.createDataFrame(list(facts), FACT),
    })
    return wh


def _checked(spark, runs, records, wh, landed=()):
    r, rec, land = feed(spark, runs, records, list(landed))
    return CheckedFeed(spark, WarehouseInputs(r, rec, land, wh))


def test_dimensions_insert_only_with_first_seen_attributes(spark):
    wh = _warehouse(spark, sensors=[(5, 1, "OLD", "kept")], locations=[(9, 1, None, None, None, False, "FR")])
    first = record(1, 1, "P1", "20", location="2", lat="48.8575", lon="2.3")
    later = dict(record(2, 2, "P1", "20", location="2", lat="40.0", lon="2.3"))
    later["sensor"] = {"id": "2", "sensor_type": {"name": "NEWER", "manufacturer": None}}
    c = _checked(spark, [("r1", T1), ("r2", T2)], {"r1": [first, record(3, 2, "P1", "9")], "r2": [later]}, wh)
    sensors = {r["sensor_id"]: r for r in c.dim_sensor.collect()}
    assert sensors[1]["sensor_key"] == 5 and sensors[1]["sensor_type"] == "OLD"
    assert sensors[2]["sensor_key"] > 5 and sensors[2]["sensor_type"] == "SDS011"
    locations = {r["location_id"]: r for r in c.dim_location.collect()}
    assert locations[1]["location_key"] == 9
    assert str(locations[2]["latitude"]) == "48.857500" and locations[2]["location_key"] > 9


def test_keys_are_distinct_and_above_existing(spark):
    wh = _warehouse(spark, sensors=[(100, 1, None, None)])
    recs = {f"r{i}": [record(10 * i + j, 1000 + 10 * i + j, "P1", "5") for j in range(3)] for i in range(4)}
    runs = [(f"r{i}", T1 + dt.timedelta(minutes=15 * i)) for i in range(4)]
    keys = [r["sensor_key"] for r in _checked(spark, runs, recs, wh).new_sensors.collect()]
    assert len(keys) == 12 and len(set(keys)) == 12 and min(keys) > 100


def test_first_load_of_an_id_wins_and_history_is_respected(spark):
    wh = _warehouse(spark, facts=[(7, 20260707, 14, 1, 1, 2, Decimal(1), T1, "old")])
    r1 = [record(7, 1, "P1", "20"), record(8, 1, "P2", "10"), record(9, 2, "P1", "30")]
    r2 = [record(9, 3, "P1", "31"), record(10, 1, "P2", "12", ts="2026-07-07 12:13:00")]
    c = _checked(spark, [("r1", T1), ("r2", T2)], {"r1": r1, "r2": r2}, wh)
    inserted = {r["measure_id"]: r for r in c.inserted.collect()}
    assert sorted(inserted) == [8, 9, 10]
    assert inserted[9]["run_id"] == "r1" and float(inserted[9]["value"]) == 30.0
    counts = {r["run_id"]: (r["n_offered"], r["n_inserted"], r["n_ignored"]) for r in c.load_counts.collect()}
    assert counts == {"r1": (3, 2, 1), "r2": (2, 1, 1)}


def test_gate_threshold_and_empty_runs(spark):
    wh = _warehouse(spark)
    half = [record(1, 1, "P2", "5"), record(2, 2, "P2", "abc")]
    c = _checked(spark, [("half", T1), ("empty", T2)], {"half": half}, wh, landed=[(1, "empty", 0, "[]")])
    gate = {r["run_id"]: (str(r["conformity_pct"]), r["passed"]) for r in c.gate.collect()}
    assert gate == {"half": ("50.00", True), "empty": ("0.00", False)}
    counts = {r["run_id"]: r["n_offered"] for r in c.load_counts.collect()}
    assert counts == {"half": 1}


def test_failed_run_offers_nothing(spark):
    wh = _warehouse(spark)
    bad = [record(1, 1, "P2", "5"), record(2, 2, "P2", "abc"), record(3, 3, "P2", "-4")]
    c = _checked(spark, [("bad", T1)], {"bad": bad}, wh)
    assert c.offered.count() == 0
    assert [r["run_id"] for r in warehouse.load_counts(c.flagged_rows, c.gate).collect()] == []


def test_fact_rows_values_round_half_up(spark):
    wh = _warehouse(spark)
    c = _checked(spark, [("r", T1)], {"r": [record(1, 1, "P2", "12.34567890123456789")]}, wh)
    row = c.flagged_rows.select("value", "date_key", "pollutant_key", F.col("local_hour")).collect()[0]
    assert str(row["value"]) == "12.345679" and row["date_key"] == 20260707 and row["pollutant_key"] == 3
    assert row["local_hour"] == 13


def test_tasks_that_look_for_first_offers_hold_few_rows(spark, monkeypatch):
    """Fact rows compress well too; their load key is not shuffled, as it repeats other columns."""
    monkeypatch.setattr(warehouse, "FACTS_PER_TASK", 20)
    wh = _warehouse(spark)
    rows = [record(i, i, "P2", "7") for i in range(1, 401)]
    c = _checked(spark, [("r1", T1)], {"r1": rows}, wh)
    offered = warehouse.fact_rows(c.offered, c.dim_sensor, c.dim_location)
    flagged = warehouse.flag_new_facts(offered, wh.read("fact_measurement"), 400)
    parts = flagged.withColumn("part", F.spark_partition_id()).where("is_new").groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 400 and len(parts) >= 15
    assert flagged.columns == [*offered.columns, "is_new"]


def test_only_ids_that_history_lacks_are_unknown(spark):
    wh = _warehouse(spark, facts=[(7, 20260707, 14, 1, 1, 2, Decimal(1), T1, "old")])
    rows = spark.createDataFrame([(7,), (8,), (8,), (9,)], "measure_id bigint")
    assert sorted(r[0] for r in warehouse.unknown_ids(rows, wh.read("fact_measurement")).collect()) == [8, 9]
