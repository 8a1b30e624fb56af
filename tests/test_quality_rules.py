"""The five rules on one hand-built run covering each edge of each rule."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from airlake import session
from airlake.operators.normalize import normalize
from airlake.operators.quality import quality_report, reject_reasons, rule_flags, rule_report, run_counts
from airlake.plans.feed import CheckedFeed
from airlake.sources.payloads import payload_scan, sound_runs
from tests.helpers import feed, record

RUN_TS = dt.datetime(2026, 7, 7, 12, 0, 0)

# (record, expected reasons); sensor ids, codes and values are made up for the test.
CASES = [
    (record(1, 1, "P1", "20.0"), None),
    (record(2, 1, "P2", "10.0"), None),
    (record(3, 2, "P1", "5"), "consistency"),
    (record(4, 2, "P2", "9"), "consistency"),
    (record(5, 2, "P0", "3"), None),
    (record(6, 3, "P1", "999.9"), "accuracy"),
    (record(7, 3, "P2", "999"), None),
    (record(8, 4, "P2", "abc"), "accuracy"),
    (record(9, 5, "P2", ""), "completeness"),
    (record(10, 6, "P2", "0"), None),
    (record(11, 7, "P2", "-1"), "accuracy"),
    (record(12, 8, "P2", "7", lat="0", lon="0"), "accuracy"),
    (record(13, 9, "P2", "7", lat="91"), "accuracy"),
    (record(14, 10, "P2", "7", ts="2026-07-07 12:05:00"), None),
    (record(15, 11, "P2", "7", ts="2026-07-07 12:05:01"), "consistency"),
    (record(16, 12, "P2", "7", ts="2026-07-07 11:00:00"), None),
    (record(17, 13, "P2", "7", ts="2026-07-07 10:59:59"), "freshness"),
    (record(18, 14, "P2", "7", ts="2026-07-07T11:58:00"), "completeness"),
    (record(1, 15, "P2", "7"), "uniqueness"),
    (record(20, 1, "P2", "11"), "uniqueness"),
    (record(11, 16, "P2", "7"), "uniqueness"),
    (record(22, 17, "P1", "10"), "consistency"),
    (record(23, 17, "P2", "5"), None),
    (record(24, 17, "P2", "50"), "consistency,uniqueness"),
    (record(25, 18, "P1", "10"), None),
    (record(26, 18, "P2", "nan"), "accuracy"),
    (record(None, 19, "P2", "1200", ts="2026-07-07 10:00:00"), "completeness,accuracy,freshness"),
    (record(28, None, "P1", "1"), "completeness,consistency"),
    (record(29, None, "P2", "2"), "completeness,consistency"),
    (record(30, 20, "P2", "7", lat="nan"), None),
]


def _tagged(spark):
    runs, recs, landed = feed(spark, [("r1", RUN_TS)], {"r1": [c for c, _ in CASES]})
    m = normalize(payload_scan(runs, recs, landed))
    return reject_reasons(m), sound_runs(runs, landed)


def test_each_row_gets_its_reasons(spark):
    tagged, _ = _tagged(spark)
    got = {r["record_pos"]: r["reject_reasons"] for r in tagged.collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_report_and_rule_totals(spark):
    tagged, runs = _tagged(spark)
    counts = run_counts(tagged, runs)
    rep = quality_report(counts).collect()[0]
    assert (rep["n_total"], rep["n_valid"], rep["n_rejected"]) == (30, 10, 20)
    assert str(rep["conformity_pct"]) == "33.33"
    rules = {r["rule"]: r["n_rejected"] for r in rule_report(counts).collect()}
    assert rules == {"completeness": 5, "accuracy": 7, "consistency": 7, "freshness": 2, "uniqueness": 4}


def test_rules_do_not_depend_on_partitioning(spark):
    tagged, _ = _tagged(spark)
    runs, recs, landed = feed(spark, [("r1", RUN_TS)], {"r1": [c for c, _ in CASES]})
    m = normalize(payload_scan(runs, recs.repartition(7), landed)).repartition(5, F.rand(3))
    again = reject_reasons(m)
    a = sorted((r["record_pos"], r["reject_reasons"] or "") for r in tagged.collect())
    b = sorted((r["record_pos"], r["reject_reasons"] or "") for r in again.collect())
    assert a == b


def test_rows_of_a_run_stay_together(spark):
    """Both windows share one shuffle, by run, so later writes need none."""
    names = [f"run-{i}" for i in range(6)]
    rows = [record(i, i, "P2", "7") for i in range(40)]
    runs, recs, landed = feed(spark, [(n, RUN_TS) for n in names], {n: rows for n in names})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flagged = rule_flags(normalize(payload_scan(runs, recs, landed))).withColumn("part", F.spark_partition_id())
        places = flagged.select("run_id", "part").distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["run_id"] for r in places) == names
    assert len({r["part"] for r in places}) > 1


def test_tasks_hold_few_rows_however_well_they_compress(spark, monkeypatch):
    """Sorting a run's rows must not spill, so tasks are sized by rows and not by compressed bytes."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    names = [f"run-{i}" for i in range(60)]
    rows = [record(i, i, "P2", "7") for i in range(10)]
    runs, recs, landed = feed(spark, [(n, RUN_TS) for n in names], {n: rows for n in names})
    checked = CheckedFeed(spark, SimpleNamespace(feed_runs=runs, feed_records=recs, landed_payloads=landed))
    flagged = rule_flags(checked.measurements_by_run, dealt=True).withColumn("part", F.spark_partition_id())
    places = flagged.groupBy("run_id", "part").count().collect()
    assert sorted((r["run_id"], r["count"]) for r in places) == sorted((n, 10) for n in names)
    assert len({r["part"] for r in places}) >= 12


def test_records_are_shuffled_once_however_long_the_list_of_runs(spark):
    """A list too long to be sent to every task comes to the records, and names the lake folders as well."""
    runs, recs, landed = feed(spark, [("r1", RUN_TS)], {"r1": [c for c, _ in CASES]})
    checked = CheckedFeed(spark, SimpleNamespace(feed_runs=runs, feed_records=recs, landed_payloads=landed))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rule_flags(checked.measurements_by_run, dealt=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the records, and the runs
    folders = {(r["year"], r["month"], r["day"]) for side in checked.split for r in side.collect()}
    assert folders == {("2026", "07", "07")}


def test_entries_keep_their_place_in_the_record(spark):
    extra = [("8", "temperature", "21.5"), ("9", "P1", "12"), ("10", "p2", "3")]
    runs, recs, landed = feed(spark, [("r1", RUN_TS)], {"r1": [record(7, 1, "humidity", "40", extra_values=extra)]})
    rows = normalize(payload_scan(runs, recs, landed)).select("measure_id", "value_pos", "pollutant_code", "value").collect()
    assert [tuple(r) for r in rows] == [(9, 2, "P1", 12.0)]
