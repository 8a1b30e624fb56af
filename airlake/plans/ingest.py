"""The ingestion job: archive, normalise, check, quarantine, gate, load the star schema, log.

One job handles any number of runs in load order. A corrupt run is a technical failure: it
gets no row and no write, and the other runs complete.

Every result that depends on the warehouse (new members, new facts, counts, log rows) is first
written to a plan folder, then applied insert-if-absent. Rerunning with the same plan folder,
as a retried stream batch does, re-applies the same plan: nothing is inserted twice and no
count changes. A new plan folder over the same runs is a replay: every offered fact is
already known, so it is ignored and counted as such.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.config import QualityParams
from airlake.operators import quality, runlog, warehouse
from airlake.plans.feed import CheckedFeed
from airlake.schemas import MEASUREMENT_COLUMNS
from airlake.session import new_output_dir, prepare, stage, together
from airlake.sources import payloads
from airlake.sources.storage import Lake, Warehouse
from airlake.sources.tables import Inputs, _exists


@dataclass
class WarehouseInputs:
    """Feed tables plus the current warehouse, in the shape ``CheckedFeed`` reads."""

    feed_runs: DataFrame
    feed_records: DataFrame
    landed_payloads: DataFrame
    wh: Warehouse

    @property
    def gold_sensors(self) -> DataFrame:
        return self.wh.read("dim_sensor")

    @property
    def gold_locations(self) -> DataFrame:
        return self.wh.read("dim_location")

    @property
    def gold_facts(self) -> DataFrame:
        return self.wh.read("fact_measurement")


def staged_once(spark: SparkSession, plan_dir: str, name: str, build) -> DataFrame:
    """Read the plan's copy of ``name`` if a previous attempt finished writing it, else write it."""
    path = os.path.join(plan_dir, name)
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        df = build()
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        schema = df.schema
    else:
        schema = spark.read.parquet(path).schema
    return spark.read.schema(schema).parquet(path)


def _absent(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows whose key the table does not hold yet; the table is probed only for these keys."""
    keys = rows.select(key).distinct()
    present = table.select(key).join(keys, key, "left_semi").distinct()
    return rows.join(present, key, "left_anti")


@dataclass
class Outcome:
    summary: DataFrame
    report: DataFrame
    rules: DataFrame
    load_counts: DataFrame
    inserted: DataFrame
    alerts: DataFrame
    failures: DataFrame
    #: All measurements of the runs, valid or not, as they were written for the checks.
    measurements: DataFrame


def ingest(
    spark: SparkSession,
    runs: DataFrame,
    records: DataFrame,
    landed: DataFrame,
    lake: Lake,
    wh: Warehouse,
    plan_dir: str,
    params: QualityParams = QualityParams(),
    load: bool = True,
) -> Outcome:
    """Run the whole pipeline over the given runs on top of the warehouse ``wh``.

    With ``load=False`` it stops after silver, quarantine and the quality log (check stage).
    """
    prepare(spark)
    wh.create_missing()
    feed = CheckedFeed(spark, WarehouseInputs(runs, records, landed, wh), params)
    parts = payloads.run_partition(feed.runs)
    together(
        spark,
        lambda: lake.write_bronze(feed.records, feed.runs, parts, n_records=feed.n_records),
        lambda: lake.write_failures(payloads.failed_runs(runs, feed.landed), runs),
        lambda: feed.flags,
    )
    failures = lake.read_failures().join(runs.select("run_id").distinct(), "run_id", "left_semi")
    return settle(feed, failures, lake, wh, plan_dir, load)


def settle(feed: CheckedFeed, failures: DataFrame | None, lake: Lake, wh: Warehouse, plan_dir: str, load: bool = True) -> Outcome:
    """Write what the checks of a feed decide: silver, quarantine, the logs and, with ``load``, the warehouse."""
    spark, params = feed.spark, feed.params
    parts = payloads.run_partition(feed.runs)
    measurements = feed.flags.select(*MEASUREMENT_COLUMNS)
    # Silver and quarantine are replaced per run, so re-applying is harmless.
    valid, rejected = feed.split
    together(
        spark,
        lambda: lake.write_silver(valid, parts),
        lambda: lake.write_quarantine(rejected, parts),
        lambda: feed.counts,
    )

    report = feed.report
    rules = quality.rule_report(feed.counts)
    gate = quality.quality_gate(report, params.min_conformity_pct)
    alerts = _located_alerts(report, gate, parts, lake)

    def log_quality() -> None:
        wh.replace("quality_log", staged_once(
            spark, plan_dir, "quality_log", lambda: runlog.quality_log_upsert(wh.read("quality_log"), rules, report)
        ))

    if not load:
        together(spark, log_quality, lambda: lake.write_alerts(alerts))
        return Outcome(report, report, rules, None, None, alerts, failures, measurements)

    offered = quality.offered_rows(valid, gate)

    def extend(table: str, key: str, new_members) -> None:
        members = staged_once(spark, plan_dir, f"new_{table}", lambda: new_members(offered, wh.read(table)))
        wh.append(table, _absent(members, wh.read(table), key))

    # Dimensions first, so every fact appended later has its members.
    together(
        spark,
        log_quality,
        lambda: lake.write_alerts(alerts),
        lambda: extend("dim_date", "date_key", warehouse.new_dates),
        lambda: extend("dim_sensor", "sensor_id", warehouse.new_sensors),
        lambda: extend("dim_location", "location_id", warehouse.new_locations),
        lambda: wh.append("dim_pollutant", warehouse.new_pollutants(spark, wh.read("dim_pollutant"))),
    )

    retried = _exists(spark, os.path.join(plan_dir, "fact_rows", "_SUCCESS"))
    flagged = staged_once(
        spark, plan_dir, "fact_rows",
        lambda: warehouse.flag_new_facts(
            warehouse.fact_rows(offered, wh.read("dim_sensor"), wh.read("dim_location")),
            wh.read("fact_measurement"),
            feed.n_valid,
        ),
    )
    inserted = warehouse.new_facts(flagged)
    counts = warehouse.load_counts(flagged, gate)
    # The plan itself has probed history; only a retry may find its own rows there already.
    missing = _absent(inserted, wh.read("fact_measurement"), "measure_id") if retried else inserted
    wh.append("fact_measurement", missing)

    summary = runlog.run_summary(report, gate, counts)
    paths = parts.select(
        "run_id",
        lake.bronze_path(F.col("run_id"), F.col("run_date")).alias("bronze_path"),
        lake.silver_path(F.col("run_id"), F.col("year"), F.col("month"), F.col("day")).alias("silver_path"),
    )
    ilog = staged_once(
        spark, plan_dir, "ingestion_log", lambda: runlog.ingestion_log_upsert(wh.read("ingestion_log"), summary, paths)
    )
    # The ingestion log is written last: a run with a log row has all its other writes.
    wh.replace("ingestion_log", ilog)
    return Outcome(summary, report, rules, counts, inserted, alerts, failures, measurements)


def _located_alerts(report: DataFrame, gate: DataFrame, parts: DataFrame, lake: Lake) -> DataFrame:
    """Alerts with the run's quarantine folder; a run that failed for having no measurement has none."""
    path = lake.quarantine_path(F.col("run_id"), F.col("year"), F.col("month"), F.col("day"))
    return quality.quality_alerts(report, gate).join(parts, "run_id").select(
        "run_id", "conformity_pct", "n_rejected", F.when(F.col("n_rejected") > 0, path).alias("quarantine_path")
    )


@dataclass
class Workspace:
    """Lake and warehouse folders of one job, the warehouse seeded from a data folder."""

    root: str
    lake: Lake
    wh: Warehouse

    @classmethod
    def fresh(cls, spark: SparkSession, data_root: str, name: str) -> Workspace:
        root = new_output_dir(spark, name)
        inputs = Inputs(spark, data_root)
        wh = Warehouse(spark, os.path.join(root, "warehouse"), history=inputs.gold_facts)
        wh.seed({n: getattr(inputs, n) for n in ("gold_sensors", "gold_locations", "run_log", "rule_log")})
        return cls(root, Lake(spark, os.path.join(root, "lake")), wh)

    def plan_dir(self, name: str = "plan") -> str:
        return os.path.join(self.root, "plans", name)


def _feed(spark: SparkSession, data_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_root)
    return inputs.feed_runs, inputs.feed_records, inputs.landed_payloads


def run_ingest(spark: SparkSession, data_root: str, ws: Workspace, plan: str = "plan", load: bool = True) -> Outcome:
    runs, records, landed = _feed(spark, data_root)
    return ingest(spark, runs, records, landed, ws.lake, ws.wh, ws.plan_dir(plan), load=load)


# Jobs over a data folder. Each writes into a fresh workspace under the shared folder.

def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run summary of a whole ingestion over every run of the folder."""
    prepare(spark)
    ws = Workspace.fresh(spark, root, "ingest")
    return run_ingest(spark, root, ws).summary


def quality_stage(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the check stage alone: silver, quarantine and the quality log written."""
    prepare(spark)
    ws = Workspace.fresh(spark, root, "quality-stage")
    return run_ingest(spark, root, ws, load=False).report


def gold_load(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after loading every passed run."""
    prepare(spark)
    ws = Workspace.fresh(spark, root, "gold-load")
    run_ingest(spark, root, ws)
    return ws.wh.read("fact_measurement")


def quality_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    ws = Workspace.fresh(spark, root, "quality-log")
    run_ingest(spark, root, ws, load=False)
    return ws.wh.read("quality_log")


def ingestion_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    ws = Workspace.fresh(spark, root, "ingestion-log")
    run_ingest(spark, root, ws)
    return ws.wh.read("ingestion_log")


def warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Open the seven tables from the folder's prior state; absent ones open empty."""
    prepare(spark)
    ws = Workspace.fresh(spark, root, "warehouse")
    return ws.wh.counts()


def _lake_only(spark: SparkSession, root: str, name: str) -> tuple[CheckedFeed, DataFrame, Lake]:
    prepare(spark)
    feed = CheckedFeed(spark, root)
    lake = Lake(spark, os.path.join(new_output_dir(spark, name), "lake"))
    return feed, payloads.run_partition(feed.runs), lake


def bronze_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every sound run's snapshot; one row per archived run with its record count."""
    feed, parts, lake = _lake_only(spark, root, "bronze")
    return lake.archive(feed.records, feed.runs, parts, feed.n_records)


SILVER_COLUMNS = [
    "run_id", "run_ts", "file_id", "shard", "record_pos", "value_pos", "measure_id", "reading_id", "sensor_id",
    "sensor_type", "manufacturer", "location_id", "latitude", "longitude", "altitude", "indoor", "country",
    "pollutant_code", "raw_value", "value", "ts_utc", "local_date", "local_hour",
]
SCAN_COLUMNS = [
    "run_id", "file_id", "record_pos", "value_pos", "measure_id", "sensor_id", "location_id", "pollutant_code",
    "value", "ts_utc", "local_date", "local_hour",
]
QUARANTINE_COLUMNS = [
    "run_id", "file_id", "record_pos", "value_pos", "measure_id", "sensor_id", "location_id", "pollutant_code",
    "raw_value", "value", "ts_utc", "reject_reasons",
]


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs lost to broken snapshot files, listed beside the quarantine and read back."""
    prepare(spark)
    inputs = Inputs(spark, root)
    lake = Lake(spark, os.path.join(new_output_dir(spark, "failed-runs"), "lake"))
    lake.write_failures(payloads.failed_runs(inputs.feed_runs, inputs.landed_payloads), inputs.feed_runs)
    return lake.read_failures()


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs that failed the gate. The list written beside their quarantined rows names each one's folder."""
    feed, parts, lake = _lake_only(spark, root, "quality-alerts")
    alerts = stage(spark, _located_alerts(feed.report, feed.gate, parts, lake), "alerts")
    lake.write_quarantine(feed.split[1].join(alerts.select("run_id"), "run_id", "left_semi"), parts)
    lake.write_alerts(alerts)
    return alerts.select("run_id", "conformity_pct", "n_rejected")


def silver_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every run's valid rows to silver and return the files read back."""
    feed, parts, lake = _lake_only(spark, root, "silver")
    lake.write_silver(feed.split[0], parts)
    return lake.read_silver().select(*SILVER_COLUMNS)


def quarantine_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every run's rejected rows with reasons and return the files read back."""
    feed, parts, lake = _lake_only(spark, root, "quarantine")
    lake.write_quarantine(feed.split[1], parts)
    return lake.read_quarantine().select(*QUARANTINE_COLUMNS)


def silver_scan(spark: SparkSession, root: str, run_ids: list[str] | None = None) -> DataFrame:
    """Valid rows of the chosen runs (default all feed runs) read back from silver."""
    feed, parts, lake = _lake_only(spark, root, "silver-scan")
    lake.write_silver(feed.split[0], parts)
    chosen = feed.inputs.feed_runs.select("run_id") if run_ids is None else run_ids
    return lake.read_silver(chosen).select(*SCAN_COLUMNS)


def replay_check(spark: SparkSession, root: str) -> DataFrame:
    """Load every passed run, then load the same runs again from the written silver files.

    The second load does not re-evaluate the rules: it offers the passed runs' silver rows. Ids that the
    facts lack are looked for first. Only their rows need be compared and planned; all others are ignored.
    """
    prepare(spark)
    ws = Workspace.fresh(spark, root, "replay")
    first = run_ingest(spark, root, ws, plan="first")
    facts_first = ws.wh.read("fact_measurement").count()
    passed = quality.quality_gate(first.report).where("passed").select("run_id")
    gate = quality.quality_gate(first.report)
    silver = ws.lake.read_silver(passed).select(*SILVER_COLUMNS)
    plan_dir = ws.plan_dir("second")
    facts = ws.wh.read("fact_measurement")
    offered = warehouse.fact_rows(silver, ws.wh.read("dim_sensor"), ws.wh.read("dim_location"))
    unknown = staged_once(spark, plan_dir, "unknown_ids", lambda: warehouse.unknown_ids(offered, facts))
    flagged = staged_once(
        spark, plan_dir, "fact_rows",
        lambda: warehouse.flag_new_facts(offered.join(unknown, "measure_id", "left_semi"), facts.limit(0)),
    )
    ignored = offered.join(unknown, "measure_id", "left_anti").select("run_id", F.lit(False).alias("is_new"))
    second = warehouse.load_counts(ignored.unionByName(flagged.select("run_id", "is_new")), gate)
    ws.wh.append("fact_measurement", _absent(warehouse.new_facts(flagged), ws.wh.read("fact_measurement"), "measure_id"))
    facts_second = ws.wh.read("fact_measurement").count()
    return (
        first.load_counts.select("run_id", "n_offered", F.col("n_inserted").alias("n_inserted_first"))
        .join(
            second.select(
                "run_id", F.col("n_inserted").alias("n_inserted_second"), F.col("n_ignored").alias("n_ignored_second")
            ),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "n_offered",
            "n_inserted_first",
            F.coalesce("n_inserted_second", F.lit(0)).cast("bigint").alias("n_inserted_second"),
            F.coalesce("n_ignored_second", F.lit(0)).cast("bigint").alias("n_ignored_second"),
            F.lit(facts_first).cast("bigint").alias("facts_after_first"),
            F.lit(facts_second).cast("bigint").alias("facts_after_second"),
        )
    )


def bronze_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild runs from their landed raw files alone and report each run's outcome.

    Runs are those with landed files and a feed_runs row. A corrupt run gets NULL counts and
    does not stop the others. Rewrites the bronze archive of every replayed sound run and silver
    and quarantine of the sound ones.
    """
    prepare(spark)
    inputs = Inputs(spark, root)
    landed = inputs.landed_payloads.join(inputs.feed_runs.select("run_id"), "run_id", "left_semi")
    runs = inputs.feed_runs.join(landed.select("run_id").distinct(), "run_id", "left_semi")
    no_records = inputs.feed_records.limit(0)
    feed = CheckedFeed(
        spark,
        WarehouseInputs(runs, no_records, landed, Warehouse(spark, new_output_dir(spark, "replay-wh"))),
    )
    lake = Lake(spark, os.path.join(new_output_dir(spark, "bronze-replay"), "lake"))
    parts = payloads.run_partition(feed.runs)
    lake.write_bronze(feed.records, feed.runs, parts, n_records=feed.n_records)
    lake.write_silver(feed.split[0], parts)
    lake.write_quarantine(feed.split[1], parts)
    checked = payloads.payload_validation(feed.landed)
    files = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("status") == payloads.STATUS_CORRUPT).alias("n_corrupt"),
        F.sum("n_records").alias("n_records"),
    )
    report = feed.report
    ok = F.col("n_corrupt") == 0
    return files.join(report, "run_id", "left").select(
        "run_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit(payloads.STATUS_CORRUPT)).alias("status"),
        F.col("n_files").cast("bigint"),
        F.when(ok, F.col("n_records")).cast("bigint").alias("n_records"),
        F.when(ok, F.col("n_total")).cast("bigint").alias("n_measurements"),
        F.when(ok, F.col("n_valid")).cast("bigint").alias("n_valid"),
    )
