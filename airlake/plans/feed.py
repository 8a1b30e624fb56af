"""Check-stage jobs over a data folder: scan, normalise, rules, reports, gate and the load plan.

Each job takes a Spark session and the folder holding the feed and warehouse tables, and
returns a lazy DataFrame. ``CheckedFeed`` composes the stages once; a job reads only the part
it needs, and Spark reuses shared shuffles inside one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.config import QualityParams
from airlake.operators import monitoring, quality, warehouse
from airlake.operators.normalize import local_time as _local_time
from airlake.operators.normalize import measurements_of, typed_records
from airlake.operators.normalize import normalize as _normalize
from airlake.operators.runlog import run_summary as _run_summary
from airlake.schemas import FACT_COLUMNS
from airlake.session import deal, prepare, stage
from airlake.sources import payloads
from airlake.sources.tables import Inputs

#: Landed files are few but long to parse, so they are spread over more tasks than their size would give.
FILES_PER_TASK = 16

SPLIT_COLUMNS = [
    "run_id", "file_id", "record_pos", "value_pos", "measure_id", "sensor_id", "location_id",
    "latitude", "longitude", "indoor", "pollutant_code", "value", "ts_utc", "local_date", "local_hour",
]


class CheckedFeed:
    """A feed through normalisation, rules, gate and load plan.

    ``source`` is a data folder or any object with the input tables as attributes
    (feed_runs, feed_records, landed_payloads, gold_sensors, gold_locations, gold_facts).
    """

    def __init__(self, spark: SparkSession, source, params: QualityParams = QualityParams()):
        self.spark = prepare(spark)
        self.inputs = Inputs(spark, source) if isinstance(source, str) else source
        self.params = params

    @cached_property
    def landed(self) -> DataFrame:
        """Landed files by element, parsed and written once: run list, scan and failures read them."""
        files = self.inputs.landed_payloads
        if "elements" not in files.columns:
            files = deal(files, files.count(), "run_id", "file_id", per_task=FILES_PER_TASK)
        return stage(self.spark, payloads.split_files(files), "landed_files")

    @cached_property
    def runs(self) -> DataFrame:
        """Sound runs: the feed's runs without those with a corrupt landed file; written once, as most steps read them."""
        return stage(self.spark, payloads.sound_runs(self.inputs.feed_runs, self.landed), "sound_runs")

    @cached_property
    def scanned(self) -> DataFrame:
        return payloads.payload_scan(self.inputs.feed_runs, self.inputs.feed_records, self.landed)

    @cached_property
    def records(self) -> DataFrame:
        """All records, before any is matched with its run."""
        return payloads.all_records(self.inputs.feed_records, self.landed)

    @cached_property
    def n_records(self) -> int:
        """Records of all runs, by which tasks are sized."""
        in_files = self.landed.agg(F.sum(F.size("elements"))).first()[0] or 0
        return self.inputs.feed_records.count() + in_files

    @cached_property
    def measurements(self) -> DataFrame:
        return _normalize(self.scanned)

    @cached_property
    def measurements_by_run(self) -> DataFrame:
        """Measurements with all rows of a run in one partition, and their lake folder.

        Records are dealt out, as they are fewer, and only then matched with the list of runs.
        """
        folders = payloads.run_partition(self.runs, "run_ts").drop("run_date")
        return measurements_of(deal(typed_records(self.records), self.n_records, "run_id"), folders)

    @cached_property
    def flags(self) -> DataFrame:
        """Measurements with their rule flags, written once: every later step reads them."""
        return stage(self.spark, quality.rule_flags(self.measurements_by_run, self.params, dealt=True), "checked")

    @cached_property
    def tagged(self) -> DataFrame:
        return quality.tag(self.flags)

    @cached_property
    def counts(self) -> DataFrame:
        """Per-run totals and per-rule rejects: small, and read by reports, gate and logs."""
        return stage(self.spark, quality.run_counts(self.tagged, self.runs), "run_counts")

    @cached_property
    def n_valid(self) -> int:
        """Valid measurements of all runs, by which the tasks of the load are sized."""
        return self.counts.agg(F.sum("n_valid")).first()[0] or 0

    @cached_property
    def report(self) -> DataFrame:
        return quality.quality_report(self.counts)

    @cached_property
    def gate(self) -> DataFrame:
        return quality.quality_gate(self.report, self.params.min_conformity_pct)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return quality.quality_split(self.tagged)

    @cached_property
    def offered(self) -> DataFrame:
        return quality.offered_rows(self.split[0], self.gate)

    @cached_property
    def new_sensors(self) -> DataFrame:
        """Members to add, written once: keys and facts both read them."""
        return stage(self.spark, warehouse.new_sensors(self.offered, self.inputs.gold_sensors), "new_sensors")

    @cached_property
    def new_locations(self) -> DataFrame:
        return stage(self.spark, warehouse.new_locations(self.offered, self.inputs.gold_locations), "new_locations")

    @cached_property
    def dim_sensor(self) -> DataFrame:
        return self.inputs.gold_sensors.unionByName(self.new_sensors)

    @cached_property
    def dim_location(self) -> DataFrame:
        return self.inputs.gold_locations.unionByName(self.new_locations)

    @cached_property
    def flagged_rows(self) -> DataFrame:
        """Fact rows flagged as new or known, written once: inserts and counts both read them."""
        rows = warehouse.fact_rows(self.offered, self.dim_sensor, self.dim_location)
        return stage(self.spark, warehouse.flag_new_facts(rows, self.inputs.gold_facts, self.n_valid), "fact_rows")

    @cached_property
    def inserted(self) -> DataFrame:
        return warehouse.new_facts(self.flagged_rows)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table as it stands after loading this feed."""
        return self.inputs.gold_facts.select(*FACT_COLUMNS).unionByName(self.inserted)

    @cached_property
    def load_counts(self) -> DataFrame:
        return warehouse.load_counts(self.flagged_rows, self.gate)


# Scan and normalisation.

def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).scanned


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return payloads.payload_validation(Inputs(spark, root).landed_payloads)


def run_partition(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return payloads.run_partition(Inputs(spark, root).feed_runs)


def normalize(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).measurements


def local_time(spark: SparkSession, root: str) -> DataFrame:
    return _local_time(CheckedFeed(spark, root).measurements)


# Rules.

def _rule(check: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        feed = CheckedFeed(spark, root)
        if check in quality.ROW_CHECKS:
            return feed.measurements.where(quality.ROW_CHECKS[check](feed.params)).select(*quality.KEY)
        return quality.rejected_by(feed.flags, check)

    job.__name__ = check
    job.__doc__ = f"Keys of the measurements that the {check.removeprefix('rule_')} check rejects."
    return job


rule_completeness = _rule("rule_completeness")
rule_value_range = _rule("rule_value_range")
rule_coordinates = _rule("rule_coordinates")
rule_future = _rule("rule_future")
rule_pm_pair = _rule("rule_pm_pair")
rule_freshness = _rule("rule_freshness")
rule_duplicate_id = _rule("rule_duplicate_id")
rule_duplicate_grain = _rule("rule_duplicate_grain")


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).tagged.select(*quality.KEY, "reject_reasons", "is_valid")


def quality_split(spark: SparkSession, root: str) -> DataFrame:
    """The valid side; the rejected side is ``CheckedFeed.split[1]``."""
    return CheckedFeed(spark, root).split[0].select(*SPLIT_COLUMNS)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).report


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_report(CheckedFeed(spark, root).counts)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).gate


# Load plan, computed without writing.

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date_rows(CheckedFeed(spark, root).offered)


def dim_sensor(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).dim_sensor


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).dim_location


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    feed = CheckedFeed(spark, root)
    sensors = feed.new_sensors.select(
        F.lit("sensor").alias("kind"), F.col("sensor_id").alias("natural_id"), F.col("sensor_key").alias("assigned_key")
    )
    locations = feed.new_locations.select(
        F.lit("location").alias("kind"),
        F.col("location_id").alias("natural_id"),
        F.col("location_key").alias("assigned_key"),
    )
    return sensors.unionByName(locations)


FACT_ROW_COLUMNS = [
    "run_id", "file_id", "record_pos", "value_pos", "measure_id", "date_key", "local_hour", "sensor_key",
    "location_key", "pollutant_key", "value", "ts_utc",
]


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).flagged_rows.select(*FACT_ROW_COLUMNS)


def fact_insert(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).inserted


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    return CheckedFeed(spark, root).load_counts


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    feed = CheckedFeed(spark, root)
    return _run_summary(feed.report, feed.gate, feed.load_counts)


# Operational views.

def redelivered_ids(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.redelivered_ids(CheckedFeed(spark, root).measurements)


def location_drift(spark: SparkSession, root: str) -> DataFrame:
    feed = CheckedFeed(spark, root)
    return monitoring.location_drift(feed.measurements, feed.inputs.gold_locations)


def sensor_activity(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sensor_activity(CheckedFeed(spark, root).split[0])


def reason_combinations(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reason_combinations(CheckedFeed(spark, root).tagged)


def daily_conformity(spark: SparkSession, root: str) -> DataFrame:
    feed = CheckedFeed(spark, root)
    return monitoring.daily_conformity(feed.report, feed.gate, payloads.run_partition(feed.runs))


def sensor_reject_profile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sensor_reject_profile(CheckedFeed(spark, root).tagged)


def missed_runs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return monitoring.missed_runs(Inputs(spark, root).feed_runs)


def run_delay(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return monitoring.run_delay(Inputs(spark, root).feed_runs)


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    t = Inputs(spark, root)
    return monitoring.landing_delay(t.landed_payloads, t.feed_runs)


def rule_trend(spark: SparkSession, root: str) -> DataFrame:
    feed = CheckedFeed(spark, root)
    return monitoring.rule_trend(quality.rule_report(feed.counts), payloads.run_partition(feed.runs))
