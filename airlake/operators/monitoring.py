"""Operational views of the feed: redeliveries, drift, device activity, reject patterns, gaps.

Distinct counts are taken in two levels (first per key and run, then per key), so a hot sensor
or location is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import RULES, SLOT_MINUTES
from airlake.functions import to_decimal
from airlake.functions.rounding import pct_half_up
from airlake.operators.warehouse import load_key


def redelivered_ids(measurements: DataFrame) -> DataFrame:
    """Measure ids delivered in two or more runs, with their first run and total rows."""
    per_run = (
        measurements.where(F.col("measure_id").isNotNull())
        .groupBy("measure_id", "run_id", "run_ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_run.groupBy("measure_id")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min_by("run_id", F.struct("run_ts", "run_id")).alias("first_run_id"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_runs") >= 2)
        .select("measure_id", F.col("n_runs").cast("bigint"), "first_run_id", F.col("n_rows").cast("bigint"))
    )


def location_drift(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Known locations whose feed coordinates differ from the ones the dimension kept."""
    dim = locations.groupBy("location_id").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("location_key")).alias("d")
    ).select("location_id", F.col("d.latitude").alias("dim_latitude"), F.col("d.longitude").alias("dim_longitude"))
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = measurements.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)).select(
        "location_id",
        to_decimal(lat, 9, 6).alias("lat6"),
        to_decimal(lon, 9, 6).alias("lon6"),
        load_key().alias("k"),
    )
    differing = rows.join(dim, "location_id").where(
        ~F.col("lat6").eqNullSafe(F.col("dim_latitude")) | ~F.col("lon6").eqNullSafe(F.col("dim_longitude"))
    )
    return differing.groupBy("location_id", "dim_latitude", "dim_longitude").agg(
        F.count(F.lit(1)).alias("n_differing"),
        F.max_by(F.struct("lat6", "lon6"), F.col("k")).alias("last"),
    ).select(
        "location_id",
        "dim_latitude",
        "dim_longitude",
        "n_differing",
        F.col("last.lat6").alias("last_latitude"),
        F.col("last.lon6").alias("last_longitude"),
    )


def sensor_activity(valid: DataFrame) -> DataFrame:
    """Per sensor: first and last valid instant, runs seen in and valid measurement count."""
    per_run = (
        valid.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "run_id")
        .agg(F.min("ts_utc").alias("a"), F.max("ts_utc").alias("b"), F.count(F.lit(1)).alias("n"))
    )
    return per_run.groupBy("sensor_id").agg(
        F.min("a").alias("first_ts"),
        F.max("b").alias("last_ts"),
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("n").cast("bigint").alias("n_measurements"),
    )


def reason_combinations(tagged: DataFrame) -> DataFrame:
    """How often each exact list of failed rules occurs, and in how many runs."""
    per_run = (
        tagged.where(F.col("reject_reasons").isNotNull())
        .groupBy("reject_reasons", "run_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_run.groupBy("reject_reasons").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_runs")
    )


def sensor_reject_profile(tagged: DataFrame) -> DataFrame:
    """Per sensor (NULL sensor as one group) and rule: measurements, rejects and reject rate."""
    fails = {r: F.array_contains(F.split(F.col("reject_reasons"), ","), r) for r in RULES}
    per_sensor = tagged.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_measurements"),
        *[F.count_if(fails[r]).alias(r) for r in RULES],
    )
    long = per_sensor.unpivot(["sensor_id", "n_measurements"], list(RULES), "rule", "n_rejected")
    return long.select(
        "sensor_id",
        "rule",
        "n_measurements",
        F.col("n_rejected").cast("bigint"),
        pct_half_up(F.col("n_rejected"), F.col("n_measurements")).alias("reject_pct"),
    )


def daily_conformity(report: DataFrame, gate: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per run date: runs, failed runs, pooled measurements and pooled valid share."""
    joined = report.join(gate.select("run_id", "passed"), "run_id").join(
        partitions.select("run_id", "run_date"), "run_id"
    )
    agg = joined.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(~F.col("passed")).alias("n_failed"),
        F.sum("n_total").cast("bigint").alias("n_total"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
    )
    return agg.select("*", pct_half_up(F.col("n_valid"), F.col("n_total")).alias("conformity_pct"))


def _slot_of(run_id_col) -> F.Column:
    text = F.regexp_extract(run_id_col, r"^scheduled__(.+)$", 1)
    return F.try_to_timestamp(F.when(text != "", text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).cast("timestamp_ntz")


def missed_runs(runs: DataFrame) -> DataFrame:
    """Fifteen-minute slots with no scheduled run, and the latest run started before each.

    Slots are generated per day and the as-of lookup of the previous run is an equi-join on
    the slot's day plus a carry from earlier days, so nothing is ordered globally except one
    row per day.
    """
    step = F.make_dt_interval(mins=F.lit(SLOT_MINUTES))
    scheduled = runs.select(_slot_of(F.col("run_id")).alias("slot_ts")).where(F.col("slot_ts").isNotNull())
    bounds = scheduled.agg(F.min("slot_ts").alias("lo"), F.max("slot_ts").alias("hi"))
    days = bounds.select(
        "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day")
    )
    day_start = F.col("day").cast("timestamp_ntz")
    first_in_day = F.greatest(F.col("lo"), day_start)
    last_in_day = F.least(F.col("hi"), day_start + F.make_dt_interval(days=F.lit(1)) - F.make_dt_interval(secs=F.lit(1)))
    slots = days.select(
        "day", F.explode(F.sequence(first_in_day, last_in_day, step)).alias("slot_ts")
    )
    missed = slots.join(scheduled.distinct(), "slot_ts", "left_anti")

    run_day = runs.select("run_ts", F.to_date("run_ts").alias("day"))
    day_last = run_day.groupBy("day").agg(F.max("run_ts").alias("day_last"))
    calendar = days.select("day").unionByName(day_last.select("day")).distinct().join(day_last, "day", "left")
    carried = calendar.select(
        "day",
        F.max("day_last").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before_day"),
    )
    same_day = (
        missed.join(run_day, "day")
        .where(F.col("run_ts") < F.col("slot_ts"))
        .groupBy("slot_ts")
        .agg(F.max("run_ts").alias("same_day"))
    )
    return (
        missed.join(same_day, "slot_ts", "left")
        .join(carried, "day", "left")
        .select(
            "slot_ts",
            F.coalesce("same_day", "before_day").alias("prev_run_ts"),
        )
    )


def run_delay(runs: DataFrame) -> DataFrame:
    """Per scheduled run: its slot, its start and the seconds between them (scheduler lag)."""
    slot = _slot_of(F.col("run_id"))
    return runs.select("run_id", slot.alias("slot_ts"), "run_ts").where(F.col("slot_ts").isNotNull()).select(
        "run_id",
        "slot_ts",
        "run_ts",
        (
            (F.unix_micros(F.col("run_ts").cast("timestamp")) - F.unix_micros(F.col("slot_ts").cast("timestamp")))
            .cast("double")
            / 1_000_000
        ).alias("delay_sec"),
    )


def landing_delay(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed file: how long after its run started the raw snapshot arrived."""
    return landed.join(runs.select("run_id", "run_ts"), "run_id").select(
        "file_id",
        "run_id",
        "shard",
        "run_ts",
        "landed_at",
        (
            (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("run_ts").cast("timestamp")))
            .cast("double")
            / 1_000_000
        ).alias("delay_sec"),
    )


def rule_trend(rules: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per run date and rule: rows checked and rejected over the day's runs, and the pooled rate."""
    per_day = (
        rules.join(partitions.select("run_id", "run_date"), "run_id")
        .groupBy("run_date", "rule")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.sum("n_checked").cast("bigint").alias("n_checked"),
            F.sum("n_rejected").cast("bigint").alias("n_rejected"),
        )
    )
    return per_day.select(
        "*", pct_half_up(F.col("n_checked") - F.col("n_rejected"), F.col("n_checked")).alias("conformity_pct")
    )
