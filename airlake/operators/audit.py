"""Warehouse audits: counts, duplicate keys and grains, recent log rows, declared constraints.

Plain Parquet enforces no key, reference or NOT NULL constraint, so each one is counted here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.config import POLLUTANTS


def fact_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).alias("n_facts"))


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Measure ids stored more than once, copies included."""
    return (
        facts.groupBy("measure_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_grains(facts: DataFrame) -> DataFrame:
    """(sensor, instant, pollutant) stored more than once; legitimate across runs."""
    return (
        facts.groupBy("sensor_key", "ts_utc", "pollutant_key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def recent_runs(ingestion_log: DataFrame, n: int = 10) -> DataFrame:
    """The latest executed runs, newest first; ties by run id descending."""
    return ingestion_log.orderBy(F.col("executed_at").desc(), F.col("run_id").desc()).limit(n).select(
        "run_id", "executed_at", "status", "n_fetched", "n_valid", "n_rejected", "n_inserted", "n_ignored"
    )


def latest_run_quality(quality_log: DataFrame) -> DataFrame:
    """Rule rows of the run whose log row was created last, by rule name."""
    latest = quality_log.orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(1).select("run_id")
    return (
        quality_log.join(latest, "run_id", "left_semi")
        .select("run_id", "rule", "n_checked", "n_rejected", "conformity_pct", "created_at")
        .orderBy("rule")
    )


def recent_rule_counts(quality_log: DataFrame, n: int = 5) -> DataFrame:
    """The latest quality log rows: rule, rejects and rate."""
    return (
        quality_log.orderBy(F.col("created_at").desc(), F.col("run_id").desc(), F.col("rule").asc())
        .limit(n)
        .select("run_id", "rule", "n_rejected", "conformity_pct", "created_at")
    )


def _extra_rows(df: DataFrame, keys: list[str]) -> Column:
    """Rows beyond the first per key, as a scalar."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint"))
        .scalar()
    )


def _fact_checks(facts: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """References and NOT NULL columns of the facts, counted in one pass: one column per constraint.

    Facts are counted by sensor and location first, so the dimensions join a small table and a
    busy sensor costs no more than others.
    """
    pollutants = [k for k, _, _, _ in POLLUTANTS]
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in facts.columns if c != "run_id"])
    pairs = facts.groupBy("sensor_key", "location_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(~F.col("pollutant_key").isin(*pollutants), F.lit(True))).alias("n_pollutant"),
        F.count_if(has_null).alias("n_null"),
    )
    for dim, key, known in ((sensors, "sensor_key", "has_sensor"), (locations, "location_key", "has_location")):
        pairs = pairs.join(dim.select(key).distinct().withColumn(known, F.lit(True)), key, "left")
    return pairs.agg(
        F.sum(F.when(F.col("has_sensor").isNull(), F.col("n"))).alias("fact_sensor_fk"),
        F.sum(F.when(F.col("has_location").isNull(), F.col("n"))).alias("fact_location_fk"),
        F.sum("n_pollutant").alias("fact_pollutant_fk"),
        F.sum("n_null").alias("fact_not_null"),
    )


def integrity_audit(
    spark,
    facts: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    ingestion_log: DataFrame,
    quality_log: DataFrame,
) -> DataFrame:
    """One row per declared constraint with its number of violations, 0 when it holds."""
    checks: list[tuple[str, Column]] = [
        ("fact_pk", _extra_rows(facts, ["measure_id"])),
        ("sensor_unique", _extra_rows(sensors, ["sensor_key"]) + _extra_rows(sensors, ["sensor_id"])),
        ("location_unique", _extra_rows(locations, ["location_key"]) + _extra_rows(locations, ["location_id"])),
        ("ingestion_log_unique", _extra_rows(ingestion_log, ["run_id"])),
        ("quality_log_unique", _extra_rows(quality_log, ["run_id", "rule"])),
    ]
    keys = spark.range(1).select(*[count.alias(name) for name, count in checks])
    rows = _fact_checks(facts, sensors, locations)
    return reduce(
        lambda a, b: a.unionByName(b),
        [counts.unpivot([], counts.columns, "constraint_name", "n_violations") for counts in (keys, rows)],
    ).withColumn("n_violations", F.coalesce("n_violations", F.lit(0)).cast("bigint"))
