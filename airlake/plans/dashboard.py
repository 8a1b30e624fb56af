"""Dashboard and audit jobs over the warehouse tables of a data folder.

The scope is fixed by ``as_of`` (default: the latest fact instant) and a trailing window.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.config import DAY, WEEK
from airlake.operators import analytics, audit
from airlake.session import new_output_dir, prepare
from airlake.sources.tables import Inputs


def _tables(spark: SparkSession, root: str) -> Inputs:
    prepare(spark)
    return Inputs(spark, root)


def scope(spark: SparkSession, root: str, window: dt.timedelta = DAY, as_of=None) -> DataFrame:
    t = _tables(spark, root)
    return analytics.pm25_scope(t.gold_facts, t.gold_locations, as_of, window)


def pm25_scope(spark: SparkSession, root: str) -> DataFrame:
    return scope(spark, root, DAY)


def pollution_map(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pollution_map(scope(spark, root, DAY))


def hour_day_pivot(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.hour_day_pivot(t.gold_facts, t.gold_locations)


def best_hour(spark: SparkSession, root: str) -> DataFrame:
    return analytics.best_hour(scope(spark, root, WEEK))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dashboard_kpis(scope(spark, root, DAY))


def api_summary(spark: SparkSession, root: str) -> DataFrame:
    as_of = analytics.default_as_of(_tables(spark, root).gold_facts)
    return analytics.api_summary(scope(spark, root, DAY, as_of), scope(spark, root, WEEK, as_of))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_profile(scope(spark, root, WEEK))


def air_bands(spark: SparkSession, root: str) -> DataFrame:
    return analytics.air_bands(pollution_map(spark, root))


def heat_intensity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heat_intensity(pollution_map(spark, root))


def hour_slots(spark: SparkSession, root: str) -> DataFrame:
    week = scope(spark, root, WEEK)
    return analytics.hour_slots(spark, analytics.hourly_profile(week), analytics.best_hour(week))


def grid_map(spark: SparkSession, root: str) -> DataFrame:
    return analytics.grid_map(pollution_map(spark, root))


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_active_sensors(scope(spark, root, DAY))


def location_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.location_hourly_profile(scope(spark, root, WEEK))


def who_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.who_exceedance_days(t.gold_facts, t.gold_locations)


def fact_count(spark: SparkSession, root: str) -> DataFrame:
    return audit.fact_count(_tables(spark, root).gold_facts)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_keys(_tables(spark, root).gold_facts)


def duplicate_grains(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_grains(_tables(spark, root).gold_facts)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return audit.recent_runs(_tables(spark, root).run_log)


def latest_run_quality(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_run_quality(_tables(spark, root).rule_log)


def recent_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.recent_rule_counts(_tables(spark, root).rule_log)


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.integrity_audit(spark, t.gold_facts, t.gold_sensors, t.gold_locations, t.run_log, t.rule_log)


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the map, the hour-by-day table and the indicator cards from one scan.

    The PM2.5 rows of the box from the earliest date any of the three needs are cached once;
    each question is written as its own Parquet folder. Returns one row per question: its
    name, row count and folder.
    """
    t = _tables(spark, root)
    out_dir = out_dir or new_output_dir(spark, "dashboard")
    facts = t.gold_facts
    as_of = F.lit(analytics.default_as_of(facts)).cast("timestamp_ntz")
    today = F.to_date(as_of)
    earliest = F.least(F.date_sub(today, 6), F.to_date(as_of - F.make_dt_interval(days=F.lit(1))))
    earliest_key = (F.year(earliest) * 10000 + F.month(earliest) * 100 + F.dayofmonth(earliest)).cast("int")
    recent = facts.where(F.col("date_key") >= earliest_key).cache()
    try:
        day_scope = analytics.pm25_scope(recent, t.gold_locations, as_of, DAY)
        results = {
            "pollution_map": analytics.pollution_map(day_scope),
            "hour_day_pivot": analytics.hour_day_pivot(recent, t.gold_locations, today),
            "dashboard_kpis": analytics.dashboard_kpis(day_scope),
        }
        rows = []
        for name, df in results.items():
            path = os.path.join(out_dir, name)
            df.write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.parquet(path).count(), path))
    finally:
        recent.unpersist()
    return spark.createDataFrame(rows, "question string, n_rows bigint, path string")
