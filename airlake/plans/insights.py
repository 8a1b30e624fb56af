"""Jobs on the air's course and on the devices, over the warehouse after loading a data folder's feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators import devices, trends
from airlake.plans.feed import CheckedFeed
from airlake.session import new_output_dir, stage


def _readings(feed: CheckedFeed) -> DataFrame:
    return trends.box_readings(feed.facts, feed.dim_location)


def dashboard_history(spark: SparkSession, root: str) -> DataFrame:
    """The indicator cards as they would have stood at every past hour."""
    feed = CheckedFeed(spark, root)
    latest = feed.facts.agg(F.max("ts_utc")).first()[0]
    return trends.dashboard_history(_readings(feed), F.lit(latest).cast("timestamp_ntz"))


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When and where PM2.5 stayed above the guideline for hours on end."""
    return trends.pollution_episodes(_readings(CheckedFeed(spark, root)))


def hourly_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """PM2.5 expected per location and local hour in the last 24 hours, learnt from all before them.

    Writes the forecast, and its error on those 24 hours, as two Parquet folders.
    """
    readings = stage(spark, _readings(CheckedFeed(spark, root)), "forecast-readings")
    out_dir = out_dir or new_output_dir(spark, "forecast")
    latest = readings.agg(F.max("ts_utc")).first()[0]
    cutoff = F.lit(latest and latest - dt.timedelta(hours=24)).cast("timestamp_ntz")
    learned = readings.where(F.col("ts_utc") < cutoff)
    fitted = trends.fit_forecast(learned)
    path = os.path.join(out_dir, "forecast")
    fitted.write.parquet(path)
    forecast = spark.read.schema(fitted.schema).parquet(path)
    error = trends.forecast_error(forecast, readings.where(F.col("ts_utc") >= cutoff), learned)
    error.write.parquet(os.path.join(out_dir, "error"))
    return forecast


def humidity_match(spark: SparkSession, root: str) -> DataFrame:
    """Valid PM2.5 measurements with the humidity measured nearest to them."""
    feed = CheckedFeed(spark, root)
    return devices.humidity_match(feed.split[0], devices.humidity_readings(feed.scanned))


def sensor_bias(spark: SparkSession, root: str) -> DataFrame:
    """Sensors beside their neighbours, to find devices that read too high or too low."""
    feed = CheckedFeed(spark, root)
    return devices.sensor_bias(feed.facts, feed.dim_sensor, feed.dim_location)


def sensor_silence(spark: SparkSession, root: str) -> DataFrame:
    """The longest silence of every sensor, up to the latest run."""
    feed = CheckedFeed(spark, root)
    latest = feed.inputs.feed_runs.agg(F.max("run_ts")).first()[0]
    return devices.sensor_silence(feed.split[0], F.lit(latest).cast("timestamp_ntz"))
