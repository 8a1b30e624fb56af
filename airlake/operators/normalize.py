"""Flatten snapshot records into typed measurements.

One row per PM1, PM10 or PM2.5 entry of a record's ``sensordatavalues``; other entries (climate
values, wrong-case codes) are dropped before anything counts them. All of it is one narrow
stage: explode, filter and typed projections, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.config import POLLUTANT_CODES
from airlake.functions import (
    indoor_flag,
    local_date,
    local_hour,
    parse_double,
    parse_long,
    parse_utc_timestamp,
)
from airlake.schemas import MEASUREMENT_COLUMNS


def explode_values(scanned: DataFrame) -> DataFrame:
    """One row per entry of ``sensordatavalues``; a NULL or empty list gives no row."""
    return scanned.select("*", F.posexplode("sensordatavalues").alias("value_pos", "entry")).drop(
        "sensordatavalues"
    )


def typed_records(scanned: DataFrame) -> DataFrame:
    """Records with a PM1, PM10 or PM2.5 entry: what their entries share is typed, the entries are as they came.

    The run's clock is passed on if the records have it.
    """
    placed = F.transform(
        "sensordatavalues",
        lambda entry, i: F.struct(
            i.alias("value_pos"), entry["id"].alias("id"), entry["value_type"].alias("code"), entry["value"].alias("value")
        ),
    )
    return scanned.select(
        *[c for c in ("run_id", "run_ts", "file_id", "shard", "record_pos") if c in scanned.columns],
        parse_long(F.col("id")).alias("reading_id"),
        parse_long(F.col("sensor.id")).alias("sensor_id"),
        F.col("sensor.sensor_type.name").alias("sensor_type"),
        F.col("sensor.sensor_type.manufacturer").alias("manufacturer"),
        parse_long(F.col("location.id")).alias("location_id"),
        parse_double(F.col("location.latitude")).alias("latitude"),
        parse_double(F.col("location.longitude")).alias("longitude"),
        parse_double(F.col("location.altitude")).alias("altitude"),
        indoor_flag(F.col("location.indoor")).alias("indoor"),
        F.col("location.country").alias("country"),
        parse_utc_timestamp(F.col("timestamp")).alias("ts_utc"),
        F.filter(placed, lambda entry: entry["code"].isin(*POLLUTANT_CODES)).alias("entries"),
    ).where(F.size("entries") > 0)


def measurements_of(records: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One row for each entry of typed records, with Paris local date and hour.

    With ``runs`` the records come without their run's clock. Those of listed runs take it from there, along
    with every further column of the list.
    """
    ts = F.col("ts_utc")
    entries = records.select("*", local_date(ts).alias("local_date"), local_hour(ts).alias("local_hour")).select(
        "*", F.explode("entries").alias("entry")
    )
    further = []
    if runs is not None:
        entries = entries.join(runs, "run_id")
        further = [c for c in runs.columns if c not in MEASUREMENT_COLUMNS]
    return entries.withColumns({
        "value_pos": F.col("entry.value_pos"),
        "measure_id": parse_long(F.col("entry.id")),
        "pollutant_code": F.col("entry.code"),
        "raw_value": F.col("entry.value"),
        "value": parse_double(F.col("entry.value")),
    }).select(*MEASUREMENT_COLUMNS, *further)


def normalize(scanned: DataFrame) -> DataFrame:
    """Typed measurements of the pollutant entries, with Paris local date and hour."""
    return measurements_of(typed_records(scanned))


def local_time(measurements: DataFrame) -> DataFrame:
    """Distinct parsed instants with their Paris wall date and hour."""
    return (
        measurements.where(F.col("ts_utc").isNotNull())
        .select("ts_utc", "local_date", "local_hour")
        .distinct()
    )
