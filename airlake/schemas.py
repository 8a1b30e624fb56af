"""Fixed schemas of the feed, the lake layers and the warehouse tables.

Timestamps are ``timestamp_ntz`` values that hold UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One snapshot record as delivered: every leaf is text, exactly as it came.
SENSOR_TYPE = _s(("name", StringType()), ("manufacturer", StringType()))
SENSOR = _s(("id", StringType()), ("sensor_type", SENSOR_TYPE))
LOCATION = _s(
    ("id", StringType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
    ("altitude", StringType()),
    ("indoor", StringType()),
    ("country", StringType()),
)
DATA_VALUE = _s(("id", StringType()), ("value_type", StringType()), ("value", StringType()))
RECORD = _s(
    ("id", StringType()),
    ("timestamp", StringType()),
    ("sensor", SENSOR),
    ("location", LOCATION),
    ("sensordatavalues", ArrayType(DATA_VALUE)),
)
RECORD_FIELDS = [f.name for f in RECORD.fields]

FEED_RUNS = _s(
    ("run_id", StringType()),
    ("run_ts", TimestampNTZType()),
    ("logical_date", DateType()),
    ("run_type", StringType()),
)
FEED_RECORDS = StructType(
    [StructField("run_id", StringType()), StructField("record_pos", IntegerType())] + RECORD.fields
)
LANDED_PAYLOADS = _s(
    ("file_id", LongType()),
    ("run_id", StringType()),
    ("shard", IntegerType()),
    ("landed_at", TimestampNTZType()),
    ("payload", StringType()),
)

# Payload position of a record: feed rows first, then landed files by shard and file id.
POSITION = [
    ("file_id", LongType()),
    ("shard", IntegerType()),
    ("record_pos", LongType()),
]

SCANNED = StructType(
    [StructField("run_id", StringType()), StructField("run_ts", TimestampNTZType())]
    + [StructField(n, t) for n, t in POSITION]
    + RECORD.fields
)

MEASUREMENT = _s(
    ("run_id", StringType()),
    ("run_ts", TimestampNTZType()),
    ("file_id", LongType()),
    ("shard", IntegerType()),
    ("record_pos", LongType()),
    ("value_pos", IntegerType()),
    ("measure_id", LongType()),
    ("reading_id", LongType()),
    ("sensor_id", LongType()),
    ("sensor_type", StringType()),
    ("manufacturer", StringType()),
    ("location_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("altitude", DoubleType()),
    ("indoor", BooleanType()),
    ("country", StringType()),
    ("pollutant_code", StringType()),
    ("raw_value", StringType()),
    ("value", DoubleType()),
    ("ts_utc", TimestampNTZType()),
    ("local_date", DateType()),
    ("local_hour", ShortType()),
)
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENT.fields]

# Silver and quarantine files: measurement columns plus the run-date folders.
LAKE_PARTITIONS = ["year", "month", "day", "run_id"]
SILVER = StructType(
    [f for f in MEASUREMENT.fields if f.name != "run_id"]
    + [StructField(n, StringType()) for n in LAKE_PARTITIONS]
)
QUARANTINE = StructType(
    [f for f in MEASUREMENT.fields if f.name != "run_id"]
    + [StructField("reject_reasons", StringType())]
    + [StructField(n, StringType()) for n in LAKE_PARTITIONS]
)

# Runs that failed technically, with their corrupt files.
FAILED_RUNS = StructType([
    StructField("run_id", StringType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("n_files", LongType()),
    StructField("corrupt_files", ArrayType(LongType())),
])

# Warehouse tables.
DIM_DATE = _s(
    ("date_key", IntegerType()),
    ("date", DateType()),
    ("year", ShortType()),
    ("month", ShortType()),
    ("day", ShortType()),
    ("iso_weekday", ShortType()),
    ("is_weekend", BooleanType()),
)
DIM_POLLUTANT = _s(
    ("pollutant_key", IntegerType()),
    ("pollutant_code", StringType()),
    ("label", StringType()),
    ("who_threshold", DecimalType(18, 6)),
)
DIM_SENSOR = _s(
    ("sensor_key", LongType()),
    ("sensor_id", LongType()),
    ("sensor_type", StringType()),
    ("manufacturer", StringType()),
)
DIM_LOCATION = _s(
    ("location_key", LongType()),
    ("location_id", LongType()),
    ("latitude", DecimalType(9, 6)),
    ("longitude", DecimalType(9, 6)),
    ("altitude", DecimalType(18, 6)),
    ("indoor", BooleanType()),
    ("country", StringType()),
)
FACT = _s(
    ("measure_id", LongType()),
    ("date_key", IntegerType()),
    ("local_hour", ShortType()),
    ("sensor_key", LongType()),
    ("location_key", LongType()),
    ("pollutant_key", IntegerType()),
    ("value", DecimalType(18, 6)),
    ("ts_utc", TimestampNTZType()),
    ("run_id", StringType()),
)
FACT_COLUMNS = [f.name for f in FACT.fields]
INGESTION_LOG = _s(
    ("id", LongType()),
    ("pipeline_id", StringType()),
    ("run_id", StringType()),
    ("executed_at", TimestampNTZType()),
    ("bronze_path", StringType()),
    ("silver_path", StringType()),
    ("n_fetched", LongType()),
    ("n_valid", LongType()),
    ("n_rejected", LongType()),
    ("n_inserted", LongType()),
    ("n_ignored", LongType()),
    ("status", StringType()),
    ("message", StringType()),
)
QUALITY_LOG = _s(
    ("id", LongType()),
    ("pipeline_id", StringType()),
    ("run_id", StringType()),
    ("rule", StringType()),
    ("n_checked", LongType()),
    ("n_rejected", LongType()),
    ("conformity_pct", DecimalType(5, 2)),
    ("details", StringType()),
    ("created_at", TimestampNTZType()),
)

# Input table name -> schema, for the tables a job may read.
INPUT_TABLES: dict[str, StructType] = {
    "feed_runs": FEED_RUNS,
    "feed_records": FEED_RECORDS,
    "landed_payloads": LANDED_PAYLOADS,
    "gold_sensors": DIM_SENSOR,
    "gold_locations": DIM_LOCATION,
    "gold_facts": FACT,
    "run_log": INGESTION_LOG,
    "rule_log": QUALITY_LOG,
}

# Warehouse table name -> (schema, input table that seeds it or None).
WAREHOUSE_TABLES: dict[str, tuple[StructType, str | None]] = {
    "dim_date": (DIM_DATE, None),
    "dim_pollutant": (DIM_POLLUTANT, None),
    "dim_sensor": (DIM_SENSOR, "gold_sensors"),
    "dim_location": (DIM_LOCATION, "gold_locations"),
    "fact_measurement": (FACT, "gold_facts"),
    "ingestion_log": (INGESTION_LOG, "run_log"),
    "quality_log": (QUALITY_LOG, "rule_log"),
}
