"""Repair of the fact table: which rows its declared keys and references allow to stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import POLLUTANTS
from airlake.schemas import FACT_COLUMNS

#: Of the rows of one measure id the lowest by these columns stays, NULL last.
STAYS_BY = ["ts_utc", "sensor_key", "location_key", "pollutant_key", "value", "date_key", "local_hour", "run_id"]


def judged_facts(facts: DataFrame, sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """All facts with ``reason``: NULL for those that stay, else the first rule that they break.

    'sensor' and 'location' stand for keys without a dimension row, 'pollutant' for an unknown one, and
    'duplicate' for a measure id that another row keeps. Exact copies are counted before anything is
    compared, so many copies of one row are one row in the window.
    """
    known_sensor = sensors.select("sensor_key", F.lit(True).alias("has_sensor")).distinct()
    known_location = locations.select("location_key", F.lit(True).alias("has_location")).distinct()
    broken = (
        F.when(F.col("has_sensor").isNull(), "sensor")
        .when(F.col("has_location").isNull(), "location")
        .when(~F.coalesce(F.col("pollutant_key").isin([k for k, *_ in POLLUTANTS]), F.lit(False)), "pollutant")
    )
    rows = (
        facts.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(known_sensor, "sensor_key", "left")
        .join(known_location, "location_key", "left")
        .withColumn("broken", broken)
    )
    order = Window.partitionBy("measure_id", F.col("broken").isNull()).orderBy(*[F.col(c).asc_nulls_last() for c in STAYS_BY])
    stays = F.col("broken").isNull() & (F.row_number().over(order) == 1)
    others = F.coalesce(F.col("broken"), F.lit("duplicate"))
    copies = F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.col("copies")), lambda i: F.struct(F.when(~(F.col("stays") & (i == 1)), others).alias("reason"))
    )
    return rows.withColumn("stays", stays).select(*FACT_COLUMNS, F.inline(copies))
