"""Views of the devices: humidity beside each reading, bias against neighbours, and silent sensors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import PM25_KEY
from airlake.functions import parse_double, parse_long, parse_utc_timestamp
from airlake.operators.normalize import explode_values
from airlake.operators.quality import KEY

MATCH_SECONDS = 15 * 60


def humidity_readings(scanned: DataFrame) -> DataFrame:
    """Relative humidity by location and instant, the lowest of several; impossible values are left out."""
    return (
        explode_values(scanned)
        .where(F.col("entry.value_type") == "humidity")
        .select(
            parse_long(F.col("location.id")).alias("location_id"),
            parse_utc_timestamp(F.col("timestamp")).alias("ts_utc"),
            parse_double(F.col("entry.value")).alias("humidity"),
        )
        .where("location_id IS NOT NULL AND ts_utc IS NOT NULL AND humidity BETWEEN 0 AND 100")
        .groupBy("location_id", "ts_utc")
        .agg(F.min("humidity").alias("humidity"))
    )


def humidity_match(valid: DataFrame, humidity: DataFrame, within: int = MATCH_SECONDS) -> DataFrame:
    """PM2.5 measurements with the humidity measured nearest in time at their location.

    At most ``within`` seconds may lie between them; of two equally near the earlier counts. Both are laid on
    one time line, cut into buckets of that length. A humidity reading also stands in the buckets beside its
    own, so a measurement finds its neighbours in one bucket, and a busy location is spread over many tasks.
    """
    second = F.unix_seconds(F.col("ts_utc").cast("timestamp"))
    bucket = F.floor(second / within)
    carried = ["run_id", "file_id", "record_pos", "value_pos", "value"]
    rows = valid.where(F.col("pollutant_code") == "P2").select(*carried, "location_id", "ts_utc", bucket.alias("bucket"))
    beside = F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket")
    reading = F.struct(F.col("ts_utc").alias("humidity_ts"), "humidity").alias("reading")
    line = rows.unionByName(humidity.select("location_id", "ts_utc", beside, reading), allowMissingColumns=True)
    here = Window.partitionBy("location_id", "bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Readings come first among equal instants, so a reading of the very second is the earlier neighbour.
    before = F.last("reading", ignorenulls=True).over(here.orderBy("ts_utc", F.col("reading").isNull()))
    after = F.last("reading", ignorenulls=True).over(here.orderBy(F.desc("ts_utc"), F.col("reading").isNull()))

    def distance(side: str) -> Column:
        return F.abs(second - F.unix_seconds(F.col(f"{side}.humidity_ts").cast("timestamp")))

    nearest = F.when(
        F.col("after").isNull() | (distance("before") <= distance("after")), F.col("before")
    ).otherwise(F.col("after"))
    near = F.abs(second - F.unix_seconds(F.col("nearest.humidity_ts").cast("timestamp"))) <= within
    return (
        line.select("*", before.alias("before"), after.alias("after"))
        .where(F.col("reading").isNull())
        .withColumn("nearest", nearest)
        .select(
            *KEY,
            "location_id",
            "ts_utc",
            "value",
            F.when(near, F.col("nearest.humidity")).alias("humidity"),
            F.when(near, F.col("nearest.humidity_ts")).alias("humidity_ts"),
        )
    )


def sensor_bias(facts: DataFrame, sensors: DataFrame, locations: DataFrame, cell: Decimal = Decimal("0.1")) -> DataFrame:
    """Each sensor's mean PM2.5 beside the mean of the medians of all others in its cell and hour.

    The median without the sensor itself follows from its rank: leaving out one of k sorted values moves all
    behind it by one place, so only the middle ones are ever looked up.
    """
    size = F.lit(cell).cast("decimal(9,6)")
    placed = locations.where("indoor = false AND latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "location_key",
        F.floor(F.col("latitude") / size).alias("cell_lat"),
        F.floor(F.col("longitude") / size).alias("cell_lon"),
    )
    hourly = (
        facts.where(F.col("pollutant_key") == PM25_KEY)
        .join(sensors.select("sensor_key", "sensor_id"), "sensor_key")
        .join(placed, "location_key")
        .groupBy("sensor_id", "cell_lat", "cell_lon", F.date_trunc("hour", "ts_utc").alias("hour"))
        .agg((F.sum("value").cast("double") / F.count(F.lit(1))).alias("own"))
    )
    group = Window.partitionBy("cell_lat", "cell_lon", "hour")
    ranked = hourly.select(
        "*",
        (F.row_number().over(group.orderBy("own", "sensor_id")) - 1).alias("rank"),
        (F.count(F.lit(1)).over(group) - 1).alias("others"),
    ).where("others > 0")
    low, high = F.expr("(others - 1) div 2"), F.expr("others div 2")

    def at(place: Column) -> Column:
        return F.max(F.when(F.col("rank") == place, F.col("own"))).over(group)

    def of_others(place: Column) -> Column:
        return F.when(F.col("rank") > place, at(place)).otherwise(at(place + 1))

    compared = ranked.select("sensor_id", "own", ((of_others(low) + of_others(high)) / 2).alias("median"))
    return compared.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("own").alias("own_mean"), F.avg("median").alias("others_mean")
    )


def sensor_silence(valid: DataFrame, span_end: Column) -> DataFrame:
    """The longest time each sensor was silent between two valid readings, or up to ``span_end``.

    Gaps are sought within days first; only a sensor's first and last instant of each day pass on to the
    search between days, so a busy sensor is spread over many tasks.
    """
    micros = F.unix_micros(F.col("ts_utc").cast("timestamp"))
    instants = valid.where("sensor_id IS NOT NULL AND ts_utc IS NOT NULL").select(
        "sensor_id", F.to_date("ts_utc").alias("day"), micros.alias("at")
    ).distinct()
    earlier = F.lag("at").over(Window.partitionBy("sensor_id", "day").orderBy("at"))

    def gap(start: Column, end: Column, is_open: Column) -> Column:
        # The greatest struct is the longest gap, of equals the earliest.
        return F.when(start.isNotNull(), F.struct((end - start).alias("length"), (-start).alias("start"), is_open.alias("is_open")))

    days = (
        instants.withColumn("gap", gap(earlier, F.col("at"), F.lit(False)))
        .groupBy("sensor_id", "day")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    )
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("day"))
    end = F.unix_micros(span_end.cast("timestamp"))
    closed = days.withColumn("between", gap(before, F.col("first"), F.lit(False))).groupBy("sensor_id").agg(
        F.max(F.greatest("gap", "between")).alias("gap"), F.max("last").alias("last")
    )
    open_gap = F.when(end > F.col("last"), gap(F.col("last"), end, F.lit(True)))
    longest = closed.select("sensor_id", F.greatest("gap", open_gap).alias("gap"))

    def instant(value: Column) -> Column:
        return F.timestamp_micros(value).cast("timestamp_ntz")

    return longest.select(
        "sensor_id",
        instant(-F.col("gap.start")).alias("gap_start"),
        instant(F.col("gap.length") - F.col("gap.start")).alias("gap_end"),
        F.coalesce(F.floor(F.col("gap.length") / 1_000_000), F.lit(0)).cast("bigint").alias("gap_seconds"),
        F.coalesce("gap.is_open", F.lit(False)).alias("is_open"),
    )
