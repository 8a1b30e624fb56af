"""Dashboard figures: where and at what hour PM2.5 is within the WHO guideline.

Everything starts from the scope: PM2.5 facts of outdoor locations inside the Ile-de-France
box, within a trailing window that has an inclusive lower bound and no upper bound. Means are
exact decimal means (every row weighs the same) rounded half-up to one decimal; rankings use
the unrounded means.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.config import (
    BAND_GOOD_MAX,
    BAND_MODERATE_MAX,
    BBOX_LAT,
    BBOX_LON,
    DAY,
    HEAT_SCALE_MAX,
    PM10_KEY,
    PM25_KEY,
    PM25_THRESHOLD,
    POLLUTANTS,
)
from airlake.functions.rounding import exact_mean, mean_half_up, pct_half_up


def _interval(window: dt.timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(Decimal(int(window.total_seconds()))))


def default_as_of(facts: DataFrame) -> dt.datetime | None:
    """The latest fact instant, computed once and searched for in the last day only.

    Paris dates never fall while UTC instants rise, so the greatest ``date_key`` holds it; rows
    without a date are searched as well. The instant becomes a literal in the scope's filters, so
    Parquet statistics and date partitions can skip old data; a subquery bound could not be pushed
    into the scan.
    """
    last_day = facts.agg(F.max("date_key")).first()[0]
    latest = facts if last_day is None else facts.where((F.col("date_key") >= last_day) | F.col("date_key").isNull())
    return latest.agg(F.max("ts_utc")).first()[0]


def _as_of_column(facts: DataFrame, as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    value = default_as_of(facts) if as_of is None else as_of
    return F.lit(value).cast("timestamp_ntz")


def box_locations(locations: DataFrame) -> DataFrame:
    """Outdoor locations inside the box, edges included; NULL indoor or coordinates drop."""
    return locations.where(
        (F.col("indoor") == F.lit(False))
        & F.col("latitude").between(F.lit(BBOX_LAT[0]), F.lit(BBOX_LAT[1]))
        & F.col("longitude").between(F.lit(BBOX_LON[0]), F.lit(BBOX_LON[1]))
    ).select("location_key", "latitude", "longitude")


def pm25_scope(
    facts: DataFrame,
    locations: DataFrame,
    as_of: dt.datetime | Column | None = None,
    window: dt.timedelta = DAY,
) -> DataFrame:
    """Scoped PM2.5 fact rows with their location's coordinates; copies count separately.

    The instant bound is also stated on ``date_key`` (Paris dates are never earlier than the
    UTC date), so a fact table partitioned or sorted by date skips old files.
    """
    as_of_col = _as_of_column(facts, as_of)
    lower = as_of_col - _interval(window)
    lower_day = F.to_date(lower)
    lower_key = (F.year(lower_day) * 10000 + F.month(lower_day) * 100 + F.dayofmonth(lower_day)).cast("int")
    scoped = facts.where(
        (F.col("pollutant_key") == PM25_KEY) & (F.col("ts_utc") >= lower) & (F.col("date_key") >= lower_key)
    )
    return scoped.join(box_locations(locations), "location_key").select(
        "measure_id",
        "sensor_key",
        "location_key",
        "latitude",
        "longitude",
        "date_key",
        "local_hour",
        "value",
        "ts_utc",
    )


def _mean_aggs() -> list[Column]:
    return [F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")]


def pollution_map(scope: DataFrame) -> DataFrame:
    """Rounded mean per coordinate pair; co-located sensors and locations merge."""
    return (
        scope.groupBy("latitude", "longitude")
        .agg(*_mean_aggs())
        .select("latitude", "longitude", mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"))
    )


def hourly_means(scope: DataFrame) -> DataFrame:
    """Per local hour: decimal sum and count, at most 24 rows."""
    return scope.groupBy("local_hour").agg(*_mean_aggs())


def hourly_profile(scope: DataFrame) -> DataFrame:
    """Rounded mean per local hour having rows, ordered by hour."""
    return (
        hourly_means(scope)
        .select("local_hour", mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"))
        .orderBy("local_hour")
    )


def best_hour(scope: DataFrame) -> DataFrame:
    """The hour with the lowest unrounded mean, ties to the lowest hour; no row when empty."""
    return (
        hourly_means(scope)
        .select(
            "local_hour",
            exact_mean(F.col("total"), F.col("n")).alias("exact"),
            mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"),
        )
        .orderBy("exact", "local_hour")
        .limit(1)
        .select("local_hour", "pm25_mean")
    )


def _share_above(threshold: int) -> Column:
    n = F.count(F.lit(1))
    above = F.count_if(F.col("value") > F.lit(threshold))
    return F.when(n > 0, pct_half_up(above, n, scale=1, precision=4).cast("double"))


def dashboard_kpis(scope24: DataFrame) -> DataFrame:
    """One row: share above the guideline, best hour and exact active sensors, last 24 hours."""
    best = best_hour(scope24).select("local_hour").scalar()
    return scope24.agg(
        _share_above(PM25_THRESHOLD).alias("pct_above_threshold"),
        F.count_distinct("sensor_key").alias("active_sensors"),
    ).select("pct_above_threshold", best.alias("best_hour"), F.col("active_sensors").cast("bigint"))


def api_summary(scope24: DataFrame, scope7d: DataFrame) -> DataFrame:
    """One row for the public banner, even with no data."""
    best = best_hour(scope7d).select("local_hour").scalar()
    return scope24.agg(
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("n"),
        _share_above(PM25_THRESHOLD).alias("pct_above_threshold"),
        F.count_distinct("sensor_key").alias("active_sensors"),
        F.max("ts_utc").alias("latest_ts"),
    ).select(
        mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean_24h"),
        "pct_above_threshold",
        F.col("active_sensors").cast("bigint"),
        "latest_ts",
        best.alias("best_hour"),
        F.lit(PM25_THRESHOLD).cast("int").alias("who_threshold"),
    )


def approx_active_sensors(scope24: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors; fixed memory per task at any history size."""
    return scope24.agg(F.approx_count_distinct("sensor_key", rsd).cast("double").alias("active_sensors_approx"))


def hour_day_pivot(facts: DataFrame, locations: DataFrame, today: dt.date | Column | None = None) -> DataFrame:
    """Mean per local hour for today and each of the six days before, one column per day.

    Seven conditional aggregates in one pass instead of a pivot, so the column set is fixed.
    Rows dated after today make their hour appear without counting in any column.
    """
    if today is None:
        today_col = F.to_date(_as_of_column(facts, None))
    elif isinstance(today, Column):
        today_col = today
    else:
        today_col = F.lit(today)
    first_day = F.date_sub(today_col, 6)
    first_key = (F.year(first_day) * 10000 + F.month(first_day) * 100 + F.dayofmonth(first_day)).cast("int")
    rows = facts.where((F.col("pollutant_key") == PM25_KEY) & (F.col("date_key") >= first_key)).join(
        box_locations(locations), "location_key"
    )
    offset = F.datediff(today_col, F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    aggs = []
    for k in range(7):
        aggs += [
            F.sum(F.when(offset == k, F.col("value"))).alias(f"t{k}"),
            F.count_if(offset == k).alias(f"n{k}"),
        ]
    return (
        rows.groupBy("local_hour")
        .agg(*aggs)
        .select("local_hour", *[mean_half_up(F.col(f"t{k}"), F.col(f"n{k}")).alias(f"d{k}") for k in range(7)])
        .orderBy("local_hour")
    )


def band(mean: Column) -> Column:
    return (
        F.when(mean <= BAND_GOOD_MAX, F.lit("good"))
        .when(mean <= BAND_MODERATE_MAX, F.lit("moderate"))
        .when(mean.isNotNull(), F.lit("poor"))
    )


def air_bands(points: DataFrame) -> DataFrame:
    """Band of each map point from its rounded mean, and whether it is within the guideline."""
    m = F.col("pm25_mean")
    return points.select(
        "latitude", "longitude", "pm25_mean", band(m).alias("band"), (m <= PM25_THRESHOLD).alias("within_guideline")
    )


def heat_intensity(points: DataFrame) -> DataFrame:
    """Heat weight per map point: rounded mean / 40, capped at 1; NULL mean gives NULL."""
    m = F.col("pm25_mean")
    return points.select(
        "latitude", "longitude", F.when(m.isNotNull(), F.least(m / HEAT_SCALE_MAX, F.lit(1.0))).alias("weight")
    )


def hour_slots(spark: SparkSession, profile: DataFrame, best: DataFrame) -> DataFrame:
    """All 24 local hours with mean, band and best-hour flag; empty hours stay NULL."""
    hours = spark.range(24).select(F.col("id").cast("smallint").alias("local_hour"))
    best_h = best.select("local_hour").scalar()
    return (
        hours.join(profile.select("local_hour", "pm25_mean"), "local_hour", "left")
        .select(
            "local_hour",
            "pm25_mean",
            band(F.col("pm25_mean")).alias("band"),
            F.coalesce(F.col("local_hour") == best_h, F.lit(False)).alias("is_best"),
        )
        .orderBy("local_hour")
    )


def grid_map(points: DataFrame, cell: Decimal = Decimal("0.1")) -> DataFrame:
    """Map points binned into cells; per cell the half-up mean of the points' rounded means."""
    size = F.lit(cell).cast("decimal(9,6)")

    def edge(c: Column) -> Column:
        return (F.floor(c / size).cast("decimal(20,0)") * size).cast("decimal(9,6)")

    return (
        points.select(
            edge(F.col("latitude")).alias("cell_lat"),
            edge(F.col("longitude")).alias("cell_lon"),
            F.col("pm25_mean").cast("decimal(12,1)").alias("m"),
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_points"), F.sum("m").alias("total"), F.count("m").alias("n"))
        .select("cell_lat", "cell_lon", "n_points", mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"))
    )


def location_hourly_profile(scope7d: DataFrame) -> DataFrame:
    """Per location and hour: rows, rounded mean, and the location's cleanest hour flagged.

    The window runs over at most 24 aggregated rows per location, whatever its raw volume.
    """
    per = scope7d.groupBy("location_key", "local_hour").agg(*_mean_aggs())
    rank = F.row_number().over(
        Window.partitionBy("location_key").orderBy(exact_mean(F.col("total"), F.col("n")), "local_hour")
    )
    return per.select(
        "location_key",
        "local_hour",
        F.col("n").cast("bigint").alias("n"),
        mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"),
        (rank == 1).alias("is_best"),
    )


def who_exceedance_days(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location id, Paris date and PM10/PM2.5: daily mean against the WHO 24-hour guideline."""
    guideline = {k: (code, who) for k, code, _, who in POLLUTANTS if k in (PM10_KEY, PM25_KEY)}
    code = F.when(F.col("pollutant_key") == PM10_KEY, F.lit(guideline[PM10_KEY][0])).otherwise(
        F.lit(guideline[PM25_KEY][0])
    )
    limit = F.when(F.col("pollutant_key") == PM10_KEY, F.lit(guideline[PM10_KEY][1])).otherwise(
        F.lit(guideline[PM25_KEY][1])
    )
    rows = facts.where(F.col("pollutant_key").isin(PM10_KEY, PM25_KEY)).join(
        locations.select("location_key", "location_id"), "location_key"
    )
    per = rows.groupBy("location_id", "date_key", "pollutant_key").agg(*_mean_aggs())
    mean = mean_half_up(F.col("total"), F.col("n"))
    return per.select(
        "location_id",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("local_date"),
        code.alias("pollutant_code"),
        F.col("n").cast("bigint").alias("n"),
        mean.alias("daily_mean"),
        (mean > limit.cast("double")).alias("exceeds"),
    )

