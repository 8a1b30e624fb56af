"""How PM2.5 developed: indicators for every past hour, polluted episodes, and a forecast by hour.

All of it starts from the scope's rows over the whole history (see ``box_readings``), which are added up
by hour first. Only hours, never single readings, pass through ordered windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import BBOX_LAT, BBOX_LON, PM25_KEY, PM25_THRESHOLD
from airlake.functions.rounding import exact_mean, mean_half_up, pct_half_up


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _every_hour() -> Column:
    """One row for each local hour of day."""
    return F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<smallint>")).alias("local_hour")


def box_readings(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """PM2.5 facts of outdoor locations inside the Ile-de-France box, copies included."""
    inside = locations.where(
        (F.col("indoor") == F.lit(False))
        & F.col("latitude").between(F.lit(BBOX_LAT[0]), F.lit(BBOX_LAT[1]))
        & F.col("longitude").between(F.lit(BBOX_LON[0]), F.lit(BBOX_LON[1]))
    ).select("location_key", "location_id")
    return (
        facts.where(F.col("pollutant_key") == PM25_KEY)
        .join(inside, "location_key")
        .select("location_id", "sensor_key", "local_hour", "value", "ts_utc")
    )


def _lasting(readings: DataFrame, hours: int, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Changes of trailing sums at full hours: what comes in at an hour, less what has dropped out.

    A reading counts from the first full hour at or after it to the last one at most ``hours`` later. So it
    is added once and subtracted once, however long the window is.
    """
    start = hour_of(F.col("ts_utc"))
    first = F.when(start == F.col("ts_utc"), start).otherwise(start + _hours(1))
    counted = readings.groupBy(*keys, first.alias("first"), (start + _hours(hours + 1)).alias("gone")).agg(
        *[c.alias(name) for name, c in sums.items()]
    )
    comes = counted.select(*keys, F.col("first").alias("as_of"), *sums)
    goes = counted.select(*keys, F.col("gone").alias("as_of"), *[(-F.col(c)).alias(c) for c in sums])
    return comes.unionByName(goes).groupBy(*keys, "as_of").agg(*[F.sum(c).alias(c) for c in sums])


def _running(changes: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    so_far = Window.partitionBy(*keys).orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(*keys, "as_of", *[F.sum(c).over(so_far).alias(c) for c in sums])


def _active_sensors(readings: DataFrame, hours: int) -> DataFrame:
    """Changes of the exact number of sensors with a reading in the trailing window.

    A sensor's readings are joined to stretches of hours without a break; each stretch counts it once.
    """
    start = hour_of(F.col("ts_utc"))
    first = F.when(start == F.col("ts_utc"), start).otherwise(start + _hours(1))
    present = readings.select("sensor_key", first.alias("first"), (start + _hours(hours + 1)).alias("gone")).distinct()
    by_time = Window.partitionBy("sensor_key").orderBy("first", "gone")
    reached = F.max("gone").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    stretches = (
        present.withColumn("opens", opens)
        .withColumn("stretch", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("sensor_key", "stretch")
        .agg(F.min("first").alias("first"), F.max("gone").alias("gone"))
    )
    return (
        stretches.select(F.inline(F.array(
            F.struct(F.col("first").alias("as_of"), F.lit(1).alias("sensors")),
            F.struct(F.col("gone").alias("as_of"), F.lit(-1).alias("sensors")),
        )))
        .groupBy("as_of")
        .agg(F.sum("sensors").alias("sensors"))
    )


def dashboard_history(readings: DataFrame, until: Column, day: int = 24, week: int = 168) -> DataFrame:
    """The dashboard's cards as they stood at every full UTC hour up to ``until``.

    Per hour with readings in the trailing ``day``: their number, exact mean, share above the guideline and
    number of sensors, and the cleanest local hour of the trailing ``week``. Both window ends count.
    """
    above = F.count_if(F.col("value") > PM25_THRESHOLD)
    sums = {"n": F.count(F.lit(1)), "total": F.sum("value"), "above": above}
    daily = _lasting(readings, day, [], sums)
    spans = daily.agg(F.min("as_of").alias("a"), F.max("as_of").alias("b"))
    hours = spans.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b", _hours(1))).alias("as_of")).where(
        F.col("as_of") <= until
    )
    figures = hours.join(daily, "as_of", "left").join(_active_sensors(readings, day), "as_of", "left")
    cards = _running(figures, [], [*sums, "sensors"]).where("n > 0")

    weekly = _lasting(readings, week, ["local_hour"], {"n": F.count(F.lit(1)), "total": F.sum("value")})
    local_hours = _every_hour()
    profile = _running(
        hours.select("as_of", local_hours).join(weekly, ["as_of", "local_hour"], "left"), ["local_hour"], ["n", "total"]
    )
    best = profile.where("n > 0").groupBy("as_of").agg(
        F.min_by("local_hour", F.struct(exact_mean(F.col("total"), F.col("n")), "local_hour")).alias("best_hour")
    )
    return cards.join(best, "as_of").select(
        "as_of",
        F.col("n").cast("bigint"),
        mean_half_up(F.col("total"), F.col("n")).alias("pm25_mean"),
        pct_half_up(F.col("above"), F.col("n"), scale=1, precision=4).cast("double").alias("pct_above_threshold"),
        F.col("sensors").cast("bigint").alias("active_sensors"),
        "best_hour",
    )


def pollution_episodes(readings: DataFrame, threshold: int = PM25_THRESHOLD) -> DataFrame:
    """Longest series of consecutive hours whose exact mean is above the guideline, by location.

    A clean hour ends an episode, and so does an hour without readings.
    """
    hourly = readings.groupBy("location_id", hour_of(F.col("ts_utc")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")
    )
    polluted = hourly.where(F.col("total") > F.col("n") * threshold)
    place = F.row_number().over(Window.partitionBy("location_id").orderBy("hour"))
    # Within a series both the hour and its place grow by one, so their difference stays.
    series = F.unix_seconds(F.col("hour").cast("timestamp")) / 3600 - place
    return (
        polluted.withColumn("series", series)
        .groupBy("location_id", "series")
        .agg(
            F.min("hour").alias("start_ts"),
            (F.max("hour") + _hours(1)).alias("end_ts"),
            F.count(F.lit(1)).alias("n_hours"),
            F.sum("n").alias("n_readings"),
            F.max(mean_half_up(F.col("total"), F.col("n"))).alias("peak_mean"),
        )
        .drop("series")
    )


def fit_forecast(readings: DataFrame, weight: float = 12.0) -> DataFrame:
    """Expected PM2.5 per location and local hour, 24 rows for each location that has readings.

    A location's level leans on the overall mean and its hours on the usual course of the day, as if
    ``weight`` more readings had shown those. Places or hours with few readings are so kept from extremes.
    """
    sums = [F.sum("value").cast("double").alias("total"), F.count(F.lit(1)).alias("n")]
    cells = readings.groupBy("location_id", "local_hour").agg(*sums)
    course = cells.groupBy("local_hour").agg(F.sum("total").alias("hour_total"), F.sum("n").alias("hour_n"))
    places = cells.groupBy("location_id").agg(F.sum("total").alias("place_total"), F.sum("n").alias("place_n"))
    mean = cells.agg(F.sum("total") / F.sum("n")).scalar()
    level = (F.col("place_total") + weight * mean) / (F.col("place_n") + weight)
    of_hour = (F.coalesce("hour_total", F.lit(0.0)) + weight * mean) / (F.coalesce("hour_n", F.lit(0)) + weight)
    usual = F.when(mean > 0, level * of_hour / mean).otherwise(level)
    own = (F.coalesce("total", F.lit(0.0)) + weight * usual) / (F.coalesce("n", F.lit(0)) + weight)
    return (
        places.select("*", _every_hour())
        .join(course, "local_hour", "left")
        .join(cells, ["location_id", "local_hour"], "left")
        .select("location_id", "local_hour", F.greatest(own, F.lit(0.0)).alias("pm25_forecast"))
    )


def forecast_error(forecast: DataFrame, held_out: DataFrame, learned: DataFrame) -> DataFrame:
    """One row: mean absolute error of a forecast on held-out readings, and that of the overall mean."""
    actual = held_out.groupBy("location_id", "local_hour").agg(F.avg("value").cast("double").alias("actual"))
    overall = learned.agg(F.avg("value").cast("double")).scalar()
    return (
        forecast.join(actual, ["location_id", "local_hour"])
        .agg(
            F.count(F.lit(1)).alias("n_compared"),
            F.avg(F.abs(F.col("pm25_forecast") - F.col("actual"))).alias("error"),
            F.avg(F.abs(overall - F.col("actual"))).alias("error_of_mean"),
        )
    )
