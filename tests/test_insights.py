"""Trends and device views on a few readings whose results can be worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airlake.functions.rounding import exact_mean
from airlake.operators import devices, trends

DAY = dt.datetime(2026, 3, 10)
READING = "location_id long, sensor_key long, local_hour smallint, value decimal(18,6), ts_utc timestamp_ntz"


def at(hour, minute=0, second=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def readings(spark, rows):
    """(location, sensor, hours since the first day began, value); the local hour is the UTC hour."""
    return spark.createDataFrame(
        [(loc, s, int(h) % 24, Decimal(str(v)), DAY + dt.timedelta(hours=h)) for loc, s, h, v in rows], READING
    )


def test_history_counts_a_reading_at_both_ends_of_its_day(spark):
    df = readings(spark, [(1, 1, 0, 10), (1, 2, 0.5, 20), (1, 1, 3, 40)])
    found = {r.as_of: tuple(r)[1:] for r in trends.dashboard_history(df, F.lit(at(60)).cast("timestamp_ntz")).collect()}
    assert found[at(0)] == (1, 10.0, 0.0, 1, 0)
    assert found[at(1)] == (2, 15.0, 50.0, 2, 0)  # mean of hour 0 is now 15
    assert found[at(3)] == (3, 23.3, 66.7, 2, 0)
    assert found[at(24)] == (3, 23.3, 66.7, 2, 0)  # both readings of hour 0 are just within a day
    assert found[at(25)] == (1, 40.0, 100.0, 1, 0)  # only the week still knows hour 0
    assert max(found) == at(27) and len(found) == 28
    early = trends.dashboard_history(df, F.lit(at(2)).cast("timestamp_ntz"))
    assert early.count() == 3
    assert trends.dashboard_history(df.limit(0), F.lit(None).cast("timestamp_ntz")).count() == 0


def test_episodes_end_at_clean_and_at_silent_hours(spark):
    rows = [(1, 1, 22, 16), (1, 1, 23, 15.1), (1, 2, 24.2, 30), (1, 1, 24.4, 0.5), (1, 1, 25, 15), (1, 1, 26, 99), (1, 1, 28, 20)]
    found = sorted(tuple(r) for r in trends.pollution_episodes(readings(spark, rows)).collect())
    assert found == [
        (1, at(22), at(25), 3, 4, 16.0),  # over midnight; hour 24 has a mean of 15.25
        (1, at(26), at(27), 1, 1, 99.0),
        (1, at(28), at(29), 1, 1, 20.0),
    ]


def test_forecast_knows_places_and_hours(spark):
    rows = [(loc, 1, 24 * d + h, loc * (10 if h < 12 else 20)) for loc in (1, 2) for d in range(10) for h in range(0, 24, 3)]
    df = readings(spark, rows)
    learned, later = df.where(F.col("ts_utc") < at(9 * 24)), df.where(F.col("ts_utc") >= at(9 * 24))
    forecast = trends.fit_forecast(learned)
    found = {(r.location_id, r.local_hour): r.pm25_forecast for r in forecast.collect()}
    assert len(found) == 48 and found[1, 0] < found[1, 15] < found[2, 15] and found[1, 0] < found[2, 0]
    error = trends.forecast_error(forecast, later, learned).first()
    assert error.n_compared == 16 and error.error < error.error_of_mean / 2
    assert trends.fit_forecast(df.limit(0)).count() == 0


def test_humidity_comes_from_the_nearest_reading(spark):
    humid = spark.createDataFrame(
        [(1, at(8), 50.0), (1, at(8, 20), 60.0), (1, at(9), 70.0), (2, at(8, 10), 80.0)],
        "location_id long, ts_utc timestamp_ntz, humidity double",
    )
    when = [at(8, 5), at(8, 10), at(8, 10, 1), at(8, 20), at(8, 35), at(8, 40), at(8, 45), at(9, 15), at(9, 15, 1)]
    rows = [("r", None, i, 0, 1, t, 9.0, "P2") for i, t in enumerate(when)] + [("r", None, 99, 0, 1, at(8), 9.0, "P1")]
    valid = spark.createDataFrame(
        rows, "run_id string, file_id long, record_pos long, value_pos int, location_id long, ts_utc timestamp_ntz, value double, pollutant_code string"
    )
    found = devices.humidity_match(valid, humid).orderBy("record_pos").collect()
    assert [r.humidity for r in found] == [50.0, 50.0, 60.0, 60.0, 60.0, None, 70.0, 70.0, None]
    assert found[0].humidity_ts == at(8) and found[5].humidity_ts is None


def test_bias_leaves_out_the_sensor_itself(spark):
    values = {1: 10, 2: 20, 3: 60, 4: 30}
    rows = [(s, 1, 3, Decimal(v), at(8, s)) for s, v in values.items()]
    rows += [(1, 1, 3, Decimal(8), at(9)), (2, 1, 3, Decimal(4), at(9, 1)), (1, 1, 3, Decimal(5), at(12))]
    facts = spark.createDataFrame(rows, "sensor_key long, location_key long, pollutant_key int, value decimal(18,6), ts_utc timestamp_ntz")
    sensors = spark.createDataFrame([(k, 100 + k) for k in values], "sensor_key long, sensor_id long")
    places = spark.createDataFrame(
        [(1, Decimal("48.85"), Decimal("2.35"), False)], "location_key long, latitude decimal(9,6), longitude decimal(9,6), indoor boolean"
    )
    found = {r.sensor_id: tuple(r)[1:] for r in devices.sensor_bias(facts, sensors, places).collect()}
    assert found == {101: (2, 9.0, 17.0), 102: (2, 12.0, 19.0), 103: (1, 60.0, 20.0), 104: (1, 30.0, 20.0)}


def test_silence_crosses_days_and_may_stay_open(spark):
    rows = [(1, at(1)), (1, at(1)), (1, at(5)), (1, at(30)), (2, at(31)), (3, at(1)), (3, at(3)), (3, at(5)), (4, at(40))]
    valid = spark.createDataFrame(rows, "sensor_id long, ts_utc timestamp_ntz")
    end = F.lit(at(31, 0, 0) + dt.timedelta(microseconds=900)).cast("timestamp_ntz")
    found = {r.sensor_id: tuple(r)[1:] for r in devices.sensor_silence(valid, end).collect()}
    assert found[1] == (at(5), at(30), 25 * 3600, False)
    assert found[2][2:] == (0, True) and found[3] == (at(5), at(31) + dt.timedelta(microseconds=900), 26 * 3600, True)
    assert found[4] == (None, None, 0, False)
    closed = devices.sensor_silence(valid.where("sensor_id = 3"), F.lit(at(5)).cast("timestamp_ntz")).first()
    assert tuple(closed)[1:] == (at(1), at(3), 7200, False)  # of equal gaps the earliest


def test_means_that_differ_in_the_last_digit_are_ranked(spark):
    # 1/3 and (10^11 + 1) / (3 * 10^11) millionths, equal in their first eleven digits.
    n = 3 * 10**11
    rows = [(1, Decimal("0.000001"), 3), (2, Decimal(10**11 + 1) / 10**6, n), (3, Decimal("0.000002"), 6)]
    df = spark.createDataFrame(rows, "k int, total decimal(28,6), n long").withColumn("m", exact_mean(F.col("total"), F.col("n")))
    means = {r.k: r.m for r in df.collect()}
    assert means[1] == means[3] and means[2] > means[1]
