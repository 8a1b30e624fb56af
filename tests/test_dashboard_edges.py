"""Dashboard figures on tiny hand-built warehouses: empty scope, ties, rounding and bands."""

import datetime as dt
from decimal import Decimal

from airlake.config import WEEK
from airlake.operators import analytics
from airlake.schemas import DIM_LOCATION, FACT

AS_OF = dt.datetime(2026, 7, 7, 12, 0, 0)
IN_BOX = (1, 1, Decimal("48.5"), Decimal("2.9"), Decimal(30), False, "FR")
OUTSIDE = (2, 2, Decimal("48.4"), Decimal("2.0"), Decimal(30), False, "FR")
INDOOR = (3, 3, Decimal("48.8"), Decimal("2.3"), Decimal(30), True, "FR")


def _fact(mid, value, ts, loc=1, sensor=1, hour=None):
    return (mid, int(ts.strftime("%Y%m%d")), hour if hour is not None else ts.hour, sensor, loc, 3,
            Decimal(value), ts, "r")


def _tables(spark, facts):
    return spark.createDataFrame(facts, FACT), spark.createDataFrame([IN_BOX, OUTSIDE, INDOOR], DIM_LOCATION)


def test_empty_scope_still_gives_one_summary_row(spark):
    facts, locs = _tables(spark, [_fact(1, "5", AS_OF - dt.timedelta(days=30))])
    day = analytics.pm25_scope(facts, locs, AS_OF)
    week = analytics.pm25_scope(facts, locs, AS_OF, WEEK)
    row = analytics.api_summary(day, week).collect()
    assert len(row) == 1
    assert (row[0]["pm25_mean_24h"], row[0]["active_sensors"], row[0]["best_hour"]) == (None, 0, None)
    kpis = analytics.dashboard_kpis(day).collect()[0]
    assert (kpis["pct_above_threshold"], kpis["best_hour"], kpis["active_sensors"]) == (None, None, 0)
    slots = analytics.hour_slots(spark, analytics.hourly_profile(week), analytics.best_hour(week)).collect()
    assert len(slots) == 24 and all(s["pm25_mean"] is None and not s["is_best"] for s in slots)
    assert analytics.pollution_map(day).count() == 0


def test_scope_bounds_edges_and_indoor(spark):
    rows = [
        _fact(1, "15", AS_OF - dt.timedelta(hours=24)),
        _fact(2, "16", AS_OF - dt.timedelta(hours=24, seconds=1)),
        _fact(3, "30", AS_OF + dt.timedelta(hours=2)),
        _fact(4, "99", AS_OF, loc=2),
        _fact(5, "99", AS_OF, loc=3),
    ]
    facts, locs = _tables(spark, rows)
    scope = analytics.pm25_scope(facts, locs, AS_OF)
    assert sorted(r["measure_id"] for r in scope.collect()) == [1, 3]
    kpis = analytics.dashboard_kpis(scope).collect()[0]
    assert kpis["pct_above_threshold"] == 50.0


def test_best_hour_uses_unrounded_means_and_lowest_hour_on_ties(spark):
    base = AS_OF - dt.timedelta(hours=5)
    rows = [
        _fact(1, "10.04", base, hour=8), _fact(2, "10.01", base, hour=9),
        _fact(3, "7", base, hour=3, sensor=2), _fact(4, "7", base, hour=2, sensor=2),
        _fact(5, "20", base, hour=3), _fact(6, "20", base, hour=2),
    ]
    facts, locs = _tables(spark, rows[:2])
    best = analytics.best_hour(analytics.pm25_scope(facts, locs, AS_OF)).collect()
    assert [(b["local_hour"], b["pm25_mean"]) for b in best] == [(9, 10.0)]
    facts, locs = _tables(spark, rows[2:])
    best = analytics.best_hour(analytics.pm25_scope(facts, locs, AS_OF)).collect()
    assert best[0]["local_hour"] == 2


def test_bands_heat_and_half_up_means(spark):
    t = AS_OF - dt.timedelta(hours=1)
    rows = [_fact(1, "15.04", t), _fact(2, "15.06", t)]
    facts, locs = _tables(spark, rows)
    points = analytics.pollution_map(analytics.pm25_scope(facts, locs, AS_OF))
    assert [r["pm25_mean"] for r in points.collect()] == [15.1]
    rows = [_fact(1, "15.04", t)]
    facts, locs = _tables(spark, rows)
    points = analytics.pollution_map(analytics.pm25_scope(facts, locs, AS_OF))
    band = analytics.air_bands(points).collect()[0]
    assert (band["pm25_mean"], band["band"], band["within_guideline"]) == (15.0, "good", True)
    heat = analytics.heat_intensity(points).collect()[0]
    assert heat["weight"] == 15.0 / 40
    cells = analytics.grid_map(points).collect()[0]
    assert (str(cells["cell_lat"]), str(cells["cell_lon"]), cells["n_points"]) == ("48.500000", "2.900000", 1)


def test_hour_day_pivot_counts_future_rows_in_no_column(spark):
    today = AS_OF.date()
    rows = [
        _fact(1, "10", AS_OF - dt.timedelta(days=1), hour=5),
        _fact(2, "20", AS_OF + dt.timedelta(days=2), hour=6),
        _fact(3, "30", AS_OF - dt.timedelta(days=9), hour=7),
    ]
    facts, locs = _tables(spark, rows)
    got = {r["local_hour"]: tuple(r)[1:] for r in analytics.hour_day_pivot(facts, locs, today).collect()}
    assert got == {5: (None, 10.0, None, None, None, None, None), 6: (None,) * 7}
