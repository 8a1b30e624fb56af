"""Small hand-built feeds for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airlake.schemas import FEED_RECORDS, FEED_RUNS, LANDED_PAYLOADS


def record(
    measure_id,
    sensor,
    code,
    raw,
    *,
    ts="2026-07-07 11:58:00",
    location="1",
    lat="48.85",
    lon="2.35",
    indoor="0",
    reading_id="100",
    extra_values=(),
):
    """One feed record carrying one pollutant value (plus optional extra entries)."""
    values = [{"id": None if measure_id is None else str(measure_id), "value_type": code, "value": raw}]
    values += [{"id": i, "value_type": t, "value": v} for i, t, v in extra_values]
    return {
        "id": reading_id,
        "timestamp": ts,
        "sensor": None if sensor is None and location is None else {
            "id": None if sensor is None else str(sensor),
            "sensor_type": {"name": "SDS011", "manufacturer": "maker_0"},
        },
        "location": {
            "id": location,
            "latitude": lat,
            "longitude": lon,
            "altitude": "35.0",
            "indoor": indoor,
            "country": "FR",
        },
        "sensordatavalues": values,
    }


def feed(
    spark: SparkSession,
    runs: list[tuple[str, dt.datetime]],
    records: dict[str, list[dict]],
    landed: list[tuple[int, str, int, str]] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed tables from run ids with clocks, records per run and raw landed files."""
    run_rows = [(rid, ts, ts.date(), "scheduled") for rid, ts in runs]
    rec_rows = []
    for rid, recs in records.items():
        for pos, r in enumerate(recs):
            rec_rows.append(
                (rid, pos, r["id"], r["timestamp"], r["sensor"], r["location"], r["sensordatavalues"])
            )
    landed_rows = [(fid, rid, shard, dt.datetime(2026, 1, 1), payload) for fid, rid, shard, payload in landed]
    return (
        spark.createDataFrame(run_rows, FEED_RUNS),
        spark.createDataFrame(rec_rows, FEED_RECORDS),
        spark.createDataFrame(landed_rows, LANDED_PAYLOADS),
    )
