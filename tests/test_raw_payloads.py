"""Raw snapshot files, made up for the test: exact number texts, odd elements, invalid JSON."""

import datetime as dt

import pytest
from tests.helpers import feed
from pyspark.sql import functions as F

from airlake.sources import payloads
from airlake.sources.storage import folder_name

RUNS = [("r", dt.datetime(2026, 1, 1, 12))]


@pytest.mark.parametrize(
    ("payload", "status", "n_records"),
    [
        (' [{"id": 1}]\n', "ok", 1),
        ("[ ]", "empty", 0),
        (r'["{\"id\":1}", {"id": 2}, 3, null]', "ok", 1),
        ("[1][2]", "corrupt", None),
        ('[{"id":1}] junk [3]', "corrupt", None),
        ("[{'id': 1}]", "corrupt", None),
        ('[{"id": NaN}]', "corrupt", None),
        ("[]]", "corrupt", None),
        ('[1],"b":[2]', "corrupt", None),
        ('{"id": 1}', "corrupt", None),
        ('[{"id": 1', "corrupt", None),
    ],
)
def test_only_whole_json_arrays_are_sound(spark, payload, status, n_records):
    landed = feed(spark, RUNS, {}, [(1, "r", 0, payload)])[2]
    row = payloads.payload_validation(landed).first()
    assert (row.status, row.n_records) == (status, n_records)


def test_numbers_keep_their_text_and_a_bad_entry_spares_the_others(spark):
    payload = """[{"id": 12345678901234567890, "location": {"latitude": 48.850, "longitude": 1E5, "country": "a 1.50 b"},
      "sensordatavalues": [{"id": 7, "value": -0.10, "value_type": "P1"}, 5, {"id": "8", "value": "1.0"}]}]"""
    runs, records, landed = feed(spark, RUNS, {}, [(1, "r", 0, payload)])
    row = payloads.payload_scan(runs, records, landed).first()
    assert row.id == "12345678901234567890"
    assert (row.location.latitude, row.location.longitude, row.location.country) == ("48.850", "1E5", "a 1.50 b")
    assert [v and (v.id, v.value) for v in row.sensordatavalues] == [("7", "-0.10"), None, ("8", "1.0")]


def test_folder_names_are_those_that_spark_writes(spark, tmp_path):
    value = "scheduled__2026-01-01T12:00:00+00:00 %a=b"
    spark.range(1).select("id", F.lit(value).alias("run_id")).write.partitionBy("run_id").parquet(str(tmp_path / "out"))
    named = spark.range(1).select(folder_name(F.lit(value))).first()[0]
    assert (tmp_path / "out" / f"run_id={named}").is_dir()
