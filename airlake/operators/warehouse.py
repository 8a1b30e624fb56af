"""The star load: dimensions extended insert-if-absent, surrogate keys, fact rows and new facts.

Load order is runs by (run_ts, run_id), then payload order. A dimension member keeps the
attributes of its first offered row forever; a fact keeps the first offer of its measure id
across all history. Nothing here updates or deletes a stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import POLLUTANTS
from airlake.functions import to_decimal
from airlake.operators.quality import payload_seq
from airlake.schemas import DIM_POLLUTANT, FACT_COLUMNS
from airlake.session import deal


def load_key() -> Column:
    """Load position of a measurement: run clock, run id, then payload position."""
    return F.struct(
        F.col("run_ts").alias("run_ts"),
        F.col("run_id").alias("run_id"),
        payload_seq().alias("seq"),
    )


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def dim_date_rows(offered: DataFrame) -> DataFrame:
    """One row per Paris date observed among the offered rows."""
    d = F.col("local_date")
    iso = (F.weekday(F.col("date")) + 1).cast("smallint")
    return (
        offered.where(d.isNotNull())
        .select(d.alias("date"))
        .distinct()
        .select(
            date_key(F.col("date")).alias("date_key"),
            "date",
            F.year("date").cast("smallint").alias("year"),
            F.month("date").cast("smallint").alias("month"),
            F.dayofmonth("date").cast("smallint").alias("day"),
            iso.alias("iso_weekday"),
            (iso >= 6).alias("is_weekend"),
        )
    )


def new_dates(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Date members not yet in the dimension."""
    return dim_date_rows(offered).join(existing.select("date_key"), "date_key", "left_anti")


def dim_pollutant_rows(spark) -> DataFrame:
    return spark.createDataFrame(
        [(k, code, label, who) for k, code, label, who in POLLUTANTS], DIM_POLLUTANT
    )


def new_pollutants(spark, existing: DataFrame) -> DataFrame:
    return dim_pollutant_rows(spark).join(existing.select("pollutant_code"), "pollutant_code", "left_anti").select(
        *[f.name for f in DIM_POLLUTANT.fields]
    )


def _first_seen(offered: DataFrame, natural_id: str, attrs: list[Column]) -> DataFrame:
    """Per natural id: the attributes and load position of its first offered row.

    A partial/final aggregation, so a hot id is combined map-side before the shuffle.
    """
    first = F.min_by(F.struct(load_key().alias("k"), F.struct(*attrs).alias("a")), load_key())
    return (
        offered.where(F.col(natural_id).isNotNull())
        .groupBy(natural_id)
        .agg(first.alias("f"))
        .select(natural_id, "f.k.run_ts", "f.k.run_id", F.col("f.k.seq").alias("seq"), "f.a.*")
    )


def assign_keys(new_members: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    """Give new members integer keys above every existing key, in first-seen order.

    Members are ranked inside the run that first offered them; each run's offset is the number
    of new members of the runs loaded before it. Only the per-run counts pass through a single
    ordered window, so no task ever holds all members. Loading the same runs again finds no new
    member, and splitting runs over several loads in load order gives each member one key.
    """
    base = F.coalesce(existing.select(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    in_run = Window.partitionBy("run_ts", "run_id").orderBy("seq")
    ranked = new_members.withColumn("rank_in_run", F.row_number().over(in_run))
    per_run = ranked.groupBy("run_ts", "run_id").agg(F.count(F.lit(1)).alias("n_new"))
    offsets = per_run.select(
        "run_ts",
        "run_id",
        (
            F.sum("n_new").over(
                Window.orderBy("run_ts", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("n_new")
        ).alias("offset"),
    )
    return ranked.join(offsets, ["run_ts", "run_id"]).withColumn(
        key, (base + F.col("offset") + F.col("rank_in_run")).cast("bigint")
    )


def new_sensors(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Sensors first seen in the offered rows, with keys: sensor_key, sensor_id, type, maker."""
    first = _first_seen(offered, "sensor_id", [F.col("sensor_type"), F.col("manufacturer")])
    fresh = first.join(existing.select("sensor_id"), "sensor_id", "left_anti")
    return assign_keys(fresh, "sensor_key", existing).select(
        "sensor_key", "sensor_id", "sensor_type", "manufacturer"
    )


def new_locations(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Locations first seen in the offered rows, coordinates as six-decimal values."""
    first = _first_seen(
        offered,
        "location_id",
        [
            to_decimal(F.col("latitude"), 9, 6).alias("latitude"),
            to_decimal(F.col("longitude"), 9, 6).alias("longitude"),
            to_decimal(F.col("altitude"), 18, 6).alias("altitude"),
            F.col("indoor"),
            F.col("country"),
        ],
    )
    fresh = first.join(existing.select("location_id"), "location_id", "left_anti")
    return assign_keys(fresh, "location_key", existing).select(
        "location_key", "location_id", "latitude", "longitude", "altitude", "indoor", "country"
    )


def _lowest_key(dim: DataFrame, natural_id: str, key: str) -> DataFrame:
    return dim.groupBy(natural_id).agg(F.min(key).alias(key))


def pollutant_key(code: Column) -> Column:
    out = None
    for k, c, _, _ in POLLUTANTS:
        out = F.when(code == c, F.lit(k)) if out is None else out.when(code == c, F.lit(k))
    return out


def fact_rows(offered: DataFrame, dim_sensor: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Offered rows as fact tuples, keeping run clock and payload position for load order.

    The dimensions are small next to the facts; Spark broadcasts them when their size allows
    and falls back to a shuffled join otherwise.
    """
    return (
        offered.join(_lowest_key(dim_sensor, "sensor_id", "sensor_key"), "sensor_id")
        .join(_lowest_key(dim_location, "location_id", "location_key"), "location_id")
        .select(
            "run_id",
            "run_ts",
            "file_id",
            "shard",
            "record_pos",
            "value_pos",
            "measure_id",
            date_key(F.col("local_date")).alias("date_key"),
            "local_hour",
            "sensor_key",
            "location_key",
            pollutant_key(F.col("pollutant_code")).alias("pollutant_key"),
            to_decimal(F.col("value"), 18, 6).alias("value"),
            "ts_utc",
        )
    )


#: Fact rows of a task that looks for the first offer of an id.
FACTS_PER_TASK = 100_000


def unknown_ids(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Measure ids of the rows that history lacks: none if all of them have been loaded before."""
    return rows.select("measure_id").distinct().join(history.select("measure_id"), "measure_id", "left_anti")


def flag_new_facts(rows: DataFrame, history: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Fact rows with ``is_new``: true on the first offer, in load order, of an id history lacks.

    History is only probed for the batch's ids: its id column is semi-joined to the batch's
    distinct ids, and that small result is joined back to the batch. The first offer per id
    is a window over the batch's ids, which are close to unique. ``n_rows``, if known, sizes its tasks.
    """
    batch_ids = rows.select("measure_id").distinct()
    known = history.select("measure_id").join(batch_ids, "measure_id", "left_semi").distinct()
    by_id = rows.repartition("measure_id") if n_rows is None else deal(rows, n_rows, "measure_id", per_task=FACTS_PER_TASK)
    # The key repeats what a row holds already, so it is built only after the rows have been dealt out.
    keyed = by_id.withColumn("load_key", load_key())
    flagged = keyed.join(known.select("measure_id", F.lit(True).alias("known")), "measure_id", "left")
    fresh = F.col("known").isNull()
    first = F.min(F.when(fresh, F.col("load_key"))).over(Window.partitionBy("measure_id"))
    return flagged.withColumn("is_new", fresh & (F.col("load_key") == first)).select(*rows.columns, "is_new")


def fact_insert(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Facts whose measure id is new across all history, one per id from its first offer."""
    return new_facts(flag_new_facts(rows, history))


def new_facts(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("is_new")).select(*FACT_COLUMNS)


def load_counts(flagged: DataFrame, gate: DataFrame) -> DataFrame:
    """Per passed run: rows offered, inserted and ignored as already known."""
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_offered"), F.count_if(F.col("is_new")).alias("n_inserted")
    )
    passed = gate.where(F.col("passed")).select("run_id")
    return (
        passed.join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("n_offered", F.lit(0)).cast("bigint").alias("n_offered"),
            F.coalesce("n_inserted", F.lit(0)).cast("bigint").alias("n_inserted"),
        )
        .withColumn("n_ignored", F.col("n_offered") - F.col("n_inserted"))
    )
