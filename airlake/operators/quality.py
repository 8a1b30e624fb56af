"""The five quality rules, the quarantine split, the per-run reports and the load gate.

Every rule sees all measurements of its run, including rows another rule rejects, so the flags
are computed side by side on the unfiltered run. Rules that look at other rows of the run use
windows on (run, sensor, instant) for the PM pair and the repeated grain, and on (run, measure id)
for the repeated id. Rows are dealt out by run once, which serves both windows. The window
partitions are bounded by one run's rows, never by the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.config import RULES, QualityParams
from airlake.functions.rounding import pct_half_up
from airlake.schemas import LAKE_PARTITIONS, MEASUREMENT_COLUMNS

FLAGS = (
    "rule_completeness",
    "rule_value_range",
    "rule_coordinates",
    "rule_future",
    "rule_pm_pair",
    "rule_freshness",
    "rule_duplicate_id",
    "rule_duplicate_grain",
)

# Which checks make up each named rule.
RULE_CHECKS = {
    "completeness": ("rule_completeness",),
    "accuracy": ("rule_value_range", "rule_coordinates"),
    "consistency": ("rule_future", "rule_pm_pair"),
    "freshness": ("rule_freshness",),
    "uniqueness": ("rule_duplicate_id", "rule_duplicate_grain"),
}

KEY = ["run_id", "file_id", "record_pos", "value_pos"]


def payload_seq() -> Column:
    """Payload position as one comparable value without NULL fields."""
    return F.struct(
        F.col("file_id").isNotNull().alias("from_file"),
        F.coalesce(F.col("shard"), F.lit(-1)).alias("shard"),
        F.coalesce(F.col("file_id"), F.lit(-1).cast("bigint")).alias("file_id"),
        F.col("record_pos").alias("record_pos"),
        F.col("value_pos").alias("value_pos"),
    )


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def completeness(params: QualityParams) -> Column:
    required = ["measure_id", "sensor_id", "location_id", "ts_utc", "latitude", "longitude", "pollutant_code"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return missing | F.col("raw_value").isNull() | (F.col("raw_value") == "")


def value_range(params: QualityParams) -> Column:
    v = F.col("value")
    unparsed = F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & v.isNull()
    outside = v.isNotNull() & (F.isnan(v) | (v < 0) | (v > F.lit(float(params.value_max))))
    return unparsed | outside


def coordinates(params: QualityParams) -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        (~F.isnan(lat) & (F.abs(lat) > 90))
        | (~F.isnan(lon) & (F.abs(lon) > 180))
        | ((lat == 0) & (lon == 0))
    )


def future(params: QualityParams) -> Column:
    return F.col("ts_utc") > F.col("run_ts") + _minutes(params.future_tolerance_minutes)


def freshness(params: QualityParams) -> Column:
    return F.col("ts_utc") < F.col("run_ts") - _minutes(params.max_age_minutes)


#: Checks that look at one measurement alone and so need no other row of its run.
ROW_CHECKS = {
    "rule_completeness": completeness,
    "rule_value_range": value_range,
    "rule_coordinates": coordinates,
    "rule_future": future,
    "rule_freshness": freshness,
}


def rule_flags(measurements: DataFrame, params: QualityParams = QualityParams(), dealt: bool = False) -> DataFrame:
    """Measurements with one boolean column per check, never NULL; further columns are passed on.

    All rows of a run come out in one partition. With ``dealt`` they already come in like that.
    """
    seq = F.col("payload_seq")
    code = F.col("pollutant_code")
    per_instant = Window.partitionBy("run_id", "sensor_id", "ts_utc")
    # NULL ids are never duplicates; spreading them keeps one window partition from taking
    # every id-less row of a run.
    per_id = Window.partitionBy(
        "run_id", "measure_id", F.when(F.col("measure_id").isNull(), F.col("record_pos"))
    )

    is_p1 = (code == "P1") & F.col("value").isNotNull()
    is_p2 = (code == "P2") & F.col("value").isNotNull()
    last_p1 = F.max(F.when(is_p1, F.struct(seq.alias("seq"), F.col("value").alias("v")))).over(per_instant)
    last_p2 = F.max(F.when(is_p2, F.struct(seq.alias("seq"), F.col("value").alias("v")))).over(per_instant)
    first_of_code = {
        c: F.min(F.when(code == c, seq)).over(per_instant) for c in ("P0", "P1", "P2")
    }
    first_same_code = (
        F.when(code == "P0", first_of_code["P0"])
        .when(code == "P1", first_of_code["P1"])
        .otherwise(first_of_code["P2"])
    )

    by_run = measurements if dealt else measurements.repartition("run_id")
    with_seq = by_run.withColumn("payload_seq", payload_seq())
    windowed = with_seq.select(
        "*",
        last_p1.alias("last_p1"),
        last_p2.alias("last_p2"),
        first_same_code.alias("first_same_code"),
    ).select(
        "*",
        F.min(seq).over(per_id).alias("first_same_id"),
    )

    p1v, p2v = F.col("last_p1.v"), F.col("last_p2.v")
    pair_breaks = (~F.isnan(p1v)) & (~F.isnan(p2v)) & (p2v > p1v)
    pm_pair = pair_breaks & (
        (is_p1 & (seq == F.col("last_p1.seq"))) | (is_p2 & (seq == F.col("last_p2.seq")))
    )
    dup_grain = (
        F.col("sensor_id").isNotNull()
        & F.col("ts_utc").isNotNull()
        & (seq > F.col("first_same_code"))
    )
    dup_id = F.col("measure_id").isNotNull() & (seq > F.col("first_same_id"))

    checks = {
        **{name: check(params) for name, check in ROW_CHECKS.items()},
        "rule_pm_pair": pm_pair,
        "rule_duplicate_id": dup_id,
        "rule_duplicate_grain": dup_grain,
    }
    return windowed.select(
        *measurements.columns,
        *[F.coalesce(checks[name], F.lit(False)).alias(name) for name in FLAGS],
    )


def rejected_by(flags: DataFrame, check: str) -> DataFrame:
    """Keys of the measurements one check rejects."""
    return flags.where(F.col(check)).select(*KEY)


def tag(flags: DataFrame) -> DataFrame:
    """Flagged measurements as tagged ones: every failed rule, comma-joined in rule order."""
    failed = F.array_compact(
        F.array(*[F.when(_any(checks), F.lit(rule)) for rule, checks in RULE_CHECKS.items()])
    )
    reasons = F.when(F.size(failed) > 0, F.concat_ws(",", failed))
    return flags.select(*[c for c in flags.columns if c not in FLAGS], reasons.alias("reject_reasons")).withColumn(
        "is_valid", F.col("reject_reasons").isNull()
    )


def reject_reasons(measurements: DataFrame, params: QualityParams = QualityParams()) -> DataFrame:
    """Measurements tagged with every rule they fail, comma-joined in rule order, else NULL."""
    return tag(rule_flags(measurements, params))


def _any(checks: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for c in checks:
        out = out | F.col(c)
    return out


def quality_split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows without a reasons column, and rejected rows with it; both keep their lake folder if they name one."""
    kept = [*MEASUREMENT_COLUMNS, *[c for c in LAKE_PARTITIONS if c in tagged.columns and c not in MEASUREMENT_COLUMNS]]
    valid = tagged.where(F.col("is_valid")).select(*kept)
    rejected = tagged.where(~F.col("is_valid")).select(*kept, "reject_reasons")
    return valid, rejected


def _fails(rule: str) -> Column:
    return F.array_contains(F.split(F.col("reject_reasons"), ","), rule)


def run_counts(tagged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: total, valid and per-rule reject counts, zero for runs without measurements.

    One partial/final aggregation over the tagged rows; the run list is small and joined last.
    """
    agg = tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        *[F.count_if(_fails(rule)).alias(f"n_{rule}") for rule in RULES],
    )
    counts = ["n_total", "n_valid", *[f"n_{rule}" for rule in RULES]]
    return runs.select("run_id").join(agg, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def quality_report(counts: DataFrame) -> DataFrame:
    """Per run: measurements, valid, rejected and the conformity rate, 0.00 when empty."""
    return counts.select(
        "run_id",
        "n_total",
        "n_valid",
        (F.col("n_total") - F.col("n_valid")).alias("n_rejected"),
        pct_half_up(F.col("n_valid"), F.col("n_total")).alias("conformity_pct"),
    )


def rule_report(counts: DataFrame) -> DataFrame:
    """Five rows per run, one per rule: rows checked, rejected and the rule's pass rate."""
    long = counts.unpivot(
        ["run_id", "n_total"],
        [f"n_{rule}" for rule in RULES],
        "rule",
        "n_rejected",
    )
    return long.select(
        "run_id",
        F.regexp_replace("rule", "^n_", "").alias("rule"),
        F.col("n_total").alias("n_checked"),
        F.col("n_rejected"),
        pct_half_up(F.col("n_total") - F.col("n_rejected"), F.col("n_total")).alias("conformity_pct"),
    )


def quality_gate(report: DataFrame, min_conformity_pct: float = QualityParams().min_conformity_pct) -> DataFrame:
    """Whether each run may load: its rounded rate reaches the threshold (equal passes)."""
    threshold = F.lit(min_conformity_pct).cast("decimal(8,3)")
    return report.select("run_id", "conformity_pct", (F.col("conformity_pct") >= threshold).alias("passed"))


def quality_alerts(report: DataFrame, gate: DataFrame) -> DataFrame:
    """Runs that failed the gate, with rate and reject count. A failed run is not an error."""
    failed = gate.where(~F.col("passed")).select("run_id")
    return report.join(failed, "run_id", "left_semi").select("run_id", "conformity_pct", "n_rejected")


def offered_rows(valid: DataFrame, gate: DataFrame) -> DataFrame:
    """Valid rows of the runs that passed the gate: what the warehouse is offered."""
    return valid.join(gate.where(F.col("passed")).select("run_id"), "run_id", "left_semi")

