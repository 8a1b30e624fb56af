"""Snapshot scan: parsed feed rows and raw landed JSON files, as one stream of records.

A run's snapshot is its parsed feed rows by ``record_pos``, then the records of its landed files
by shard, file id and array index. A run with any file that is not a JSON array is corrupt: a
technical failure that yields nothing downstream, while the other runs go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from airlake.schemas import RECORD, RECORD_FIELDS

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_CORRUPT = "corrupt"


#: A JSON text up to its next bare number, and that number: strings are skipped as a whole.
_BARE_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}


def _elements(payload: Column) -> Column:
    """Top-level array elements: the raw JSON text of each, and whether it is an object.

    Bare numbers are quoted first, so that they keep the very text in which they were sent. A
    second reading, in which every string starts with a mark, tells objects from texts that
    merely look like one.
    """
    marked = F.from_json(F.regexp_replace(payload, _STRING, '"~$1"'), "array<string>")
    texts = F.from_json(F.regexp_replace(payload, _BARE_NUMBER, '$1"$2"'), "array<string>")
    return F.zip_with(
        texts, marked, lambda text, kind: F.struct(text.alias("text"), F.coalesce(kind.startswith("{"), F.lit(False)).alias("is_object"))
    )


def _is_json_array(payload: Column) -> Column:
    """Whether the text is one valid JSON array and nothing else."""
    # The reader stops at the end of the first value. Inside a pair of brackets the value must
    # reach the closing one: as a field it may hold no second value, as an element no field.
    text = F.regexp_replace(payload, r"^\s+|\s+$", "")
    field = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "a array<string>, _corrupt string", _STRICT)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce(
        text.startswith("[") & text.endswith("]") & field["a"].isNotNull() & field["_corrupt"].isNull() & (F.size(alone) == 1),
        F.lit(False),
    )


def _record(element: Column) -> Column:
    """A record from its JSON text; a list entry that is not an object is NULL and spares the others."""
    fields = [
        StructField(f.name, ArrayType(StringType())) if f.name == "sensordatavalues" else f for f in RECORD.fields
    ]
    entry = RECORD["sensordatavalues"].dataType.elementType
    record = F.from_json(element, StructType(fields))
    values = F.transform(
        record["sensordatavalues"], lambda text: F.when(text.startswith("{"), F.from_json(text, entry))
    )
    return record.withField("sensordatavalues", values)


def split_files(landed: DataFrame) -> DataFrame:
    """Landed files as run_id, file_id, shard, sound and elements: the parsing that every scan needs.

    ``sound`` says whether the file is a JSON array; only then it has elements. All functions on
    landed files also take this table, so a job that reads the files more than once can write it
    once and spare the rest of the parsing.
    """
    if "elements" in landed.columns:
        return landed
    sound = _is_json_array(F.col("payload"))
    return landed.select(
        "run_id", "file_id", "shard", sound.alias("sound"), F.when(sound, _elements(F.col("payload"))).alias("elements")
    )


def payload_validation(landed: DataFrame) -> DataFrame:
    """One row per landed file: 'ok', 'empty' or 'corrupt', and its number of object elements."""
    status = (
        F.when(~F.col("sound"), F.lit(STATUS_CORRUPT))
        .when(F.size("elements") == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    n_records = F.when(F.col("sound"), F.size(F.filter("elements", lambda x: x["is_object"])).cast("bigint"))
    return split_files(landed).select("file_id", "run_id", "shard", status.alias("status"), n_records.alias("n_records"))


def corrupt_run_ids(landed: DataFrame) -> DataFrame:
    """Runs with at least one landed file that is not a JSON array."""
    return split_files(landed).where(~F.col("sound")).select("run_id").distinct()


def failed_runs(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs with a corrupt landed file: how many files landed, and which of them are corrupt."""
    per_run = split_files(landed).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list(F.when(~F.col("sound"), F.col("file_id")))).alias("corrupt_files"),
        F.max(~F.col("sound")).alias("failed"),
    )
    return runs.select("run_id", "run_ts").join(per_run.where("failed").drop("failed"), "run_id")


def sound_runs(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """The feed's runs without the corrupt ones."""
    return runs.join(corrupt_run_ids(landed), "run_id", "left_anti")


def records_from_files(landed: DataFrame) -> DataFrame:
    """Records of the landed files that are JSON arrays: one row per object element.

    ``record_pos`` is the element's 0-based index in its file; non-object elements give no row.
    """
    return (
        split_files(landed)
        .where("sound")
        .select("run_id", "file_id", "shard", F.posexplode("elements").alias("pos", "element"))
        .where("element.is_object")
        .select(
            "run_id",
            "file_id",
            "shard",
            F.col("pos").cast("bigint").alias("record_pos"),
            _record(F.col("element.text")).alias("r"),
        )
        .select("run_id", "file_id", "shard", "record_pos", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])
    )


def all_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Records of parsed feed rows and of landed files with their payload position, those of unknown runs included.

    Whoever deals records out by run does so before the run list is joined: a list too long to be sent to
    every task would otherwise have all records shuffled for the join, and then again.
    """
    feed = records.select(
        "run_id",
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("shard"),
        F.col("record_pos").cast("bigint").alias("record_pos"),
        *RECORD_FIELDS,
    )
    return feed.unionByName(records_from_files(landed))


def payload_scan(runs: DataFrame, records: DataFrame, landed: DataFrame) -> DataFrame:
    """Every record of every sound run, with the run's clock and its payload position.

    Columns: run_id, run_ts, file_id, shard, record_pos, then the record's text leaves.
    ``file_id`` and ``shard`` are NULL for parsed feed rows. Rows of unknown runs give nothing.
    """
    good = sound_runs(runs, landed).select("run_id", "run_ts")
    return (
        all_records(records, landed)
        .join(good, "run_id")
        .select("run_id", "run_ts", "file_id", "shard", "record_pos", *RECORD_FIELDS)
    )


def payload_order(prefix: str = "") -> list[Column]:
    """Sort keys of payload order: feed rows by position, then files by shard, file id, index."""
    p = prefix
    return [
        F.col(f"{p}file_id").isNotNull(),
        F.col(f"{p}shard"),
        F.col(f"{p}file_id"),
        F.col(f"{p}record_pos"),
    ]


def run_partition(runs: DataFrame, *carried: str) -> DataFrame:
    """Each run's archive date: its logical date, else the UTC date it started; and its parts.

    Columns of ``runs`` named in ``carried`` are passed on.
    """
    run_date = F.coalesce(F.col("logical_date"), F.to_date("run_ts"))
    return runs.select(
        "run_id",
        run_date.alias("run_date"),
        F.date_format(run_date, "yyyy").alias("year"),
        F.date_format(run_date, "MM").alias("month"),
        F.date_format(run_date, "dd").alias("day"),
        *carried,
    )
