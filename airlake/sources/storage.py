"""The lake folders: bronze archive, silver and quarantine, and the warehouse tables.

Bronze holds one JSON array per run under ``run_date=<date>/run_id=<id>/``. Silver and
quarantine hold typed Parquet under ``year=/month=/day=/run_id=`` of the run's date. A rerun
replaces a run's folder through dynamic partition overwrite, so other runs are untouched. What a rerun
leaves without rows is set aside under ``replaced``, as is a table that gives way to a new version.
Folder values are read back with fixed schemas, so month '03' stays text.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.schemas import FAILED_RUNS, LAKE_PARTITIONS, QUARANTINE, RECORD_FIELDS, SILVER, WAREHOUSE_TABLES
from airlake.session import deal
from airlake.sources.payloads import payload_order
from airlake.sources.tables import _exists, move, read_parquet

BRONZE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "value", "type": "string", "nullable": True, "metadata": {}},
            {"name": "run_date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "run_id", "type": "string", "nullable": True, "metadata": {}},
        ],
    }
)


def _dynamic_overwrite(df: DataFrame, partitions: list[str]):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)


def _by_folder(df: DataFrame, keys: list[str]) -> DataFrame:
    """Cluster rows by output folder into tasks of even size, however many the rows need."""
    return df.hint("rebalance", *[F.col(k) for k in keys])


def folder_name(value: Column) -> Column:
    """A partition value as Spark writes it in a folder name."""
    for c in "%\"#'*/:=?\\{[]^":
        value = F.replace(value, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return value


class Lake:
    """Bronze, silver, quarantine and the list of failed runs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = os.path.join(root, "bronze")
        self.silver = os.path.join(root, "silver")
        self.quarantine = os.path.join(root, "quarantine")
        self.failed = os.path.join(root, "failed_runs")
        self.alerts = os.path.join(root, "quality_alerts")

    # Bronze.

    def archive(
        self, scanned: DataFrame, runs: DataFrame, partitions: DataFrame, n_records: int | None = None
    ) -> DataFrame:
        """Write each run's snapshot and return run_id, run_date and n_records as read back."""
        self.write_bronze(scanned, runs, partitions, n_records=n_records)
        return (
            self.read_bronze()
            .join(runs.select("run_id"), "run_id", "left_semi")
            .select("run_id", "run_date", F.size(F.from_json("value", "array<string>")).cast("bigint").alias("n_records"))
        )

    def write_bronze(
        self, scanned: DataFrame, runs: DataFrame, partitions: DataFrame, compression: str = "gzip",
        n_records: int | None = None,
    ) -> None:
        """Write each run's snapshot as one JSON array in payload order.

        ``runs`` are the runs to archive, including those without records (written as ``[]``).
        Records of other runs are left out. A run's records are gathered into its one file, so a file holds one snapshot, never more.
        Snapshots name every field in every record, so files are compressed to about a tenth.
        ``n_records`` sizes the tasks; records are counted if it is not known.
        """
        order = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(payload_order())])
        record = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
        n_records = scanned.count() if n_records is None else n_records
        # Dealt out before they are gathered: gathering makes nothing smaller, and Spark would sort the texts on disk for it.
        dealt = deal(scanned.select("run_id", order.alias("o"), record.alias("r")), n_records, "run_id")
        per_run = dealt.groupBy("run_id").agg(
            F.sort_array(F.collect_list(F.struct("o", "r"))).alias("items")
        )
        files = (
            runs.select("run_id")
            .join(partitions.select("run_id", "run_date"), "run_id")
            .join(per_run.hint("merge"), "run_id", "left")  # whole snapshots are never sent to every task
            .select(
                "run_id",
                "run_date",
                F.concat(F.lit("["), F.coalesce(F.array_join("items.r", ","), F.lit("")), F.lit("]")).alias("value"),
            )
        )
        writer = _dynamic_overwrite(files.select("value", "run_date", "run_id"), ["run_date", "run_id"])
        writer.option("compression", compression).text(self.bronze)

    def read_bronze(self) -> DataFrame:
        """Archived files: value (the JSON array), run_date, run_id."""
        if not _exists(self.spark, self.bronze):
            return self.spark.createDataFrame([], BRONZE_SCHEMA)
        return self.spark.read.schema(BRONZE_SCHEMA).option("wholetext", True).text(self.bronze)

    def bronze_path(self, run_id, run_date) -> F.Column:
        return F.concat(F.lit(self.bronze + "/run_date="), run_date.cast("string"), F.lit("/run_id="), folder_name(run_id))

    # Silver and quarantine.

    def _write_layer(self, rows: DataFrame, partitions: DataFrame, path: str, schema: StructType) -> None:
        """Replace the folder of every run in ``partitions``; a run without rows is left without one.

        Spark only replaces folders it writes rows to, so those of runs that have lost all their rows are
        set aside. Only this batch's runs are looked up, never the whole lake. The checks leave the rows of
        a run together, so they are written from where they lie; scattered ones would give a run more files.
        Rows that already name their folder are not matched with ``partitions``, which may take a shuffle.
        """
        folders = partitions.select(*LAKE_PARTITIONS)
        placed = rows if set(LAKE_PARTITIONS) <= set(rows.columns) else rows.join(folders, "run_id")
        out = placed.select(*[f.name for f in schema.fields])
        is_new = not _exists(self.spark, path)
        _dynamic_overwrite(out, LAKE_PARTITIONS).option("compression", "zstd").parquet(path)
        if not is_new:
            self._set_aside(
                folders.join(rows.select("run_id").distinct(), "run_id", "left_anti").select(
                    self._run_path(path, "run_id", "year", "month", "day")
                )
            )

    def _set_aside(self, folders: DataFrame) -> None:
        """Move those of the given folders that exist out of the way of readers."""
        attempt = uuid.uuid4().hex[:12]
        for (path,) in folders.collect():  # one short text for each run of the batch, at most
            if _exists(self.spark, path):
                move(self.spark, path, os.path.join(self.root, "replaced", attempt, os.path.relpath(path, self.root)))

    def write_silver(self, valid: DataFrame, partitions: DataFrame) -> None:
        """Valid rows per run; a run without valid rows writes nothing."""
        self._write_layer(valid, partitions, self.silver, SILVER)

    def write_quarantine(self, rejected: DataFrame, partitions: DataFrame) -> None:
        """Rejected rows with their reasons, in the silver layout."""
        self._write_layer(rejected, partitions, self.quarantine, QUARANTINE)

    def write_failures(self, failures: DataFrame, runs: DataFrame) -> None:
        """List the failed ones of ``runs`` beside the quarantine; a mended run loses its entry."""
        mended = self.read_failures().select("run_id").join(runs.select("run_id"), "run_id", "left_semi")
        mended = mended.join(failures.select("run_id"), "run_id", "left_anti")
        self._set_aside(mended.select(F.concat(F.lit(self.failed + "/run_id="), folder_name(F.col("run_id")))))
        _dynamic_overwrite(_by_folder(failures, ["run_id"]), ["run_id"]).parquet(self.failed)

    def read_failures(self) -> DataFrame:
        if not _exists(self.spark, self.failed):
            return self.spark.createDataFrame([], FAILED_RUNS)
        return self.spark.read.schema(FAILED_RUNS).parquet(self.failed).select(*[f.name for f in FAILED_RUNS.fields])

    def read_silver(self, run_ids: list[str] | DataFrame | None = None) -> DataFrame:
        return self._read_layer(self.silver, SILVER, run_ids)

    def read_quarantine(self, run_ids: list[str] | DataFrame | None = None) -> DataFrame:
        return self._read_layer(self.quarantine, QUARANTINE, run_ids)

    def _read_layer(self, path: str, schema: StructType, run_ids) -> DataFrame:
        if not _exists(self.spark, path):
            df = self.spark.createDataFrame([], schema)
        else:
            df = self.spark.read.schema(schema).parquet(path)
        if run_ids is None:
            return df
        if isinstance(run_ids, DataFrame):
            return df.join(run_ids.select("run_id").distinct(), "run_id", "left_semi")
        return df.where(F.col("run_id").isin(list(run_ids)))

    def write_alerts(self, alerts: DataFrame) -> None:
        """List the runs that failed the gate beside the quarantine, replaced run by run."""
        _dynamic_overwrite(_by_folder(alerts, ["run_id"]), ["run_id"]).parquet(self.alerts)

    @staticmethod
    def _run_path(layer: str, run_id, year, month, day) -> Column:
        run_id, year, month, day = (F.col(c) if isinstance(c, str) else c for c in (run_id, year, month, day))
        return F.concat(
            F.lit(layer + "/year="), year, F.lit("/month="), month, F.lit("/day="), day,
            F.lit("/run_id="), folder_name(run_id),
        )

    def silver_path(self, run_id, year, month, day) -> Column:
        return self._run_path(self.silver, run_id, year, month, day)

    def quarantine_path(self, run_id, year, month, day) -> Column:
        return self._run_path(self.quarantine, run_id, year, month, day)


class Warehouse:
    """The seven warehouse and log tables as Parquet folders under one root.

    The fact table is partitioned by ``date_key`` so date-bounded reads skip old folders.
    Dimensions and facts only grow by appends; the two logs are replaced whole after their
    new content has been written elsewhere, so a table is never overwritten while it is read.

    ``history`` holds facts of an earlier warehouse. They are read where they lie, never copied:
    the fact folder receives new rows only.
    """

    PARTITIONS = {"fact_measurement": ["date_key"]}

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.history = history

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def schema(self, name: str) -> StructType:
        return WAREHOUSE_TABLES[name][0]

    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        path = self.path(name)
        if name in self.PARTITIONS:
            cols = [f.name for f in schema.fields]
            if not _exists(self.spark, path):
                df = self.spark.createDataFrame([], schema)
            else:
                df = self.spark.read.schema(schema).parquet(path).select(*cols)
            return df if self.history is None else self.history.select(*cols).unionByName(df)
        return read_parquet(self.spark, path, schema)

    def _writer(self, name: str, df: DataFrame, mode: str):
        cols = [f.name for f in self.schema(name).fields]
        folders = self.PARTITIONS.get(name)
        if not folders:
            return df.select(*cols).write.mode(mode)
        return _by_folder(df.select(*cols), folders).write.mode(mode).partitionBy(*folders)

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df, "append").parquet(self.path(name))

    def replace(self, name: str, staged: DataFrame) -> None:
        """Overwrite a table with rows already written elsewhere (not read from this table)."""
        self._writer(name, staged, "overwrite").parquet(self.path(name))

    def swap(self, name: str, rows: DataFrame) -> str | None:
        """Put a whole new version in a table's place; return where the old one is kept, if any.

        ``rows`` may read the table itself. They are written beside it first, and only when complete the two
        change places. If that is interrupted, the old version still lies at ``<table>.old-...``.
        """
        path, version = self.path(name), uuid.uuid4().hex[:12]
        self._writer(name, rows, "error").parquet(f"{path}.new-{version}")
        old = f"{path}.old-{version}" if _exists(self.spark, path) else None
        if old:
            move(self.spark, path, old)
        move(self.spark, f"{path}.new-{version}", path)
        if name in self.PARTITIONS:
            self.history = None  # the new version holds all facts
        return old

    def create_missing(self) -> None:
        """Create each absent table empty, with its declared schema."""
        self.seed({})

    def seed(self, prior: dict[str, DataFrame]) -> None:
        """Start absent tables from prior rows (such as an earlier warehouse), else empty."""
        for name, (schema, source) in WAREHOUSE_TABLES.items():
            if _exists(self.spark, self.path(name)):
                continue
            rows = prior.get(source) if source else None
            self.append(name, rows if rows is not None else self.spark.createDataFrame([], schema))

    def counts(self) -> DataFrame:
        """Row count per table, copies included."""
        rows = None
        for name in WAREHOUSE_TABLES:
            one = self.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"
            )
            rows = one if rows is None else rows.unionByName(one)
        return rows
