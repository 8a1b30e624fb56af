"""Input tables and warehouse tables, read with fixed schemas.

A table is a Parquet folder or file. An absent table opens as a typed empty frame, so a fresh
warehouse and a warehouse with history are read the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.schemas import INPUT_TABLES


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that it lies on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folders above its new place."""
    old, fs = _file_system(spark, source)
    new, _ = _file_system(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet with a fixed schema, columns cast to it; a typed empty frame when absent."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(root: str, name: str) -> str:
    """Where an input table lies under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known input tables under ``root``, with its declared schema."""
    return read_parquet(spark, table_path(root, name), INPUT_TABLES[name])


class Inputs:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)
