"""Session settings the jobs rely on, and the shared folder where jobs write.

Jobs write their outputs and lineage cuts under the folder that the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage. Only a local session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results: instants are read and written as UTC."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a private one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster; jobs write there"
            )
        configured = tempfile.mkdtemp(prefix="airlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps that branch from the same rows then scan this table instead of recomputing
    its lineage, and a lost executor only costs a re-read.
    """
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a task that sorts or gathers. Files of so few rows are also read back in moderate portions.
ROWS_PER_TASK = 25_000


def deal(df: DataFrame, rows: int, *keys: str, per_task: int | None = None) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by keys into tasks that can sort their part in memory.

    Spark merges shuffled partitions by their compressed size. Feed rows compress so well that such tasks
    would sort ten times that size and spill, so here the number of rows decides.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // (per_task or ROWS_PER_TASK))), *keys)


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need one another at the same time.

    Small writes leave most cores idle, so they need not wait for each other. All steps have ended
    when this returns or raises the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
