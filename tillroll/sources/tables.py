"""Input tables, and the shared folder that runs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """``df``, redistributed round-robin when its scan yields fewer partitions
    than the cluster runs tasks at once.

    A small table stored as one unsplittable file (a single Parquet row
    group) would otherwise run all row-level work in a single task. Large
    inputs already have many partitions and are returned unchanged, with no
    shuffle added. Worth it only before heavy per-row work (cleaning every
    row for output or a write); aggregations combine rows map-side first and
    are better left on the scan's partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df``, dealt out by a hash of the columns ``by`` in portions of even size.

    For groupings whose tasks sort the rows they combine: a stored file holds many
    more rows than its size tells, and a task that scans it would sort them all.
    Equal keys come together, but a key with very many rows is split over several
    tasks.
    """
    return df.withColumn("_dealt", F.xxhash64(*by)).hint("rebalance", "_dealt").drop("_dealt")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made and
    registered as the checkpoint folder, so that later runs share it. On a
    cluster that is an error: executors would each write to their own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        # getCheckpointDir returns a per-application subfolder; use its parent.
        if configured:
            configured = os.path.dirname(configured.rstrip("/"))
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "tillroll", f"{job}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system has it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def batches_for(rows: int, batch_size: int) -> int:
    """Number of fixed-size batches that hold ``rows`` rows."""
    return -(-rows // batch_size) if rows > 0 else 0
