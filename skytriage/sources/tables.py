"""Readers for the Parquet tables and the shared working folder.

A table lives at ``<data_dir>/<name>.parquet``.  Outputs of jobs go under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster), never under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy stage at least one partition per core.

    A large table already arrives in many splits and is returned unchanged (no
    shuffle).  A source that lands in fewer splits than the cluster has cores
    (one big row group, one CSV file read whole) is spread round-robin, so that
    the regular-expression work that follows uses every core.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, which ``spark.checkpoint.dir`` names.

    Without that setting a cluster has no folder that all executors see, which is an error;
    a local session gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spark-work-"))
        d = sc.getCheckpointDir()
    return d


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to a fresh shared folder, for jobs that read them several times."""
    path = os.path.join(new_work_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder for one run of a job."""
    return os.path.join(shared_dir(spark), "skytriage", f"{name}-{uuid.uuid4().hex[:12]}")
