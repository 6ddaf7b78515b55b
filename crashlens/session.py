"""Session settings and the shared working folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Accident times are UTC wall-clock times; read and render them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their written tables and streaming checkpoints under it, so that
    every executor can read them and a lost executor loses nothing.  A local
    session without any checkpoint folder gets a fresh local one, once.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="crashlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own and return what was written.

    Later jobs read the small table instead of computing it again, and Spark
    knows its size when it plans their joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lies in a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
