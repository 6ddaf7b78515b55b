"""Intermediate results written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import stored

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let Python workers get at most 8 MB at once, unless the session sets a limit.

    Spark counts rows only, and ten thousand long texts take much memory in every worker.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, "8m")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it back: its lineage ends at files every executor can read."""
    limit_batches(df.sparkSession)
    return stored(df, name)
