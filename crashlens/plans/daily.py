"""The stream's three summaries, one row per day, over a whole stored accident table.

A backfill of the keyed tables from the export: the same summary functions
as the stream, grouped by the UTC calendar day of the start time.  Rows
without a readable start or end are left out; there is no period filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import duration_millis
from crashlens.operators import summaries
from crashlens.plans.reports import typed_accidents

BY_DAY = ("day",)


def dated_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accidents with a start and an end, with ``day`` and ``duration_ms``."""
    typed = typed_accidents(spark, data_dir)
    return typed.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        "start_time", "end_time", "city", "junction", "traffic_signal", "roundabout",
        summaries.start_day("start_time").alias("day"),
        duration_millis("start_time", "end_time").alias("duration_ms"),
    )


def daily_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_top_cities(dated_accidents(spark, data_dir), BY_DAY)


def daily_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_duration_stats(dated_accidents(spark, data_dir), None, BY_DAY)


def daily_poi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_poi_stats(dated_accidents(spark, data_dir), BY_DAY)
