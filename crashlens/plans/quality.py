"""Jobs that load, check and clean the accident export, and approximate reports.

``load_accidents`` and ``deduplicate_accidents`` write their result as a
Parquet table under the session's checkpoint folder and return a reading of
it, so later jobs start from the written table instead of re-deriving it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import duration_seconds
from crashlens.operators import quality
from crashlens.operators.approximate import approx_quantiles, approx_top_keys
from crashlens.operators.filters import DEFAULT_END, DEFAULT_START, within_period
from crashlens.session import new_work_dir, pin_utc, table_path
from crashlens.sources.accidents import read_accident_export, type_accidents, write_accident_table


def raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_accident_export(spark, table_path(data_dir, "accidents"))


def load_accidents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type the 47 text columns of the export and write the typed table.

    ``target`` defaults to a fresh folder under the checkpoint root.
    """
    target = target or new_work_dir(spark, "typed-accidents")
    write_accident_table(type_accidents(raw_accidents(spark, data_dir)), target)
    return spark.read.parquet(target)


def import_accident_csv(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Type the comma-separated export at ``path``, a file or a folder, and write the typed table."""
    pin_utc(spark)
    target = target or new_work_dir(spark, "imported-accidents")
    write_accident_table(type_accidents(read_accident_export(spark, path, "csv")), target)
    return spark.read.parquet(target)


def invalid_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows every period-filtered report leaves out for a missing or unreadable time."""
    return quality.invalid_time_rows(raw_accidents(spark, data_dir))


def accident_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column, how many values are missing and how many fail to parse."""
    return quality.parse_failures(raw_accidents(spark, data_dir))


def duplicate_accident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row, and whether those rows are identical."""
    return quality.duplicate_ids(raw_accidents(spark, data_dir))


def deduplicate_accidents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one copy of each distinct export row; return the written table."""
    target = target or new_work_dir(spark, "distinct-accidents")
    quality.distinct_rows(raw_accidents(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _period_rows(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    typed = type_accidents(raw_accidents(spark, data_dir))
    return within_period(typed, start, end)


def approx_top_cities(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      limit: int = 10, error: float = 0.0005) -> DataFrame:
    """Top (state, city) pairs by a frequent-items sketch.

    Each estimate is off by at most ``error`` times the period's rows.
    """
    rows = _period_rows(spark, data_dir, start, end).where(F.col("city").isNotNull())
    return approx_top_keys(rows, ["state", "city"], limit, error)


def approx_duration_quantiles(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the duration in seconds per (state, city)."""
    rows = _period_rows(spark, data_dir, start, end).where(F.col("city").isNotNull())
    rows = rows.select("state", "city", duration_seconds("start_time", "end_time").alias("duration"))
    return approx_quantiles(rows, ["state", "city"], "duration", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], accuracy)
