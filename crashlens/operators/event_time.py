"""Hourly event-time counts with a two-hour watermark, stated over stored records.

The watermark of an arrival interval is the latest ``start_time`` among the
accepted records of all earlier intervals, minus the delay; the first
interval has none.  A record is late when its one-hour window ends at or
before its interval's watermark.  Late records are left out of the counts and
listed for review, so every accepted record lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 3600
WATERMARK_DELAY_SECONDS = 2 * 3600


def _window_start(col: str = "start_time", seconds: int = WINDOW_SECONDS):
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(col)) / F.lit(micros)) * F.lit(micros))


def interval_watermarks(records: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, of_preceding: bool = False) -> DataFrame:
    """``batch_start, watermark``: one row per interval.

    With ``of_preceding`` an interval gets the watermark of the interval before
    it, by which Spark's own streaming aggregation judges late records.
    Records without a ``start_time`` make an interval but no watermark.

    A running maximum over the per-interval maxima, computed in two levels so
    that no window holds every interval: within each UTC day of
    ``batch_start`` (a partitioned window), then across days, whose running
    maximum needs one row per day only.
    """
    per_interval = records.groupBy("batch_start").agg(F.max("start_time").alias("_latest")).withColumn(
        "_day", F.to_date("batch_start"))
    numbered = Window.partitionBy("_day").orderBy("batch_start")
    within_day = Window.partitionBy("_day").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_interval.groupBy("_day").agg(F.max("_latest").alias("_day_latest"), F.count("*").alias("_intervals"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_day", F.max("_day_latest").over(earlier_days).alias("_before_day"),
                             F.coalesce(F.sum("_intervals").over(earlier_days), F.lit(0)).alias("_earlier"))
    running = per_interval.select("batch_start", "_day", F.max("_latest").over(within_day).alias("_in_day"),
                                  F.row_number().over(numbered).alias("_in_day_number"))
    latest_before = F.greatest(F.col("_in_day"), F.col("_before_day"))
    marks = running.join(carried, "_day").select(
        "batch_start",
        (F.col("_earlier") + F.col("_in_day_number")).alias("number"),
        (latest_before - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    )
    if of_preceding:
        marks = marks.drop("watermark").join(marks.select((F.col("number") + 1).alias("number"), "watermark"), "number", "left")
    return marks.select("batch_start", "watermark")


def with_lateness(records: DataFrame, marks: DataFrame | None = None, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Records with ``window_start``, ``window_end``, ``watermark`` and ``late``.

    ``marks`` are the watermarks of the intervals, by default those of these records.
    """
    marks = interval_watermarks(records) if marks is None else marks
    start = _window_start("start_time", window_seconds)
    windowed = records.select(
        "*", start.alias("window_start"),
        (start + F.make_interval(secs=F.lit(window_seconds))).alias("window_end"))
    joined = windowed.join(marks, "batch_start", "left")
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return joined.withColumn("late", late)


def late_records(flagged: DataFrame) -> DataFrame:
    """The late records with their interval and its watermark."""
    return flagged.where(F.col("late")).select(
        "topic_partition", "record_offset", "arrival_time", "start_time", "batch_start", "watermark")
