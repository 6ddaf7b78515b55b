"""Hourly event-time counts of the live feed with Spark's own watermark.

Accepted records are counted per one-hour window of ``start_time`` and city.
Spark keeps a window's count in its state store until the watermark (the
latest ``start_time`` of earlier micro-batches minus two hours) passes the
window's end, then drops the state.  In update mode every micro-batch writes
the counts it changed, open windows included, to ``counts/batch_id=<id>``;
the latest count per window and city is the result.

Spark (3.4 and later) drops a late record by the watermark of the previous
micro-batch, not of its own: a record counts as late when its window ends at
or before the latest ``start_time`` of the micro-batches before the previous
one, minus the delay.

A stored feed is read in few, large micro-batches, where Spark alone would judge
hardly any record late.  `HourlyCountsJob.start` therefore takes the watermark of
every arrival interval (``crashlens.operators.event_time``) and drops the records
that were late when they arrived; the counts are still kept in the state store
until the watermark passes their window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crashlens.operators import event_time
from crashlens.operators.summaries import arrival_interval
from crashlens.schema import FEED_KEY
from crashlens.sources import feed as feed_source

WATERMARK_DELAY = "2 hours"
WINDOW = "1 hour"


def hourly_city_counts(accepted: DataFrame, delay: str = WATERMARK_DELAY, window: str = WINDOW) -> DataFrame:
    """``window_start, window_end, city, n`` of a stream of accepted records."""
    windowed = accepted.withWatermark("start_time", delay).select(*FEED_KEY, "city", F.window("start_time", window).alias("w"))
    # Copies of a record fall into one window, so they need to be remembered no longer than it.
    counts = windowed.dropDuplicates([*FEED_KEY, "w"]).groupBy("w", "city").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "n")


class HourlyCountsJob:
    """The counts stream, written per micro-batch so that replays change nothing."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.root = f"{self.work_dir}/counts"
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def counts(self) -> DataFrame:
        """The latest count of every window and city."""
        try:
            written = self.spark.read.parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "window_start timestamp, window_end timestamp, city string, n bigint")
        best = written.groupBy("window_start", "window_end", "city").agg(
            F.max_by("n", "batch_id").alias("n"))
        return best

    def start(self, feed: DataFrame, trigger: dict | None = None, watermarks: DataFrame | None = None) -> StreamingQuery:
        """Count each accepted record of the stream ``feed`` once, without those late by the ``watermarks`` of their intervals."""
        accepted = feed_source.accepted_records(feed_source.classify_records(feed))
        if watermarks is not None:
            accepted = event_time.with_lateness(accepted.withColumn("batch_start", arrival_interval("arrival_time")), watermarks).where("not late")
        writer = (hourly_city_counts(accepted).writeStream.outputMode("update")
                  .foreachBatch(self.process).option("checkpointLocation", self.checkpoint))
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
