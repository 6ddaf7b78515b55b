"""The keyed summary tables and event-time counts that the streams leave behind once they have read the stored feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.operators import event_time
from crashlens.operators.summaries import arrival_interval
from crashlens.plans import feed, streams
from crashlens.plans.reports import typed_accidents
from crashlens.schema import ACCIDENT_COLUMNS, SUMMARY_TABLES
from crashlens.session import new_work_dir, pin_utc, stored, table_path
from crashlens.streaming.event_time import HourlyCountsJob
from crashlens.streaming.statistics import run_to_end

TOP_CITIES = "cities_with_most_accidents"
DURATIONS = "duration_statistic"
POI = "poi_statistics_table"


def earlier_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The keyed table as earlier runs left it; an empty one when it is absent."""
    pin_utc(spark)
    schema = SUMMARY_TABLES[name]
    try:
        stored = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _upserted(spark: SparkSession, data_dir: str, name: str, city: str = "Cincinnati") -> DataFrame:
    job = streams.run_statistics(spark, streams.stored_feed_stream(spark, data_dir), new_work_dir(spark, name), data_dir, city, (name,))
    return job.table(name)


def upsert_top_cities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cities_with_most_accidents`` after the feed's stream has upserted every interval's top-city row."""
    return _upserted(spark, data_dir, TOP_CITIES)


def upsert_duration_table(spark: SparkSession, data_dir: str, city: str = "Cincinnati") -> DataFrame:
    """``duration_statistic`` after the feed's stream has upserted every interval's duration row for ``city``."""
    return _upserted(spark, data_dir, DURATIONS, city)


def upsert_poi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``poi_statistics_table`` after the feed's stream has upserted every interval's road-feature row."""
    return _upserted(spark, data_dir, POI)


def changed_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that a store of the three keyed tables must upsert, interval by interval, while the feed is read."""
    job = streams.run_statistics(spark, streams.stored_feed_stream(spark, data_dir), new_work_dir(spark, "changes"), data_dir)
    names = [TOP_CITIES, DURATIONS, POI]
    parts = [job.changed_rows(name).withColumn("table_name", F.lit(name)) for name in names]
    columns = dict.fromkeys(["table_name", "batch_start", *(c for name in names for c in SUMMARY_TABLES[name].fieldNames() if c != "num_of_accidents" or name != TOP_CITIES)])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*columns)


def refresh_accident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accident table with every accident the feed has news of replaced by its latest record.

    A record replaces all stored rows of its id; other stored rows stay as they are.
    """
    latest_first = Window.partitionBy("id").orderBy(F.desc("arrival_time"), F.desc("topic_partition"), F.desc("record_offset"))
    records = feed.accepted_with_interval(spark, data_dir).where("id is not null")
    latest = records.withColumn("newest", F.row_number().over(latest_first)).where("newest = 1").select(*ACCIDENT_COLUMNS)
    unchanged = typed_accidents(spark, data_dir).join(latest.select("id"), "id", "left_anti").select(*ACCIDENT_COLUMNS)
    return stored(unchanged.unionByName(latest), "refreshed-accidents")


def _hourly_counts(spark: SparkSession, data_dir: str, watermarks: DataFrame) -> DataFrame:
    job = HourlyCountsJob(spark, new_work_dir(spark, "hourly-counts"))
    run_to_end(job.start(streams.stored_feed_stream(spark, data_dir), streams.UNTIL_DONE, stored(watermarks, "watermarks")))
    return job.counts()


def event_time_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly window of ``start_time`` and city, the streamed records whose window was open when they arrived."""
    return _hourly_counts(spark, data_dir, event_time.interval_watermarks(feed.accepted_with_interval(spark, data_dir)))


def event_time_city_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly counts as a live stream with a micro-batch per arrival interval gives them.

    Spark judges a record by the watermark of the preceding micro-batch, so a few more records count.
    """
    records = feed.classified_records(spark, data_dir)
    accepted_start = F.when(F.col("reject_reason").isNull(), F.col("start_time")).alias("start_time")
    every_interval = records.select(arrival_interval("arrival_time").alias("batch_start"), accepted_start)
    return _hourly_counts(spark, data_dir, event_time.interval_watermarks(every_interval, of_preceding=True))


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the hourly counts drop as late, with their watermark."""
    return event_time.late_records(event_time.with_lateness(feed.accepted_with_interval(spark, data_dir)))
